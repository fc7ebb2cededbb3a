"""Strict parsing of text fields, written as JVM-side expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional surrounding Unicode white space, optional sign, ASCII digits.
INT_TEXT = r"(?U)^\s*([+-]?[0-9]+)\s*$"
# A JSON count: optional minus sign and decimal digits, nothing else.
COUNT_TEXT = r"^-?[0-9]+\z"
# Event time: four-digit year, then month, day, hour, minute, second of one or two digits.
ISO_SECONDS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# Leading or trailing Unicode white space (tabs and carriage returns included).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strict_int(c: Column) -> Column:
    """The field as a 32-bit integer, or null when it is not one."""
    return F.regexp_extract(c, INT_TEXT, 1).try_cast("int")


def strict_long(c: Column) -> Column:
    """A JSON count (number or numeric text) as a 64-bit integer, or null."""
    return F.when(c.rlike(COUNT_TEXT), c.try_cast("bigint"))


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def iso_seconds_to_epoch_ms(c: Column) -> Column:
    """Zone-less ``Y-M-DTh:m:s`` text read as UTC, in epoch milliseconds.

    Null unless the text has exactly that shape and names a real date and time.  The
    explicit ``Z`` makes the result independent of the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-M-d'T'H:m:sX"))
    return F.when(c.rlike(ISO_SECONDS), F.unix_millis(parsed))


def decimal_text(c: Column) -> Column:
    """A double as plain decimal text with a point (``4.0``, ``3.6666666666666665``).

    Spark prints very small and very large magnitudes in exponent form, so those are
    written with fixed notation instead, keeping at least one digit after the point.
    """
    plain = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(F.format_string("%.20f", c), r"0+$", ""), r"\.$", ".0")
    in_plain_range = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(in_plain_range | (c == 0), plain).otherwise(fixed)


def one_decimal_text(c: Column) -> Column:
    """A double with exactly one digit after the point, such as ``4.0``."""
    return F.format_string("%.1f", c)
