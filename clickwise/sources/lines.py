"""Comma-separated text lines: catalog titles, canonical titles, ratings, scoring pairs.

Each input is a table of raw lines (column ``line``).  Every decoder keeps all lines and
adds ``reject_reason``; the ``*_rows`` helpers return only the accepted, typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.parsing import strict_int, trim_unicode
from clickwise.functions.titles import title_key


def decode_catalog_lines(lines: DataFrame, truncate_at_comma: bool = False) -> DataFrame:
    """``item_id,year,title`` lines.

    The id must be an integer; a year that does not read becomes 0; the title is the rest
    of the line after the second comma, commas included, with white space trimmed.
    ``truncate_at_comma=True`` keeps only the text up to the title's first comma.
    """
    parts = F.split(F.col("line"), ",", 3)
    rest = F.get(parts, 2)
    raw_title = F.substring_index(rest, ",", 1) if truncate_at_comma else rest
    item_id = strict_int(F.get(parts, 0))
    reason = (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(item_id.isNull(), F.lit("not_integer"))
    )
    return lines.select(
        "line",
        item_id.alias("item_id"),
        F.coalesce(strict_int(F.get(parts, 1)), F.lit(0)).alias("year"),
        trim_unicode(raw_title).alias("title"),
        reason.alias("reject_reason"),
    )


def catalog_rows(lines: DataFrame, truncate_at_comma: bool = False) -> DataFrame:
    """Distinct catalog items (item_id, year, title, title_key)."""
    decoded = decode_catalog_lines(lines, truncate_at_comma)
    items = decoded.where(F.col("reject_reason").isNull()).select("item_id", "year", "title").distinct()
    return items.withColumn("title_key", title_key(F.col("title")))


def decode_canonical_lines(lines: DataFrame) -> DataFrame:
    """``title,year`` lines split at the last comma; no line is rejected.

    A bad year becomes 0.  A line without a comma has an empty title and reads the whole
    line as its year.
    """
    line = F.col("line")
    has_comma = F.instr(line, ",") > 0
    title = F.when(has_comma, trim_unicode(F.regexp_extract(line, r"(?s)^(.*),[^,]*$", 1))).otherwise(F.lit(""))
    year = F.coalesce(strict_int(F.substring_index(line, ",", -1)), F.lit(0))
    return lines.select("line", title.alias("title"), year.alias("year"),
                        F.lit(None).cast("string").alias("reject_reason"))


def canonical_rows(lines: DataFrame) -> DataFrame:
    """Canonical titles (title, year, title_key), one row per line, repeats kept."""
    decoded = decode_canonical_lines(lines)
    return decoded.select("title", "year", title_key(F.col("title")).alias("title_key"))


def decode_rating_lines(lines: DataFrame) -> DataFrame:
    """``item,user,rating[,date]`` lines; the first three fields must be integers."""
    parts = F.split(F.col("line"), ",")
    item_id = strict_int(F.get(parts, 0))
    user_id = strict_int(F.get(parts, 1))
    rating = strict_int(F.get(parts, 2))
    reason = (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(item_id.isNull() | user_id.isNull() | rating.isNull(), F.lit("not_integer"))
    )
    return lines.select(
        "line",
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.cast("double").alias("rating"),
        reason.alias("reject_reason"),
    )


def rating_rows(lines: DataFrame) -> DataFrame:
    """Ratings (user_id, item_id, rating); repeats stay separate rows."""
    decoded = decode_rating_lines(lines)
    return decoded.where(F.col("reject_reason").isNull()).select("user_id", "item_id", "rating")


def decode_scoring_lines(lines: DataFrame, user_first: bool = True) -> DataFrame:
    """Pair lines; the first two fields must be integers, further fields are ignored.

    ``user_first=False`` reads the pair as (item, user).
    """
    parts = F.split(F.col("line"), ",")
    first = strict_int(F.get(parts, 0))
    second = strict_int(F.get(parts, 1))
    user_id, item_id = (first, second) if user_first else (second, first)
    reason = (
        F.when(F.size(parts) < 2, F.lit("too_few_fields"))
        .when(first.isNull() | second.isNull(), F.lit("not_integer"))
    )
    return lines.select("line", user_id.alias("user_id"), item_id.alias("item_id"),
                        reason.alias("reject_reason"))


def scoring_pair_rows(lines: DataFrame, user_first: bool = True) -> DataFrame:
    """Pairs to score (user_id, item_id), repeats included."""
    decoded = decode_scoring_lines(lines, user_first)
    return decoded.where(F.col("reject_reason").isNull()).select("user_id", "item_id")
