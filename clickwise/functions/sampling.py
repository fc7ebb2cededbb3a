"""Reproducible pseudo-random numbers derived from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed, *cols: Column) -> Column:
    """A number in [0, 1) from the MD5 of ``'seed:c1:c2...'``.

    The first eight hex digits of the digest are read as an unsigned integer and divided
    by 2^32.  It depends only on the values, never on partitioning or row order, and any
    SQL engine with ``md5`` computes the same number.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
