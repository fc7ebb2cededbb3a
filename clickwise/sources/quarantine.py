"""Writing accepted rows and their quarantine in one pass over the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REJECTED = "rejected"


def write_with_quarantine(decoded: DataFrame, path: str, accepted_cols: list[str],
                          rejected_cols: list[str], mode: str = "errorifexists") -> None:
    """Write a decoded input once, partitioned by ``status``.

    Accepted rows keep their typed columns; rejected rows keep the raw input and the
    reason.  One scan and one write serve both tables, and each status is a separate
    partition folder that later reads prune to.
    """
    status = F.when(F.col("reject_reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    columns = list(dict.fromkeys(accepted_cols + rejected_cols))
    out = decoded.select(*[
        F.when(status == ACCEPTED, F.col(c)).alias(c) if c not in rejected_cols
        else (F.when(status == REJECTED, F.col(c)).alias(c) if c not in accepted_cols else F.col(c))
        for c in columns
    ], status.alias("status"))
    out.write.mode(mode).partitionBy("status").parquet(path)


def read_accepted(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The accepted rows written by ``write_with_quarantine``."""
    return spark.read.parquet(path).where(F.col("status") == ACCEPTED).select(*columns)


def read_rejected(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The quarantined rows written by ``write_with_quarantine``."""
    return spark.read.parquet(path).where(F.col("status") == REJECTED).select(*columns)
