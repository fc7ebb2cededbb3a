"""Per-source counts of records read, accepted and rejected by the ingest rules, and of the reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources import clicks, lines, summaries
from clickwise.sources.tables import read_for_parsing

DECODERS = {
    "view_messages": clicks.decode_click_messages,
    "summary_feed": summaries.decode_summary_records,
    "catalog_lines": lines.decode_catalog_lines,
    "canonical_lines": lines.decode_canonical_lines,
    "rating_lines": lines.decode_rating_lines,
    "scoring_lines": lines.decode_scoring_lines,
}


def source_counts(name: str, decoded: DataFrame) -> DataFrame:
    """(source, total, accepted, rejected) of one decoded source; repeats all count."""
    accepted = F.sum(F.when(F.col("reject_reason").isNull(), 1).otherwise(0)).cast("bigint")
    counts = decoded.agg(F.count(F.lit(1)).alias("total"), accepted.alias("accepted"))
    return counts.select(F.lit(name).alias("source"), "total", F.coalesce("accepted", F.lit(0)).alias("accepted"),
                         (F.col("total") - F.coalesce("accepted", F.lit(0))).alias("rejected"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw source: total, accepted and rejected records."""
    parts = [source_counts(name, decode(read_for_parsing(spark, data_dir, name))) for name, decode in DECODERS.items()]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, reason, records): how many records of each source were set aside for which reason.

    Each record has the first reason that applies.  Messages of the development topic are judged like
    those of the live one.
    """
    messages = lambda log: clicks.decode_click_messages(log.selectExpr("0 as msg_partition", "message_id as msg_offset", "arrival_ts", "value"))
    parts = [
        decode(read_for_parsing(spark, data_dir, name)).where("reject_reason is not null").groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count("*").alias("records")).select(F.lit(name).alias("source"), "reason", "records")
        for name, decode in (DECODERS | {"dev_messages": messages}).items()
    ]
    return reduce(DataFrame.unionByName, parts)
