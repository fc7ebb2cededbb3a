"""Tables written load by load, with a commit log that says which rows count.

The rows of a load lie under ``segment=<n>/load=<id>/attempt=<name>``.  Once they are complete, one row
in the commit log makes them the load's current version, and readers use only those.  So a
write that stopped halfway is never seen, and repeating a load replaces its rows, also when
the new rows are none.  Nothing is ever deleted.  A table has one writer at a time.

The log is kept in segments.  A segment's ``base`` lists all loads as they were when it began, and its
``tail`` takes one short row per write.  After ``FOLD`` writes the next segment begins, so neither
a write nor a read meets more than ``FOLD`` small files, however old the table is.  Merging the loads
begins a segment too, and from then on no reader lists the folders of earlier ones.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from clickwise.sources.tables import names_in, read_or_empty

#: Writes after which the commits are folded into the base of a new segment.
FOLD = 50

COMMITS = StructType([
    StructField("load", StringType()),
    StructField("attempt", StringType()),
    StructField("version", LongType()),
    StructField("merged", BooleanType()),
])


class Segment(NamedTuple):
    """A part of the log: its number, the first segment whose rows still count, and the attempt that wrote it."""

    number: int
    since: int
    attempt: str

    def folder(self, path: str) -> str:
        return f"{path}/_loads/{self.number:08d}-{self.since:08d}-{self.attempt}"


def new_attempt() -> str:
    """A folder name that no other attempt has, and that reads as text."""
    return f"a{uuid.uuid4().hex}"


def _written(names: list[str]) -> int:
    return sum(name.startswith("part-") for name in names)


def newest_segment(spark: SparkSession, path: str) -> Segment:
    """The segment that takes the next commit.  One without a complete base was never begun."""
    for name in sorted(names_in(spark, f"{path}/_loads"), reverse=True):
        number, since, attempt = name.split("-")
        found = Segment(int(number), int(since), attempt)
        if found.number == 0 or _written(names_in(spark, f"{found.folder(path)}/base")):
            return found
    return Segment(0, 0, "first")


def _begin_segment(path: str, segment: Segment, loads: DataFrame) -> None:
    # One file, so that readers see the new segment with all its loads or not at all.
    loads.coalesce(1).write.parquet(f"{segment.folder(path)}/base")


def current_loads(spark: SparkSession, path: str) -> DataFrame:
    """One row per load of a table: its current attempt and version, and whether it was merged."""
    folder = newest_segment(spark, path).folder(path)
    commits = read_or_empty(spark, f"{folder}/base", COMMITS).union(read_or_empty(spark, f"{folder}/tail", COMMITS))
    newest = F.max_by(F.struct("attempt", "version", "merged"), "version").alias("newest")
    return commits.groupBy("load").agg(newest).select("load", "newest.*")


def write_load(path: str, rows: DataFrame, load_id: str) -> None:
    """Write one load, replacing its earlier rows.  A load that was merged stays as it is."""
    spark = rows.sparkSession
    last = current_loads(spark, path).where(F.col("load") == load_id).first()
    if last and last.merged:
        return
    attempt, segment = new_attempt(), newest_segment(spark, path)
    rows.write.parquet(f"{path}/segment={segment.number}/load={load_id}/attempt={attempt}")
    commit = spark.range(0, 1, 1, 1).select(
        F.lit(load_id).alias("load"), F.lit(attempt).alias("attempt"),
        F.lit(last.version + 1 if last else 0).cast("long").alias("version"), F.lit(False).alias("merged"))
    commit.write.mode("append").parquet(f"{segment.folder(path)}/tail")
    if _written(names_in(spark, f"{segment.folder(path)}/tail")) >= FOLD:
        _begin_segment(path, Segment(segment.number + 1, segment.since, attempt), current_loads(spark, path))


def read_loads(spark: SparkSession, path: str, schema: StructType, load_id: str | None = None) -> DataFrame:
    """The current rows of all loads, or of one.

    The list of current attempts has one short row per load, so it is broadcast: a load's rows all have
    the same attempt, and a shuffle by it would send them to one task.  The folders of replaced rows are
    pruned from the scan by that list while the query runs.
    """
    segment = newest_segment(spark, path)
    current = current_loads(spark, path).where("version >= 0")  # a filter on this side lets the planner prune by it
    if load_id is not None:
        current = current.where(F.col("load") == load_id)
    counting = [name for name in names_in(spark, path) if name.startswith("segment=") and int(name.removeprefix("segment=")) >= segment.since]
    if not counting:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("load", StringType()), StructField("attempt", StringType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*(f"{path}/{name}" for name in counting))
    return rows.join(F.broadcast(current), "attempt", "left_semi").select(*schema.names)


def merge_loads(path: str, merged: DataFrame) -> None:
    """Put ``merged``, made from all current rows of a table, in the place of these rows.

    The log records which loads the merged rows hold, and one commit moves all of them there at once.
    These loads are closed by it: their rows can no longer be told apart, so writing one of them again
    changes nothing.
    """
    spark, attempt = merged.sparkSession, new_attempt()
    number = newest_segment(spark, path).number + 1
    merged.write.parquet(f"{path}/segment={number}/load=merged/attempt={attempt}")
    held = current_loads(spark, path).select(
        "load", F.lit(attempt).alias("attempt"), (F.col("version") + 1).alias("version"), F.lit(True).alias("merged"))
    _begin_segment(path, Segment(number, number, attempt), held)
