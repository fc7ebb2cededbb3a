"""The click store: per-client visit counters, page summaries and the batch registry.

Tables are written one load at a time (see ``loads``): repeating a load, as a retried
micro-batch or a rerun file load does, replaces its rows instead of adding them again, while
different loads add up.  Readers then merge the loads: counters are summed, summaries and
batches made distinct.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import loads
from clickwise.schemas import BATCHES, CLIENT_VISITS, PAGE_SUMMARIES

VISIT_KEY = ["client_id", "batch_ts", "topic", "page"]
SUMMARY_COLUMNS = ["batch_ts", "topic", "page", "visits"]


def merge_visit_counters(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add delta visits to existing counters; keys missing on one side count 0 there."""
    both = existing.select(*VISIT_KEY, "visits").unionByName(delta.select(*VISIT_KEY, "visits"))
    return both.groupBy(*VISIT_KEY).agg(F.sum("visits").alias("visits"))


def upsert_page_summaries(existing: DataFrame, new: DataFrame, replace: bool = False) -> DataFrame:
    """Merge summary rows so identical rows collapse.

    By default ``visits`` is part of the identity, so a page rewritten with another count
    keeps both rows.  ``replace=True`` keys on (batch_ts, topic, page) and new rows win.
    """
    new = new.select(*SUMMARY_COLUMNS)
    old = existing.select(*SUMMARY_COLUMNS)
    if replace:
        old = old.join(new.select("batch_ts", "topic", "page").distinct(), ["batch_ts", "topic", "page"], "left_anti")
    return old.unionByName(new).distinct()


def register_batches(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The set of batch timestamps; registering a known one changes nothing."""
    return existing.select("batch_ts").unionByName(new.select("batch_ts")).distinct()


def visit_counts_per_event_time(clicks: DataFrame) -> DataFrame:
    """Counters of a click file: each click counted under its own ts_ms as batch."""
    return clicks.groupBy("client_id", F.col("ts_ms").alias("batch_ts"), "topic", "page").agg(
        F.count(F.lit(1)).alias("visits"))


class ClickStore:
    """The three store tables under one root folder."""

    TABLES = {"client_visits": CLIENT_VISITS, "page_summaries": PAGE_SUMMARIES, "batches": BATCHES}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write_load(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Write one load of a table; earlier rows of the same load stop counting."""
        loads.write_load(self.table_path(table), rows.select(*self.TABLES[table].names), load_id)

    def _read(self, table: str) -> DataFrame:
        return loads.read_loads(self.spark, self.table_path(table), self.TABLES[table])

    def client_visits(self) -> DataFrame:
        """Counters summed over all loads."""
        raw = self._read("client_visits")
        return raw.groupBy(*VISIT_KEY).agg(F.sum("visits").alias("visits"))

    def compact_client_visits(self) -> None:
        """Replace the counters of all loads by their sums, one row per key.

        The loads are closed by this: writing one of them again changes nothing.
        """
        loads.merge_loads(self.table_path("client_visits"), self.client_visits())

    def page_summaries(self) -> DataFrame:
        return self._read("page_summaries").distinct()

    def batches(self) -> DataFrame:
        return self._read("batches").distinct()
