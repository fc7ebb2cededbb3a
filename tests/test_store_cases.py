"""Visit counters, top pages and recommendations on a small made-up news site."""

import pytest
from pyspark.sql import functions as F

from clickwise.operators import store

COUNTERS = "client_id string, batch_ts long, topic string, page string, visits long"
SUMMARIES = "batch_ts long, topic string, page string, visits long"

# The newest hour of the "sport" topic, most visited first, and three hours before it.
NEWEST = {"final": 50, "transfer": 31, "injury": 18, "draw": 12, "table": 5}
HOURS = {100: {"preview": 9}, 200: {"preview": 14, "draw": 3}, 300: {"table": 8, "final": 2}, 400: NEWEST}


def _summaries(spark, hours, topic="sport"):
    return spark.createDataFrame([(hour, topic, page, n) for hour, pages in hours.items() for page, n in pages.items()], SUMMARIES)


def test_merged_counters_add_up(spark):
    old = spark.createDataFrame([("mia", 100, "sport", "draw", 11)], COUNTERS)
    delta = spark.createDataFrame([("mia", 100, "sport", "draw", 5), ("leo", 200, "arts", "opera", 1)], COUNTERS)
    assert {(r.client_id, r.visits) for r in store.merge_visit_counters(old, delta).collect()} == {("mia", 16), ("leo", 1)}


def test_changed_summaries_stay_unless_replaced(spark):
    old, new = (_summaries(spark, {100: {"draw": n}}) for n in (21, 34))
    assert store.upsert_page_summaries(old, old).count() == 1
    assert store.upsert_page_summaries(old, new).count() == 2
    assert [r.visits for r in store.upsert_page_summaries(old, new, replace=True).collect()] == [34]


def _store(spark, scratch, **loads_by_id):
    kept = store.ClickStore(spark, scratch)
    for load_id, counters in loads_by_id.items():
        kept.write_load("client_visits", spark.createDataFrame(counters, COUNTERS), load_id)
    return kept


def _visits(kept):
    return {(r.client_id, r.visits) for r in kept.client_visits().collect()}


MIA, LEO = ("mia", 100, "sport", "draw", 5), ("leo", 100, "sport", "draw", 2)


def test_loads_add_up_and_a_repeated_load_replaces_its_rows(spark, scratch):
    kept = _store(spark, scratch, first=[MIA], second=[MIA, LEO])
    assert _visits(kept) == {("mia", 10), ("leo", 2)}
    kept.write_load("client_visits", spark.createDataFrame([LEO], COUNTERS), "second")
    assert _visits(kept) == {("mia", 5), ("leo", 2)}


def test_a_repeated_load_without_rows_removes_the_earlier_ones(spark, scratch):
    kept = _store(spark, scratch, first=[MIA])
    kept.write_load("client_visits", spark.createDataFrame([], COUNTERS), "first")
    assert _visits(kept) == set()


def test_rows_without_a_commit_are_not_read(spark, scratch):
    kept = _store(spark, scratch, first=[MIA])
    spark.createDataFrame([LEO], COUNTERS).write.parquet(f"{scratch}/client_visits/load=first/attempt=stopped")
    assert _visits(kept) == {("mia", 5)}


def test_compacted_counters_stay_right_when_a_load_is_repeated(spark, scratch):
    kept = _store(spark, scratch, first=[MIA], second=[MIA, LEO])
    kept.compact_client_visits()
    assert _visits(kept) == {("mia", 10), ("leo", 2)}
    kept.write_load("client_visits", spark.createDataFrame([MIA, LEO], COUNTERS), "second")
    assert _visits(kept) == {("mia", 10), ("leo", 2)}
    kept.write_load("client_visits", spark.createDataFrame([LEO], COUNTERS), "third")
    kept.compact_client_visits()
    assert _visits(kept) == {("mia", 10), ("leo", 4)}
