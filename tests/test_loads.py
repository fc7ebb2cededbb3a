"""The commit log: cost that doesn't grow with age, pruned scans, merged loads. All rows are made up."""

import pytest

from clickwise.operators import loads
from clickwise.sources.tables import names_in
from pyspark.sql.types import LongType, StructField, StructType

SCHEMA = StructType([StructField("n", LongType())])


@pytest.fixture
def table(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "FOLD", 4)
    path = f"{scratch}/table"
    for i in range(11):
        loads.write_load(path, spark.range(i, i + 1).toDF("n"), f"load{i % 6}")
    return path


def _numbers(spark, path, load_id=None):
    return sorted(r.n for r in loads.read_loads(spark, path, SCHEMA, load_id).collect())


def test_many_writes_leave_few_commits_to_read(spark, table):
    assert _numbers(spark, table) == [5, 6, 7, 8, 9, 10]
    segment = loads.newest_segment(spark, table)
    assert segment.number == 2
    read = loads.current_loads(spark, table).inputFiles()
    assert 0 < len([f for f in read if "/tail/" in f]) < 4 and len([f for f in read if "/base/" in f]) == 1
    assert _numbers(spark, table, "load2") == [8]


def test_replaced_rows_are_pruned(spark, table):
    rows = loads.read_loads(spark, table, SCHEMA)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_merged_loads_are_closed_and_others_add(spark, table):
    merged = loads.read_loads(spark, table, SCHEMA)
    loads.merge_loads(table, merged)
    assert _numbers(spark, table) == [5, 6, 7, 8, 9, 10]
    held = loads.current_loads(spark, table).where("merged").collect()
    assert {r.load for r in held} == {f"load{i}" for i in range(6)} and len({r.attempt for r in held}) == 1
    loads.write_load(table, spark.range(3).toDF("n"), "load1")  # held, so nothing changes
    loads.write_load(table, spark.range(90, 92).toDF("n"), "new")
    assert _numbers(spark, table) == [5, 6, 7, 8, 9, 10, 90, 91]
    since = loads.newest_segment(spark, table).since
    files = loads.read_loads(spark, table, SCHEMA).inputFiles()
    assert since == 3 and all(f"segment={since}" in f for f in files if "/_loads/" not in f)
    loads.merge_loads(table, loads.read_loads(spark, table, SCHEMA))
    assert _numbers(spark, table) == [5, 6, 7, 8, 9, 10, 90, 91]


def test_a_segment_without_a_base_was_never_begun(spark, table):
    before = loads.newest_segment(spark, table)
    spark.range(1).write.parquet(f"{loads.Segment(9, 9, 'stopped').folder(table)}/other")  # as a write that stopped early
    assert loads.newest_segment(spark, table) == before
    assert names_in(spark, f"{table}/nothing") == []


def test_rows_of_one_load_are_read_by_many_tasks(spark, scratch):
    """All rows of a load have the same attempt, so they must not be brought together by it."""
    loads.write_load(f"{scratch}/big", spark.range(0, 4000, 1, 4).toDF("n"), "one")
    rows = loads.read_loads(spark, f"{scratch}/big", SCHEMA)
    assert rows.count() == 4000 and rows.rdd.getNumPartitions() == 4
