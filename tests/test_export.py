"""Text reports of many users. All rows are made up."""

import os
import time

from clickwise.operators import export


def _reports(path):
    found = {}
    for place in sorted(os.listdir(path)):
        if place.startswith("user_id="):
            parts = sorted(n for n in os.listdir(f"{path}/{place}") if not n.startswith("."))
            found[int(place.removeprefix("user_id="))] = "".join(open(f"{path}/{place}/{n}", encoding="utf-8").read() for n in parts)
    return found


def test_each_user_gets_a_report_in_rank_order(spark, scratch):
    rows = spark.range(0, 3000).selectExpr("cast(id % 7 as int) user_id", "3000 - id as rank", "concat('é ', id, ' (4.0)') line")
    for write in (export.write_user_reports, export.write_short_user_reports):
        write(rows, f"{scratch}/{write.__name__}")
        want = {u: "".join(f"é {i} (4.0)\n" for i in range(2999, -1, -1) if i % 7 == u) for u in range(7)}
        assert _reports(f"{scratch}/{write.__name__}") == want


def test_many_users_take_little_time_each(spark, scratch):
    rows = spark.range(0, 10_000).selectExpr("cast(id as int) user_id", "1 as rank", "'A Title (4.0)' line")
    start = time.perf_counter()
    export.write_short_user_reports(rows, f"{scratch}/many")
    assert time.perf_counter() - start < 20 and len(_reports(f"{scratch}/many")) == 10_000
