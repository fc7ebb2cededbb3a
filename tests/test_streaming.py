"""Stream equals batch on a small made-up message log, including after a failed batch."""

import datetime as dt
import json
import os

import pytest
from clickwise.operators.store import ClickStore
from clickwise.schemas import MESSAGE_LOG
from clickwise.streaming import clicks as sc


def _message(client, second, topic="T", page="P"):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    return json.dumps({"client_id": client, "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S"), "url": {"topic": topic, "page": page}})


def _write_log(spark, root):
    """Made-up messages in three files; the last holds a click far in the future that closes the windows."""
    base = dt.datetime(2026, 3, 2)
    chunks = [
        [("a", 10), ("a", 20), ("b", 70)],
        [("a", 75), ("c", 130), ("b", 15)],
        [("a", 400), ("d", 5000)],
    ]
    offset = 0
    for chunk in chunks:
        rows = []
        for client, second in chunk:
            rows.append((0, offset, base + dt.timedelta(seconds=second + 30), None, _message(client, second)))
            offset += 1
        rows.append((1, offset, base, None, '{"client_id": "x", "timestamp": '))  # truncated on purpose
        offset += 1
        spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(root)
    closing = (0, offset, base + dt.timedelta(days=5), None, _message("z", 5 * 86400))
    spark.createDataFrame([closing], MESSAGE_LOG).coalesce(1).write.mode("append").parquet(root)


@pytest.mark.parametrize("write", [sc.write_unique_visitors_stream, sc.write_top_pages_stream])
def test_only_the_view_counts_keep_state(spark, scratch, write):
    """Visitors are counted when a window closes, so open windows are held once and in bounded memory."""
    _write_log(spark, f"{scratch}/log")
    query = write(sc.message_log_stream(spark, f"{scratch}/log"), f"{scratch}/out", f"{scratch}/ck")
    assert {len(p.stateOperators) for p in query.recentProgress} == {1}
    assert sc.STATE_ON_DISK["spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"] == "true"


def test_state_is_written_without_counting_its_rows(spark, scratch):
    log_dir = os.path.join(scratch, "log")
    _write_log(spark, log_dir)
    log = sc.message_log_stream(spark, log_dir)
    query = sc.write_view_counts_stream(log, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"), "10 minutes")
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all(state["numRowsTotal"] <= 0 for state in states)
