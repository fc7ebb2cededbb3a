"""Messages that are not exactly one JSON object with text fields are set aside. All values are made up."""

import json

from clickwise.sources.clicks import decode_click_messages
from clickwise.sources.summaries import decode_summary_records

GOOD = {"client_id": "7", "timestamp": "2026-3-4T9:5:0", "url": {"topic": "a", "page": "é"}}


def test_click_messages(spark):
    text = json.dumps(GOOD)
    good = [text, f" \n{text}\n", json.dumps(GOOD | {"more": [1, {"x": 2}]})]
    bad = [
        None, "", "x", text + "],[{}", text + "] junk {}", text.replace('"7"', "NaN"), text + " x", text + text, f"{text},{text}", f"[{text}]", json.dumps(text), text[:-1], text.replace('"', "'"),
        *(json.dumps(GOOD | {"client_id": v}) for v in (7, True, {"x": 1}, None)),
        *(json.dumps(GOOD | {"url": v}) for v in ("a", {"topic": True, "page": "p"}, {"topic": "a", "page": ["p"]}, {"topic": "a"})),
        json.dumps(GOOD | {"timestamp": 5}), json.dumps(GOOD | {"timestamp": "2026-3-4T9:5:0\n"}),
    ]
    rows = [(0, i, None, v) for i, v in enumerate(good + bad)]
    log = spark.createDataFrame(rows, "msg_partition int, msg_offset long, arrival_ts timestamp, value string")
    found = {r.msg_offset: r for r in decode_click_messages(log).collect()}
    assert len(found) == len(rows)
    assert [i for i, r in sorted(found.items()) if r.reject_reason is None] == [0, 1, 2]
    assert (found[0].client_id, found[0].topic, found[0].page) == ("7", "a", "é")


def test_page_counts(spark):
    record = lambda visits: json.dumps({"timestamp": "2026-03-04T09:05:00", "url": {"topic": "a", "page": "b"}, "visits": visits})
    values = [7, "7", "-3", -2, 9223372036854775807, 7.0, "7.0", "7\n", "seven", "", None, True, [7]]
    feed = spark.createDataFrame([("f", i, record(v)) for i, v in enumerate(values)], "feed_file string, record_no long, value string")
    found = {r.record_no: r.visits for r in decode_summary_records(feed).filter("reject_reason is null").collect()}
    assert found == {0: 7, 1: 7, 2: -3, 3: -2, 4: 9223372036854775807}


def test_each_field_is_read_once(spark):
    """However many later columns depend on a field, its JSON path is in the plan once."""
    log = spark.range(3).selectExpr("0 msg_partition", "id msg_offset", "current_timestamp() arrival_ts", "cast(id as string) value")
    rows = decode_click_messages(log).where("reject_reason is null").selectExpr("ts_ms", "ts_ms + 1 as later", "reject_reason")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("unix_millis") == 1
