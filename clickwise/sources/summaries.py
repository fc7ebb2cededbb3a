"""Page-summary records: JSON objects of precomputed page counts per batch time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.parsing import iso_seconds_to_epoch_ms, strict_long
from clickwise.sources.clicks import first_failure, json_text, one_json_value

SUMMARY_COLUMNS = ["feed_file", "record_no", "batch_ts", "topic", "page", "visits"]
QUARANTINE_COLUMNS = ["feed_file", "record_no", "value", "reject_reason"]


def decode_summary_records(feed: DataFrame) -> DataFrame:
    """Decode each record into (batch_ts, topic, page, visits) with a reject reason.

    ``visits`` may be a JSON integer or text of an optional minus sign and digits that
    fits in 64 bits; ``7.0``, words, empty text, null or a missing field reject the
    record.  Negative counts are accepted.
    """
    parsed = feed.select("feed_file", "record_no", "value", one_json_value("value").alias("json"))
    topic, page = json_text("json", "url.topic"), json_text("json", "url.page")
    batch_ts = iso_seconds_to_epoch_ms(json_text("json", "timestamp"))
    counted = F.expr("schema_of_variant(variant_get(json, '$.visits')) in ('STRING', 'BIGINT')")
    visits = strict_long(F.when(counted, F.expr("variant_get(json, '$.visits', 'string')")))
    reason = first_failure("json", url=topic.isNotNull() & page.isNotNull(), timestamp=batch_ts.isNotNull(), visits=visits.isNotNull())
    return parsed.select("feed_file", "record_no", "value", batch_ts.alias("batch_ts"), topic.alias("topic"), page.alias("page"),
                         visits.alias("visits"), reason.alias("reject_reason"))


def page_summary_records(feed: DataFrame) -> DataFrame:
    """Accepted records: feed_file, record_no, batch_ts, topic, page, visits."""
    return decode_summary_records(feed).where(F.col("reject_reason").isNull()).select(*SUMMARY_COLUMNS)
