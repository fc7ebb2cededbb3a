"""Delivered page-view files: each a JSON array of views, read element by element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.clicks import one_json_value, with_click_fields

VIEW_COLUMNS = ["file_id", "position", "client_id", "ts_ms", "topic", "page"]
QUARANTINE_COLUMNS = ["file_id", "path", "position", "value", "reject_reason"]


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder or pattern as (file_id, path, content); the id is a hash of the path."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias("content"))
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")


def decode_view_files(files: DataFrame) -> DataFrame:
    """Every element of every file as a typed view, or the reason why it is none.

    An element is judged by the rules for click messages, and a bad one doesn't stop the rest of its
    file.  A file that isn't exactly one JSON array is one row with the reason ``not_array`` and no
    position.  ``value`` is the text of what was set aside; a file's own text stays with the file.
    """
    parsed = files.select("file_id", "path", one_json_value("content").alias("json"))
    elements = "if(schema_of_variant(json) like 'ARRAY%', variant_get(json, '$', 'array<variant>'), null)"
    split = parsed.select("file_id", "path", F.expr(elements).alias("elements"))
    unread = F.col("elements").isNull()
    rows = split.select("file_id", "path", unread.alias("unread"),
                        F.posexplode(F.when(unread, F.expr("array(cast(null as variant))")).otherwise(F.col("elements"))).alias("position", "json"))
    decoded = with_click_fields(rows.withColumn("position", F.when(~F.col("unread"), F.col("position"))))
    return decoded.select(
        "file_id", "path", "position", F.when(F.col("reject_reason").isNotNull(), F.to_json("json")).alias("value"),
        "client_id", "ts_ms", "topic", "page",
        F.when(F.col("unread"), F.lit("not_array")).otherwise(F.col("reject_reason")).alias("reject_reason"))
