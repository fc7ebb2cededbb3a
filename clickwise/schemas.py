"""Declared schemas: JSON payloads and the relations the jobs produce."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The message log as a consumer sees it.
MESSAGE_LOG = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])

CLICKS = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("client_id", StringType()),
    StructField("ts_ms", LongType()),
    StructField("topic", StringType()),
    StructField("page", StringType()),
])

CLIENT_VISITS = StructType([
    StructField("client_id", StringType()),
    StructField("batch_ts", LongType()),
    StructField("topic", StringType()),
    StructField("page", StringType()),
    StructField("visits", LongType()),
])

PAGE_SUMMARIES = StructType([
    StructField("batch_ts", LongType()),
    StructField("topic", StringType()),
    StructField("page", StringType()),
    StructField("visits", LongType()),
])

WINDOW_VISITORS = StructType([
    StructField("window_start", LongType()),
    StructField("topic", StringType()),
    StructField("page", StringType()),
    StructField("visits", LongType()),
    StructField("min_ts", LongType()),
])

WINDOW_TOP_PAGES = StructType([
    StructField("window_start", LongType()),
    StructField("batch_ts", LongType()),
    StructField("topic", StringType()),
    StructField("rank", LongType()),
    StructField("page", StringType()),
    StructField("visits", LongType()),
])

BATCHES = StructType([StructField("batch_ts", LongType())])

RATINGS = StructType([
    StructField("user_id", IntegerType()),
    StructField("item_id", IntegerType()),
    StructField("rating", DoubleType()),
])

ALIASES = StructType([
    StructField("item_id", IntegerType()),
    StructField("title", StringType()),
    StructField("matched", BooleanType()),
])

FACTORS = StructType([
    StructField("kind", StringType()),
    StructField("id", IntegerType()),
    StructField("features", ArrayType(FloatType())),
])

RATED_EDGES = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("stars", DoubleType()),
])

# Pages recommended by taste.
TASTE_PAGES = StructType([
    StructField("client_id", StringType()),
    StructField("rank", LongType()),
    StructField("topic", StringType()),
    StructField("page", StringType()),
    StructField("score", DoubleType()),
])
