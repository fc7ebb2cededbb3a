"""The click pipeline as Structured Streaming queries.

Decoding is the batch decoder applied to a stream.  Views are counted per event-time
window with a watermark; a window's rows are emitted once, when the watermark passes its
end (append mode).  Each window's batch key (its earliest click) is carried through the
aggregation as ``min_ts`` and finished inside ``foreachBatch``, because every group of a
window is emitted in the same micro-batch.  Store writes go to one folder per
micro-batch and overwrite it on replay, so a retried batch changes nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import store as store_ops
from clickwise.operators.loads import new_attempt, write_load
from clickwise.operators.store import ClickStore
from clickwise.schemas import MESSAGE_LOG
from clickwise.sources import clicks as click_src

DEFAULT_LATENESS = "72 hours"
WINDOW = "120 seconds"
SLIDE = "60 seconds"


# --- sources ---------------------------------------------------------------------------------

def message_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of log dump files (Parquet, log schema) read as a stream, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream in the log schema; the message key is carried but unused.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


# --- transformations ----------------------------------------------------------------------------

def event_time_clicks(log: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Accepted clicks with an event-time column and a watermark ``lateness`` behind it."""
    clicks = click_src.click_events(log)
    return clicks.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", lateness)


def windowed_view_counts(log: DataFrame, lateness: str = DEFAULT_LATENESS, window: str = WINDOW,
                         slide: str = SLIDE) -> DataFrame:
    """Views per (window, client, topic, page) with the group's earliest click (min_ts)."""
    ev = event_time_clicks(log, lateness)
    return ev.groupBy(F.window("event_time", window, slide).alias("window"), "client_id", "topic", "page").agg(
        F.count(F.lit(1)).alias("visits"), F.min("ts_ms").alias("min_ts"))


def windowed_unique_visitors(views: DataFrame) -> DataFrame:
    """Distinct clients per (window, topic, page) from the per-client counts of closed windows.

    All counts of a window come in the micro-batch that closes it, so this is taken within that
    micro-batch and needs no state of its own.
    """
    return views.groupBy("window", "topic", "page").agg(
        F.count(F.lit(1)).alias("visits"), F.min("min_ts").alias("min_ts"))


def client_sessions(log: DataFrame, lateness: str = DEFAULT_LATENESS, gap_minutes: int = 30) -> DataFrame:
    """Each client's visits to the site: runs of clicks with at most ``gap_minutes`` between one and the next.

    A session stays open until the watermark is past its end, so a late click can still join two runs.  Its
    pages are kept as 128-bit hashes, which bounds the state by the distinct pages seen.
    """
    ev = event_time_clicks(log, lateness)
    # A gap of exactly gap_minutes still belongs to the session; event times have no microseconds.
    session = F.session_window("event_time", f"{gap_minutes} minutes 500 microseconds")
    page = F.unhex(F.md5(F.to_json(F.struct("topic", "page"))))
    return ev.groupBy("client_id", session.alias("session")).agg(
        F.min("ts_ms").alias("session_start"), F.max("ts_ms").alias("session_end"), F.count("*").alias("clicks"),
        F.size(F.collect_set(page)).cast("bigint").alias("pages")).drop("session")


def _window_start(c: str = "window") -> F.Column:
    return F.unix_millis(F.col(f"{c}.start"))


# --- sinks and runs --------------------------------------------------------------------------------

#: Keeps the state of open windows on the executors' disks and only a cache of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One limit for all partitions of an executor together.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state would look up each row before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(writer, trigger_seconds: int | None) -> StreamingQuery:
    """Start a query.  It copies the session's settings as it starts, so they are changed for that moment only."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        conf.set(key, value)
    try:
        trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
        return writer.trigger(**trigger).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def run(query: StreamingQuery, trigger_seconds: int | None) -> StreamingQuery:
    """Wait for a drained (availableNow) run; a continuous run is returned running."""
    if not trigger_seconds:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def write_clicks_stream(log: DataFrame, out_dir: str, checkpoint: str,
                        trigger_seconds: int | None = None) -> StreamingQuery:
    """Decoded messages to a Parquet file sink partitioned by status (clicks / quarantine).

    The file sink commits each micro-batch once through its metadata log, so restarts
    from the checkpoint neither lose nor repeat messages.
    """
    decoded = click_src.decode_click_messages(log)
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    out = decoded.withColumn("status", status)
    writer = (out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .partitionBy("status").outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


def write_quarantine_stream(log: DataFrame, out_dir: str, checkpoint: str,
                            trigger_seconds: int | None = None) -> StreamingQuery:
    """Only the rejected messages, with partition, offset, arrival, raw value and reason."""
    rejected = click_src.decode_click_messages(log).where(F.col("reject_reason").isNotNull()).select(
        *click_src.QUARANTINE_COLUMNS)
    writer = (rejected.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


def write_view_counts_stream(log: DataFrame, out_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                             trigger_seconds: int | None = None) -> StreamingQuery:
    """Final per-window client view counts, appended as each window closes."""
    views = windowed_view_counts(log, lateness)
    rows = views.select(_window_start().alias("window_start"), "client_id", "topic", "page", "visits", "min_ts")
    writer = (rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


class UniqueVisitorsWriter:
    """foreachBatch: count the distinct clients of each closed window's pages and write them."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = windowed_unique_visitors(batch).select(_window_start().alias("window_start"), "topic", "page", "visits", "min_ts")
        # A replayed micro-batch replaces its own rows.
        write_load(self.out_dir, rows, f"epoch-{epoch_id:012d}")


def write_unique_visitors_stream(log: DataFrame, out_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                                 trigger_seconds: int | None = None) -> StreamingQuery:
    """Final per-window distinct-client counts, one load for each micro-batch that closes windows."""
    writer = (windowed_view_counts(log, lateness).writeStream.foreachBatch(UniqueVisitorsWriter(out_dir))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


def write_sessions_stream(log: DataFrame, out_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                          gap_minutes: int = 30, trigger_seconds: int | None = None) -> StreamingQuery:
    """Each client's sessions, appended once no further click can join them."""
    writer = (client_sessions(log, lateness, gap_minutes).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


def _with_batch_ts(rows: DataFrame, folder: str) -> DataFrame:
    """Rows of closed windows with their window's batch_ts, the least ``min_ts`` over its groups.

    The keys are written first: adaptive execution is off inside a micro-batch, and only a
    written table tells the planner that they are small.  They are then broadcast, so the
    rows of one busy window never meet in one task.
    """
    path = f"{folder}/_window_keys/{new_attempt()}"
    rows.groupBy("window_start").agg(F.min("min_ts").alias("batch_ts")).coalesce(1).write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), "window_start")


class TopPagesWriter:
    """foreachBatch: rank each closed window's pages per topic and write the top n."""

    def __init__(self, out_dir: str, n: int = 10):
        self.out_dir = out_dir
        self.n = n

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # Written first, because it is read twice and the micro-batch is to run once.
        path = f"{self.out_dir}/_visitors/{new_attempt()}"
        windowed_unique_visitors(batch).select(_window_start().alias("window_start"), "topic", "page", "visits", "min_ts").write.parquet(path)
        rows = batch.sparkSession.read.parquet(path)
        w = Window.partitionBy("window_start", "topic").orderBy(F.desc("visits"), F.desc("page"))
        ranked = _with_batch_ts(rows, self.out_dir).withColumn("rank", F.row_number().over(w).cast("bigint"))
        top = ranked.where(F.col("rank") <= self.n).select("window_start", "batch_ts", "topic", "rank", "page", "visits")
        # A replayed micro-batch replaces its own rows.
        write_load(self.out_dir, top, f"epoch-{epoch_id:012d}")


def write_top_pages_stream(log: DataFrame, out_dir: str, checkpoint: str, n: int = 10,
                           lateness: str = DEFAULT_LATENESS, trigger_seconds: int | None = None) -> StreamingQuery:
    writer = (windowed_view_counts(log, lateness).writeStream.foreachBatch(TopPagesWriter(out_dir, n))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(_start(writer, trigger_seconds), trigger_seconds)


#: Rows of a micro-batch for which one file is written.
FILE_ROWS = 500_000


class StoreWriter:
    """foreachBatch: merge one micro-batch of closed windows into the click store.

    Adaptive execution is off inside a micro-batch, so the number of files follows from its rows.

    Client counters, page summaries and then the batch registry are written as load
    ``epoch-<id>``; a replayed micro-batch replaces its own load, so it is never counted twice.
    """

    def __init__(self, store: ClickStore):
        self.store = store
        self.files = 1

    def load_id(self, epoch_id: int) -> str:
        return f"epoch-{epoch_id:012d}"

    def write_client_visits(self, views: DataFrame, load_id: str) -> None:
        counters = views.groupBy(*store_ops.VISIT_KEY).agg(F.sum("visits").alias("visits"))
        self.store.write_load("client_visits", counters.coalesce(self.files), load_id)

    def write_page_summaries(self, views: DataFrame, load_id: str) -> None:
        uniques = views.groupBy("window_start", "batch_ts", "topic", "page").agg(F.count(F.lit(1)).alias("visits"))
        self.store.write_load("page_summaries", uniques.select(*store_ops.SUMMARY_COLUMNS).distinct().coalesce(self.files), load_id)

    def write_batches(self, views: DataFrame, load_id: str) -> None:
        self.store.write_load("batches", views.select("batch_ts").distinct().coalesce(self.files), load_id)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(_window_start().alias("window_start"), "client_id", "topic", "page", "visits", "min_ts")
        rows = rows.persist()
        try:
            self.files = rows.count() // FILE_ROWS + 1
            views = _with_batch_ts(rows, self.store.root)
            load_id = self.load_id(epoch_id)
            self.write_client_visits(views, load_id)
            self.write_page_summaries(views, load_id)
            self.write_batches(views, load_id)
        finally:
            rows.unpersist()


def write_store_stream(log: DataFrame, store: ClickStore, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                       trigger_seconds: int | None = None, writer: StoreWriter | None = None) -> StreamingQuery:
    """Keep the click store current from the log, window by window."""
    views = windowed_view_counts(log, lateness)
    w = (views.writeStream.foreachBatch(writer or StoreWriter(store)).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return run(_start(w, trigger_seconds), trigger_seconds)
