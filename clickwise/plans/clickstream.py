"""Click-stream jobs: ingest, windows, the store and the page reports built on it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import ranking, store as store_ops, visits, windows
from clickwise.operators.loads import new_attempt
from clickwise.operators.store import ClickStore
from clickwise.schemas import CLICKS
from clickwise.session import new_work_dir
from clickwise.sources import clicks as click_src, summaries as summary_src, view_files
from clickwise.sources.quarantine import read_accepted, write_with_quarantine
from clickwise.sources.tables import names_in, read_for_parsing, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "view_messages")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks of the message log.

    The log is decoded once and written as a typed clicks table (with its quarantine);
    later steps scan that table, so no JSON is parsed twice however many branches read it.
    """
    return ingest_click_events(spark, data_dir)


def _load_id(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def ingest_click_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the message log; write clicks and quarantined messages; return the clicks."""
    out = out_dir or new_work_dir(spark, "clicks")
    decoded = click_src.decode_click_messages(_messages(spark, data_dir))
    write_with_quarantine(decoded, out, click_src.CLICK_COLUMNS, click_src.QUARANTINE_COLUMNS)
    return read_accepted(spark, out, click_src.CLICK_COLUMNS)


def ingest_page_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode summary records; write accepted and quarantined records; return accepted."""
    out = out_dir or new_work_dir(spark, "summaries")
    decoded = summary_src.decode_summary_records(read_table(spark, data_dir, "summary_feed"))
    write_with_quarantine(decoded, out, summary_src.SUMMARY_COLUMNS, summary_src.QUARANTINE_COLUMNS)
    return read_accepted(spark, out, summary_src.SUMMARY_COLUMNS)


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values delivered two or more times, with copies and arrival span."""
    msgs = _messages(spark, data_dir).where(F.col("value").isNotNull())
    grouped = msgs.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    return grouped.where(F.col("copies") >= 2)


def next_pages(spark: SparkSession, data_dir: str, gap_ms: int = visits.GAP_MS) -> DataFrame:
    """Where clients go after each page, and how often they leave."""
    return visits.next_pages(clicks(spark, data_dir), gap_ms)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read again.

    What is used more than once is computed once that way, and the planner knows its size: small tables
    are broadcast, so the rows that meet them aren't shuffled.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# --- windows -------------------------------------------------------------------------

def window_views(click_rows: DataFrame, length_ms: int, slide_ms: int) -> DataFrame:
    """Views per (window, client, topic, page) of some clicks, from written counts and written window keys."""
    counts = stored(windows.client_window_counts(windows.sliding_window_events(click_rows, length_ms, slide_ms)), "window_counts")
    return windows.client_page_views(counts, stored(windows.window_batch_keys(counts), "window_keys"))


def sliding_window_events(spark: SparkSession, data_dir: str, length_ms: int = windows.WINDOW_MS,
                          slide_ms: int = windows.SLIDE_MS) -> DataFrame:
    """Every click in each event-time window that holds it."""
    w = windows.sliding_window_events(clicks(spark, data_dir), length_ms, slide_ms)
    return w.select("msg_partition", "msg_offset", "window_start", "window_end", "client_id", "ts_ms", "topic", "page")


def window_min_timestamp(spark: SparkSession, data_dir: str, length_ms: int = windows.WINDOW_MS,
                         slide_ms: int = windows.SLIDE_MS) -> DataFrame:
    """(window_start, batch_ts) for every non-empty window."""
    return windows.window_batch_keys(windows.sliding_window_events(clicks(spark, data_dir), length_ms, slide_ms))


def client_page_views(spark: SparkSession, data_dir: str, length_ms: int = windows.WINDOW_MS,
                      slide_ms: int = windows.SLIDE_MS) -> DataFrame:
    """Views per (window, client, topic, page) with the window's batch_ts."""
    return window_views(clicks(spark, data_dir), length_ms, slide_ms)


def page_unique_visitors(spark: SparkSession, data_dir: str, length_ms: int = windows.WINDOW_MS,
                         slide_ms: int = windows.SLIDE_MS) -> DataFrame:
    """Exact distinct clients per (window, topic, page)."""
    views = client_page_views(spark, data_dir, length_ms, slide_ms)
    return windows.page_unique_visitors(views).select("window_start", "batch_ts", "topic", "page", "visits")


def page_unique_visitors_approx(spark: SparkSession, data_dir: str, log_registers: int = 12) -> DataFrame:
    """Estimated distinct clients per (window, topic, page), bounded memory per group."""
    w = windows.sliding_window_events(clicks(spark, data_dir))
    return windows.page_unique_visitors_approx(w, stored(windows.window_batch_keys(w), "window_keys"), log_registers)


def stamp_batch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every windowed click with its window's batch_ts."""
    w = windows.sliding_window_events(clicks(spark, data_dir))
    return windows.stamp_batch_timestamp(w, stored(windows.window_batch_keys(w), "window_keys"))


# --- the windowed store ----------------------------------------------------------------

def write_windowed_store(spark: SparkSession, click_rows: DataFrame, root: str, load_id: str = "batch",
                         length_ms: int = windows.WINDOW_MS, slide_ms: int = windows.SLIDE_MS) -> ClickStore:
    """Window clicks, count them and write the three store tables as one load.

    The per-window client counts are written once, and batch keys, counters and page
    summaries are derived from that table.  The batch registry is written last, so a
    reader that goes through the registry never sees a batch without its rows.
    """
    st = ClickStore(spark, root)
    views = window_views(click_rows, length_ms, slide_ms)
    st.write_load("client_visits", views.groupBy(*store_ops.VISIT_KEY).agg(F.sum("visits").alias("visits")), load_id)
    st.write_load("page_summaries", windows.page_unique_visitors(views).select(*store_ops.SUMMARY_COLUMNS).distinct(),
                  load_id)
    st.write_load("batches", views.select("batch_ts").distinct(), load_id)
    return st


def windowed_store(spark: SparkSession, data_dir: str, root: str | None = None) -> ClickStore:
    """The store as the click stream leaves it once the whole log is consumed."""
    return write_windowed_store(spark, clicks(spark, data_dir), root or new_work_dir(spark, "store"))


def client_page_visits(spark: SparkSession, data_dir: str, client_id: str | None = None,
                       batch_ts: int | None = None, topic: str | None = None) -> DataFrame:
    """Each client's pages per batch and topic, in page order, from the windowed store."""
    st = windowed_store(spark, data_dir)
    return ranking.client_page_visits(st.client_visits(), client_id, batch_ts, topic)


def recent_client_pages(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Pages each client saw per topic in the ``horizon`` newest batches."""
    st = windowed_store(spark, data_dir)
    return ranking.recent_client_pages(st.client_visits(), st.batches(), horizon)


def recommend_pages(spark: SparkSession, data_dir: str, n: int = 10, horizon: int = 3,
                    client_id: str | None = None, topic: str | None = None) -> DataFrame:
    """Popular pages of the newest batch that each client, or one, has not seen recently."""
    click_rows = clicks(spark, data_dir)
    st = write_windowed_store(spark, click_rows, new_work_dir(spark, "store"))
    return ranking.recommend_pages(click_rows.select("client_id"), st.page_summaries(), st.batches(),
                                   st.client_visits(), n, horizon, client_id, topic)


def topic_share_per_client(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """How each client's recent views spread over topics."""
    st = windowed_store(spark, data_dir)
    return ranking.topic_share_per_client(st.client_visits(), st.batches(), horizon)


def recommendation_backtest(spark: SparkSession, data_dir: str, n: int = 10, horizon: int = 3) -> DataFrame:
    """How often clients opened a recommended page in the batch after it was recommended."""
    st = windowed_store(spark, data_dir)
    return ranking.recommendation_backtest(st.client_visits(), st.page_summaries(), st.batches(), n, horizon)


# --- the file loaders --------------------------------------------------------------------

def load_click_events_to_store(spark: SparkSession, data_dir: str, root: str | None = None,
                               load_id: str | None = None) -> DataFrame:
    """Count a click file into the per-client counters, each click under its own time.

    The load id defaults to one derived from the input path, so rerunning the same load
    replaces its counters, while another load adds to them.
    """
    root = root or new_work_dir(spark, "store")
    load_id = load_id or _load_id("clicks", data_dir)
    click_rows = ingest_click_events(spark, data_dir, f"{root}/_ingest/clicks/load={load_id}/attempt={new_attempt()}")
    st = ClickStore(spark, root)
    st.write_load("client_visits", store_ops.visit_counts_per_event_time(click_rows), load_id)
    return st.client_visits()


def load_clicks_by_day(store: ClickStore, log: DataFrame, before: str | None = None) -> None:
    """Load the clicks of a message log into the counters, one load for each UTC day of arrival.

    The load id is the day, so loading a day again replaces its counters, or changes nothing once they
    have been merged.  The log is decoded once; each day's load reads only its own folder.
    """
    spark, path = store.spark, f"{store.root}/_ingest/days/attempt={new_attempt()}"
    decoded = click_src.decode_click_messages(log).where(F.col("reject_reason").isNull())
    day = F.date_format("arrival_ts", "yyyy-MM-dd")
    decoded = decoded if before is None else decoded.where(day < before)
    decoded.select(*click_src.CLICK_COLUMNS, F.concat(F.lit("day "), day).alias("arrival")).write.partitionBy("arrival").parquet(path)
    for name in sorted(n for n in names_in(spark, path) if n.startswith("arrival=")):
        clicks_of_day = spark.read.schema(CLICKS).parquet(f"{path}/{name}")
        store.write_load("client_visits", store_ops.visit_counts_per_event_time(clicks_of_day), name.removeprefix("arrival=day "))


def load_view_files(store: ClickStore, files: DataFrame, load_id: str) -> DataFrame:
    """Count delivered view files (file_id, path, content) into the per-client counters; return the counters.

    Files and elements that can't be read are set aside with their file and position.  The load
    can be repeated: its counters are replaced and nothing is counted twice.
    """
    out = f"{store.root}/_ingest/view_files/load={load_id}/attempt={new_attempt()}"
    write_with_quarantine(view_files.decode_view_files(files), out, view_files.VIEW_COLUMNS, view_files.QUARANTINE_COLUMNS)
    views = read_accepted(store.spark, out, view_files.VIEW_COLUMNS)
    store.write_load("client_visits", store_ops.visit_counts_per_event_time(views), load_id)
    return store.client_visits()


def load_view_files_to_store(spark: SparkSession, data_dir: str, root: str | None = None, load_id: str | None = None) -> DataFrame:
    """Load the delivered page-view files into the per-client counters."""
    store = ClickStore(spark, root or new_work_dir(spark, "store"))
    return load_view_files(store, read_for_parsing(spark, data_dir, "view_files"), load_id or _load_id("view files", data_dir))


def load_page_summaries_to_store(spark: SparkSession, data_dir: str, root: str | None = None,
                                 load_id: str | None = None) -> DataFrame:
    """Load summary records into page_summaries, then register their batch times."""
    root = root or new_work_dir(spark, "store")
    load_id = load_id or _load_id("summaries", data_dir)
    records = ingest_page_summaries(spark, data_dir, f"{root}/_ingest/summaries/load={load_id}/attempt={new_attempt()}")
    st = ClickStore(spark, root)
    st.write_load("page_summaries", records.select(*store_ops.SUMMARY_COLUMNS).distinct(), load_id)
    st.write_load("batches", records.select("batch_ts").distinct(), load_id)
    return st.page_summaries()


def _summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_src.page_summary_records(read_table(spark, data_dir, "summary_feed"))


def register_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry of batch times of the summary feed."""
    rows = _summary_rows(spark, data_dir)
    empty = rows.select("batch_ts").where(F.lit(False))
    return store_ops.register_batches(empty, rows)


def top_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most visited pages of each topic in each batch of the summary feed."""
    summaries = _summary_rows(spark, data_dir).select(*store_ops.SUMMARY_COLUMNS).distinct()
    return ranking.top_pages(summaries, n)


def latest_batches(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k newest registered batch times."""
    return ranking.latest_batches(register_batches(spark, data_dir), k)
