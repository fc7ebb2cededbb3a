"""How clients move from page to page within a visit to the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000


def next_pages(clicks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """(topic, page, next_topic, next_page, moves, share): where clients go next, null where a visit ends.

    A message sent again is one view.  Views of a client are ordered by time, topic and page, and one more than
    ``gap_ms`` after the one before starts a new visit.  The next view is looked for within spans of
    time at least as long as the gap; only the last view of a span looks into the next, so the views of
    even the busiest client are spread over many tasks.
    """
    view = F.struct("ts_ms", "topic", "page")
    views = clicks.select("client_id", "ts_ms", "topic", "page").distinct()
    views = views.select("client_id", view.alias("view"), F.floor(F.col("ts_ms") / max(gap_ms, 3_600_000)).alias("span"))
    first = views.groupBy("client_id", (F.col("span") - 1).alias("span")).agg(F.min("view").alias("first_of_next"))
    following = F.lead("view").over(Window.partitionBy("client_id", "span").orderBy("view"))
    views = views.withColumn("following", following).join(first, ["client_id", "span"], "left")
    after = F.coalesce("following", "first_of_next")
    same_visit = after["ts_ms"] - F.col("view.ts_ms") <= gap_ms
    moves = views.groupBy("view.topic", "view.page", F.when(same_visit, after["topic"]).alias("next_topic"), F.when(same_visit, after["page"]).alias("next_page"))
    moves = moves.agg(F.count("*").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("topic", "page")))
