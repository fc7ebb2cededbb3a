"""Whole jobs over small tables: what they write can be read back and agrees with their result."""

import re

import pytest

from clickwise.operators.graph_store import GraphStore
from clickwise.plans import clickstream, graph, quarantine, recommender, titles
from clickwise.schemas import CLICKS
from clickwise.sources.tables import names_in, read_lines
from clickwise.sources.view_files import delivered_files


@pytest.fixture
def tables(data_root):
    return str(data_root / "sf0.001")


def test_quarantine_summary_adds_up(spark, tables):
    rows = {r.source: r for r in quarantine.quarantine_summary(spark, tables).collect()}
    assert all(r.total == r.accepted + r.rejected for r in rows.values()) and rows["canonical_lines"].rejected == 0
    assert rows["view_messages"].accepted == clickstream.ingest_click_events(spark, tables).count()


def test_built_aliases_equal_resolved_ones(spark, tables, scratch):
    built = titles.build_title_aliases(spark, tables, f"{scratch}/aliases")
    assert sorted(built.collect()) == sorted(titles.resolve_title_aliases(spark, tables).collect())


def test_scored_pairs_are_written_as_lines(spark, tables, scratch):
    scored = recommender.score_qualifying_pairs(spark, tables, f"{scratch}/scored").collect()
    lines = read_lines(spark, f"{scratch}/scored/lines").collect()
    assert len(scored) > 0 and sorted(r.line for r in scored) == sorted(r.line for r in lines)


def test_reports_of_one_user(spark, tables, scratch):
    user = recommender.ratings(spark, tables).groupBy("user_id").count().orderBy("count", ascending=False).first()["user_id"]
    top = recommender.recommend_for_user_report(spark, tables, user, f"{scratch}/top").collect()
    assert {r.user_id for r in top} == {user} and len(top) <= 10
    assert names_in(spark, f"{scratch}/top/reports") and all(re.search(r" \(-?\d+\.\d+\)$", r.line) for r in top)
    sample = recommender.user_rating_sample_report(spark, tables, user, f"{scratch}/sample").collect()
    assert {r.user_id for r in sample} <= {user} and len(sample) <= 10


def test_trained_recommender_reports_its_error(spark, tables):
    row = recommender.train_and_evaluate_recommender(spark, tables).first()
    assert row.n > 0 and row.rmse > 0


def test_predicted_edges_load_once(spark, tables, scratch):
    rows = spark.read.parquet(f"{tables}/movies.parquet").where("title is not null").selectExpr("1L as user_id", "title", "4.5 as stars").limit(5)
    first = graph.load_rated_edges(spark, tables, rows, "one", scratch).count()
    assert first >= 5 and graph.load_rated_edges(spark, tables, rows, "one", scratch).count() == first
    store = GraphStore(spark, scratch, spark.read.parquet(f"{tables}/rated.parquet"))
    assert store.added_edges().count() == first
    loaded = graph.load_predicted_ratings_to_graph(spark, tables, fraction=0.5)
    assert loaded.columns == ["user_id", "movie_id", "stars"] and loaded.count() > 0


def test_files_of_a_folder_load_like_the_table(spark, tables, scratch):
    """The same deliveries as files on disk; loading them twice changes nothing."""
    want = clickstream.load_view_files_to_store(spark, tables)
    good = spark.read.parquet(f"{tables}/view_files.parquet").where("content is not null")
    for i, row in enumerate(good.collect()):
        with open(f"{scratch}/{i}.json", "w", encoding="utf-8", newline="") as file:
            file.write(row.content)
    store = clickstream.ClickStore(spark, f"{scratch}/store")
    for _ in range(2):
        got = clickstream.load_view_files(store, delivered_files(spark, f"{scratch}/*.json"), "folder")
    assert sorted(got.collect()) == sorted(want.collect())


def test_every_recommended_title_is_in_its_users_file(spark, tables, scratch):
    lines = recommender.recommend_for_user_report(spark, tables, out_dir=f"{scratch}/top").orderBy("user_id", "rank").collect()
    users = {r.user_id for r in lines}
    files = {u: read_lines(spark, f"{scratch}/top/reports/user_id={u}") for u in sorted(users)[:2]}
    assert len(names_in(spark, f"{scratch}/top/reports")) >= len(users)
    assert all([r.line for r in files[u].collect()] == [r.line for r in lines if r.user_id == u] for u in files)


def test_sampled_ratings_are_returned_as_written(spark, tables, scratch):
    """The rows come from one table, not from a file for each user."""
    rows = recommender.user_rating_sample_report(spark, tables, out_dir=f"{scratch}/sample")
    users = {r.user_id for r in rows.collect()}
    folders = {n for n in names_in(spark, f"{scratch}/sample/reports") if n.startswith("user_id=")}
    assert folders == {f"user_id={u}" for u in users} and len(rows.inputFiles()) < len(users)


def test_window_counts_are_stamped_without_a_shuffle(spark):
    rows = [(0, i, f"client {i % 50}", 1000 * i, "news", f"news/{i:064d}") for i in range(3000)]
    clicks, threshold = spark.createDataFrame(rows, CLICKS), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # less than the counts and more than one row per window
    try:
        views = clickstream.window_views(clicks, 120_000, 60_000)
        assert views.count() == 6000
        assert "Exchange hashpartitioning" not in views._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
