"""Small hand-made cases for windows, title aliases and graph patterns."""

import random

from pyspark.sql import functions as F

from clickwise.operators import graph as g, titles as t
from clickwise.plans import clickstream, graph as graph_jobs
from clickwise.sources import lines


def _clicks(spark):
    rows = [(0, i, c, s * 1000, "T", "P") for i, (c, s) in enumerate([("a", 10), ("a", 20), ("b", 70), ("a", 75), ("c", 130)])]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, client_id string, ts_ms long, topic string, page string")


def test_approximate_uniques_job(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    exact = clickstream.page_unique_visitors(spark, data_dir).drop("batch_ts")
    est = clickstream.page_unique_visitors_approx(spark, data_dir)
    assert est.columns == ["window_start", "batch_ts", "topic", "page", "visits_est"]
    pairs = exact.join(est, ["window_start", "topic", "page"])
    assert pairs.count() == exact.count() == est.count()
    assert pairs.where("abs(visits_est - visits) > greatest(1, 0.05 * visits)").isEmpty()


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_alias_resolution(spark):
    catalog = _lines(spark, ["1,2001,Amelie", "2,2003,The MATRIX", "3,1990,hamlet", "4,NULL,lost reel", "6,2004,I, robot",
                             "item_id,year,title", "", "x,1,y", "nocomma"])
    canonical = _lines(spark, ["Amélie,2001", "The Matrix,1999", "Hamlet,1990", "Hamlet,1990", "Lost Reel,????",
                               "I, Robot,2004"])
    index = t.canonical_title_index(lines.canonical_rows(canonical))
    got = {r.item_id: (r.title, r.matched) for r in t.resolve_title_aliases(lines.catalog_rows(catalog), index).collect()}
    assert got == {1: ("Amélie", True), 2: ("The MATRIX", False), 3: ("hamlet", False), 4: ("Lost Reel", True),
                   6: ("I, Robot", True)}
    cut = {r.item_id: r.title for r in t.resolve_title_aliases(lines.catalog_rows(catalog, True), index).collect()}
    assert cut[6] == "I"
    summary = {r.outcome: r.items for r in t.alias_match_summary(lines.catalog_rows(catalog), index).collect()}
    assert summary == {"unique": 3, "ambiguous": 1, "none": 1}
    rejected = lines.decode_catalog_lines(catalog).where(F.col("reject_reason").isNotNull()).count()
    assert rejected == 4


def test_canonical_lines_split_at_last_comma(spark):
    rows = lines.canonical_rows(_lines(spark, ["I, Robot,2004", "  Up , 2009 ", "1999", ",", "No Year,"])).collect()
    assert [(r.title, r.year) for r in rows] == [("I, Robot", 2004), ("Up", 2009), ("", 1999), ("", 0), ("No Year", 0)]


def test_attach_titles_fails_or_drops(spark):
    import pytest
    ratings = spark.createDataFrame([(1, 10, 4.0), (2, 99, 3.0)], "user_id int, item_id int, rating double")
    aliases = spark.createDataFrame([(10, "Up", True)], "item_id int, title string, matched boolean")
    assert t.attach_titles(ratings, aliases, "drop").count() == 1
    assert [r.item_id for r in t.unknown_items(ratings, aliases).collect()] == [99]
    with pytest.raises(Exception):
        t.attach_titles(ratings, aliases, "fail").collect()


def _graph(spark):
    names = {1: "A", 2: "B", 3: "C", 11: "X", 12: "Y", 13: "Z"}
    people = spark.createDataFrame(
        [(i, n, ["Director"] if i > 10 else ["Actor"]) for i, n in names.items()],
        "person_id long, name string, labels array<string>")
    movies = spark.createDataFrame([(100 + m, f"m{m}", None) for m in range(1, 9)], "movie_id long, title string, released int")
    acts = [(1, m) for m in (1, 2, 3, 4, 7)] + [(2, m) for m in range(1, 7)] + [(3, m) for m in (1, 2, 3, 8)]
    acts_in = spark.createDataFrame([(a, 100 + m) for a, m in acts], "person_id long, movie_id long")
    directed = spark.createDataFrame([(11, 101), (11, 105), (12, 106), (13, 107)], "person_id long, movie_id long")
    rated = spark.createDataFrame([(1, 101, 4.0), (1, 105, 4.5), (2, 105, 5.0), (2, 106, 4.0), (3, 106, 3.9), (3, 108, 5.0)],
                                  "user_id long, movie_id long, stars double")
    a = g.actor_edges(people, acts_in, movies)
    d = g.director_edges(people, directed, movies)
    r = g.rated_edges(rated, movies)
    return movies, rated, a, d, r


def test_graph_patterns(spark):
    movies, rated, a, d, r = _graph(spark)
    fans = {(x.director_id, x.user_id): x.n_paths for x in g.director_fans(d, r).collect()}
    assert {k: v for k, v in fans.items() if k[0] == 11} == {(11, 1): 2, (11, 2): 1}
    costars = g.frequent_costars(a)
    assert {(x.actor_id, x.costar_id, x.shared_movies) for x in costars.collect()} == {(1, 2, 4), (2, 1, 4)}
    crm = {(x.actor_id, x.movie_id): x.n_paths for x in g.costar_rated_movies(costars, a, r).collect()}
    assert {k: v for k, v in crm.items() if k[0] == 1} == {(1, 105): 2}
    assert {(x.director_id, x.n_paths) for x in g.directors_with_fans(d, r).collect()} == {(11, 3), (12, 1)}
    assert {x.title for x in g.rated_movie_titles(movies, rated).collect()} == {"m1", "m5", "m6", "m8"}
    mwa = {(x.actor_b, x.movie_id) for x in g.movies_without_actor(costars, a).collect() if x.actor_a == 1}
    assert mwa == {(2, 105), (2, 106)}
    assert {(x.director_id, x.user_id) for x in g.director_repeat_fans(d, r).collect()} == {(11, 1)}
    audience = {(x.actor_id, x.user_id) for x in g.costar_audience(g.costar_rated_movies(costars, a, r), a, r).collect()}
    assert {u for act, u in audience if act == 1} == {2}


def test_rated_edges_by_title(spark):
    movies = spark.createDataFrame([(1, "Up"), (2, "Up"), (3, "Heat")], "movie_id long, title string")
    rows = spark.createDataFrame([(7, "Up", 4.5), (8, "up", 3.0), (9, "Heat", 2.0), (9, "Heat", 2.0)],
                                 "user_id int, title string, stars double")
    edges = sorted(tuple(x) for x in g.rated_edges_by_title(rows, movies).collect())
    assert edges == [(7, 1, 4.5), (7, 2, 4.5), (9, 3, 2.0), (9, 3, 2.0)]


def test_actor_distance_equals_brute_force(spark, scratch):
    rng = random.Random(4)
    edges = {(rng.randrange(60), 100 + rng.randrange(45)) for _ in range(95)}
    movies_of = lambda actor: {m for a, m in edges if a == actor}
    starts = {3, 7}
    want, frontier = dict.fromkeys(starts, 0), starts
    while frontier:
        met = {a for a in range(60) for b in frontier if movies_of(a) & movies_of(b)} - set(want)
        want |= dict.fromkeys(met, max(want.values()) + 1)
        frontier = met
    table = spark.createDataFrame([*edges, *edges], "actor_id long, movie_id long")
    first = spark.createDataFrame([(s,) for s in starts], "actor_id long")
    got = g.actor_distance(table, first, f"{scratch}/distance").collect()
    assert len(got) == len(want) and {r.actor_id: r.distance for r in got} == want and max(want.values()) > 2
    assert g.actor_distance(table, first.limit(0), f"{scratch}/none").count() == 0


def test_costars_of_one_actor_equal_the_whole(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    whole = graph_jobs.frequent_costars(spark, data_dir)
    names = spark.read.parquet(f"{data_dir}/people.parquet").selectExpr("person_id as actor_id", "name")
    name = whole.join(names, "actor_id").first()["name"]
    want = whole.join(names.where(F.col("name") == name), "actor_id", "left_semi").collect()
    assert sorted(want) == sorted(graph_jobs.frequent_costars(spark, data_dir, name).collect())


def test_title_suggestions_equal_brute_force(spark):
    catalog = [(1, 1999, "The Matrx"), (1, 0, "The Matrx"), (2, 2004, "Up"), (3, 1990, "!!"), (4, 1950, "Hamlet, Prince"), (5, 2001, "Zzyzx Qq")]
    canonical = [("The Matrix", 1999), ("The Matrix", 2003), ("Matrix Thee", 1999), ("Up", 2009), ("Hamlet", 1948), ("Hamlet", 1990), ("Prince", 1950), ("The Mat", 1980)] * 2
    key = lambda title: "".join(c for c in title.lower() if c.isalnum())
    parts = lambda title: {key(title)[i : i + 3] for i in range(max(len(key(title)) - 2, 1))} - {""}
    want = set()
    for item, year, title in catalog:
        alike = [(len(parts(title) & parts(t)) / len(parts(title) | parts(t)), t, y) for t, y in set(canonical) if parts(title) & parts(t)]
        alike.sort(key=lambda c: (-c[0], abs(year - c[2]), c[1], c[2]))
        want |= {(item, year, title, rank, t, y, s) for rank, (s, t, y) in enumerate(alike[:3], 1)}
    items = spark.createDataFrame([(*c, key(c[2])) for c in catalog], "item_id int, year int, title string, title_key string")
    others = spark.createDataFrame([(*c, key(c[0])) for c in canonical], "title string, year int, title_key string")
    assert set(map(tuple, t.suggest_title_matches(items, others).collect())) == want


def test_title_suggestions_are_the_same_in_small_blocks(spark, monkeypatch):
    """Titles are compared block by block, so no step holds all pairs that share a part."""
    words = ["River", "Rivers", "Riverside", "Driver", "Arrival", "Rival"]
    items = spark.createDataFrame([(i, 1990 + i, w, w.lower()) for i, w in enumerate(words)], "item_id int, year int, title string, title_key string")
    others = spark.createDataFrame([(f"{w} {n}", 1985 + n, f"{w}{n}".lower()) for w in words for n in range(5)], "title string, year int, title_key string")
    want = sorted(t.suggest_title_matches(items, others).collect())
    monkeypatch.setattr(t, "BLOCK_TITLES", 4)
    assert len(want) == 18 and sorted(t.suggest_title_matches(items, others).collect()) == want
