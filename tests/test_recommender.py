"""Split, baseline, error metric and ALS properties on small generated ratings."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from clickwise.operators import factors, recommender as rec, titles
from clickwise.plans import recommender as plans


def test_rmse_example(spark):
    pairs = spark.createDataFrame([(3.0, 4.0), (5.0, 5.0), (2.0, 4.0)], "prediction double, rating double")
    row = rec.rmse(pairs).collect()[0]
    assert row.n == 3 and abs(row.rmse - (5 / 3) ** 0.5) < 1e-12
    empty = rec.rmse(pairs.where(F.lit(False))).collect()[0]
    assert empty.n == 0 and empty.rmse is None


def test_split_keeps_pairs_together(spark):
    rows = [(u, i, float(1 + (u + i) % 5)) for u in range(50) for i in range(20)] * 2
    split = rec.train_test_split(spark.createDataFrame(rows, "user_id int, item_id int, rating double"))
    per_pair = split.groupBy("user_id", "item_id").agg(F.countDistinct("split").alias("k"))
    assert per_pair.where("k > 1").count() == 0
    share = split.where("split = 'train'").count() / split.count()
    assert 0.75 < share < 0.85


def test_prediction_join_squares_repeats(spark):
    preds = spark.createDataFrame([(1, 1, 3.0)] * 2, "user_id int, item_id int, prediction double")
    actual = spark.createDataFrame([(1, 1, 4.0)] * 2, "user_id int, item_id int, rating double")
    assert rec.prediction_vs_actual(preds, actual).count() == 4


def test_baseline_drops_unseen(spark):
    train = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (2, 10, 2.0)], "user_id int, item_id int, rating double")
    base = rec.mean_rating_baseline(train)
    pairs = spark.createDataFrame([(2, 10), (3, 10), (1, 12)], "user_id int, item_id int")
    assert [tuple(r) for r in rec.baseline_predict(base, train, pairs).collect()] == [(2, 10, 3.0)]


def _planted(spark, n_users=200, n_items=100, seed=3):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(n_users, 2)), rng.normal(size=(n_items, 2))
    full = 3 + u @ v.T
    rows = [(int(a), int(b), float(full[a, b] + rng.normal(scale=0.1)))
            for a in range(n_users) for b in range(n_items) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def test_als_recovers_planted_low_rank_and_scores_are_dot_products(spark):
    split = rec.train_test_split(_planted(spark))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = rec.fit_als(train, rank=10, max_iter=5, reg_param=0.01)
    scored = rec.als_predict_pairs(model, test)
    joined = rec.prediction_vs_actual(scored, test)
    als_rmse = rec.rmse(joined).collect()[0].rmse
    mean = train.agg(F.avg("rating")).collect()[0][0]
    mean_rmse = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).collect()[0][0]
    assert als_rmse < mean_rmse
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in scored.limit(50).collect():
        dot = float(users[r.user_id] @ items[r.item_id])
        assert abs(r.prediction - dot) <= 1e-5 * max(1.0, abs(dot))
    factors = rec.factor_table(model)
    assert factors.groupBy("kind", "id").count().where("count > 1").count() == 0


def test_als_top_n_equals_brute_force_and_cold_pairs_drop(spark):
    ratings = _planted(spark, 30, 25, seed=5)
    model = rec.fit_als(ratings)
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(25)], "item_id int, title string")
    recs = rec.als_recommend_items(model, titles, 10)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for user in list(users)[:5]:
        got = [r.item_id for r in recs.where(F.col("user_id") == user).orderBy("rank").collect()]
        scores = {i: float(users[user] @ f) for i, f in items.items()}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:10]
        assert [round(scores[i], 4) for i in got] == [round(scores[i], 4) for i in best]
    cold = spark.createDataFrame([(999, 1), (1, 999)], "user_id int, item_id int")
    assert rec.als_predict_pairs(model, cold).count() == 0


def test_user_sample_cap_and_share(spark):
    rows = [(u, i, 4.0, f"t{i}") for u in range(300) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, title string")
    sample = rec.user_rating_sample(df)
    assert sample.groupBy("user_id").count().where("count > 10").count() == 0
    n = sample.count()
    expected, sd = 0.1 * 9000, (9000 * 0.1 * 0.9) ** 0.5
    assert abs(n - expected) < 4 * sd


def test_equal_ratings_are_drawn_one_by_one(spark):
    """Thirty equal ratings of a user must not be kept or dropped as one."""
    rows = [(u, 7, 4.0, "t") for u in range(300) for _ in range(30)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, title string")
    kept = rec.user_rating_sample(df).groupBy("user_id").count().collect()
    assert max(r["count"] for r in kept) <= 10 and len(kept) > 250
    assert abs(sum(r["count"] for r in kept) - 900) < 4 * 810**0.5
    titles = spark.createDataFrame([(7, "t")], "item_id int, title string")
    sampled = rec.sample_predictions(df.select("user_id", "item_id", "rating"), titles, 0.1)
    assert abs(sampled.count() - 900) < 4 * 810**0.5 and sampled.select("user_id").distinct().count() > 250


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "id int, features array<float>")


def test_best_items_settle_ties_and_leave_out_known_ones(spark, monkeypatch):
    monkeypatch.setattr(factors, "ITEM_BLOCK", 7)
    rng = np.random.default_rng(2)
    users = {u: rng.integers(-2, 3, 3) for u in range(40)}
    items = {i: rng.integers(-2, 3, 3) for i in range(60, 0, -2)}  # small whole numbers, so many scores are equal
    known = [(u, i) for u in users for i in range(70) if rng.random() < 0.2] + [(3, i) for i in items] + [(999, 2)]
    seen = spark.createDataFrame(known, "user_id int, item_id int")
    for n, out in ((5, None), (5, seen), (100, seen)):
        left_out = set(known) if out else set()
        want = {(u, rank, i, float(users[u] @ items[i])) for u in users for rank, i in
                enumerate(sorted((i for i in items if (u, i) not in left_out), key=lambda i: (-(users[u] @ items[i]), i))[:n], 1)}
        assert set(map(tuple, factors.best_items(_vectors(spark, users), _vectors(spark, items), n, out).collect())) == want


def test_best_items_pass_over_groups_that_cannot_hold_one(spark):
    rng = np.random.default_rng(5)
    topics = np.eye(6)[rng.integers(0, 6, 3000)]
    items = {i: v for i, v in enumerate((topics + rng.normal(0, 0.05, (3000, 6))) * rng.uniform(0.5, 2, (3000, 1)))}
    users = {u: np.eye(6)[u % 6] + rng.normal(0, 0.05, 6) for u in range(50)}
    known = [(u, i) for u in range(0, 50, 2) for i in range(0, 3000, 3)]
    found = factors.best_items(_vectors(spark, users), _vectors(spark, items), 10, spark.createDataFrame(known, "user_id int, item_id int"))
    got = {(r.user_id, r["rank"]): r.item_id for r in found.collect()}
    want = {(u, rank): i for u in users for rank, i in enumerate(
        sorted((i for i in items if u % 2 or i % 3), key=lambda i: -(users[u] @ items[i]))[:10], 1)}
    assert got == want
    rows = factors.grouped(pa.array([{"item_id": i, "features": v} for i, v in items.items()]))
    vectors, asked = np.array([r["features"] for r in rows.to_pylist()]), np.array(list(users.values()))
    bars = np.sort(asked @ vectors.T, axis=1)[:, -10]
    near = factors.may_reach(asked, bars, vectors)
    assert sorted(rows.field("item_id").to_pylist()) == sorted(items) and near.mean() < 0.25
    best = np.add.reduceat(asked @ vectors.T >= bars[:, None], np.arange(0, 3000, factors.GROUP_ITEMS), axis=1) > 0
    assert near[best].all()


def test_new_users_get_the_least_squares_vector(spark):
    rng = np.random.default_rng(9)
    items = {i: rng.normal(size=4).astype(np.float32) for i in range(30)}
    ratings = [(u, int(i), float(rng.integers(1, 6))) for u in range(12) for i in rng.integers(0, 40, 3 * u)] + [(77, 35, 4.0)]
    table = spark.createDataFrame(ratings, "user_id int, item_id int, rating double")
    got = {r.id: np.array(r.features) for r in factors.new_user_vectors(table, _vectors(spark, items), 0.05).collect()}
    for u in range(1, 12):
        own = [(items[i].astype(float), r) for user, i, r in ratings if user == u and i in items]
        v, r = np.array([x for x, _ in own]), np.array([y for _, y in own])
        rows = np.vstack([v, np.sqrt(0.05 * len(v)) * np.eye(4)])  # the penalty as four more rows
        want = np.linalg.lstsq(rows, np.concatenate([r, np.zeros(4)]), rcond=None)[0]
        assert np.allclose(got[u], want)
    assert 77 not in got and 0 not in got


def test_ranking_metrics_by_hand(spark):
    top = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 10, 1), (2, 11, 2)], "user_id int, item_id int, rank long")
    relevant = spark.createDataFrame([(1, 10), (1, 12), (1, 12), (1, 50), (2, 99), (3, 10)], "user_id int, item_id int")
    got = {r.user_id: tuple(r)[1:] for r in factors.ranking_metrics(top, relevant, n=3).collect()}
    best = 1 + 1 / np.log2(3) + 0.5
    assert got[1][:2] == (3, 2) and np.allclose(got[1][2:], (2 / 3, 2 / 3, 1.5 / best))
    assert got[2] == got[3] == (1, 0, 0.0, 0.0, 0.0)


def test_tuning_chooses_one_setting_and_saves_it(spark, data_root, scratch):
    data_dir, out = str(data_root / "sf0.001"), f"{scratch}/tuned"
    rows = plans.tune_recommender(spark, data_dir, (2, 5), (0.1, 1.0), out).collect()
    assert len(rows) == 4 and len({r.n for r in rows}) == 1
    assert [r.rmse for r in rows if r.chosen] == [min(r.rmse for r in rows)]
    model, chosen = ALSModel.load(f"{out}/model"), next(r for r in rows if r.chosen)
    assert model.rank == chosen["rank"] and spark.read.parquet(f"{out}/test").first().n > 0


def test_unknown_items_fail_by_default(spark):
    ratings = spark.createDataFrame([(1, 5, 3.0), (1, 6, 4.0)], "user_id int, item_id int, rating double")
    aliases = spark.createDataFrame([(5, "a")], "item_id int, title string")
    with pytest.raises(Exception, match="unknown item id 6"):
        titles.attach_titles(ratings, aliases).collect()
    assert titles.attach_titles(ratings, aliases, "drop").count() == 1
