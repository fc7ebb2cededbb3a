"""Recommender jobs: ratings and pairs ingest, split, baseline, ALS, reports, scoring."""

from __future__ import annotations

from itertools import product

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import export, factors, recommender as rec, titles as title_ops
from clickwise.plans import titles as title_plans
from clickwise.session import new_work_dir
from clickwise.sources import lines
from clickwise.sources.quarantine import read_accepted, write_with_quarantine
from clickwise.sources.tables import read_for_parsing, read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ratings, decoded lazily."""
    return lines.rating_rows(read_for_parsing(spark, data_dir, "rating_lines"))


def scoring_pairs(spark: SparkSession, data_dir: str, user_first: bool = True) -> DataFrame:
    return lines.scoring_pair_rows(read_table(spark, data_dir, "scoring_lines"), user_first)


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings (user_id, item_id, rating) written as a table; bad lines quarantined."""
    out = out_dir or new_work_dir(spark, "ratings")
    decoded = lines.decode_rating_lines(read_for_parsing(spark, data_dir, "rating_lines"))
    write_with_quarantine(decoded, out, ["user_id", "item_id", "rating"], ["line", "reject_reason"])
    return read_accepted(spark, out, ["user_id", "item_id", "rating"])


def ingest_scoring_pairs(spark: SparkSession, data_dir: str, user_first: bool = True,
                         out_dir: str | None = None) -> DataFrame:
    """Pairs to score (user_id, item_id); bad lines quarantined."""
    out = out_dir or new_work_dir(spark, "pairs")
    decoded = lines.decode_scoring_lines(read_table(spark, data_dir, "scoring_lines"), user_first)
    write_with_quarantine(decoded, out, ["user_id", "item_id"], ["line", "reject_reason"])
    return read_accepted(spark, out, ["user_id", "item_id"])


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_plans.resolve_title_aliases(spark, data_dir)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their items' titles; an item without a title fails the job."""
    titled = title_ops.attach_titles(ratings(spark, data_dir), aliases(spark, data_dir))
    return titled.select("user_id", "item_id", "rating", "title")


def attach_known_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings with their items' titles; unknown items are dropped and reported under ``unknown_items``."""
    out = out_dir or new_work_dir(spark, "titled")
    rows, al = ratings(spark, data_dir), aliases(spark, data_dir)
    title_ops.unknown_items(rows, al).write.parquet(f"{out}/unknown_items")
    return title_ops.attach_titles(rows, al, "drop").select("user_id", "item_id", "rating", "title")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = rec.SPLIT_SEED,
                     train_fraction: float = 0.8) -> DataFrame:
    return rec.train_test_split(ratings(spark, data_dir), seed, train_fraction)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_test_split(spark, data_dir)
    return split.where(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_test_split(spark, data_dir)
    return split.where(F.col("split") == "test").drop("split")


def mean_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item mean training rating."""
    return rec.mean_rating_baseline(training_rows(spark, data_dir))


def user_rating_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, cap: int = 10) -> DataFrame:
    """About one in ten of each user's titled ratings, at most ten per user."""
    return rec.user_rating_sample(attach_known_titles(spark, data_dir), fraction, cap)


def user_rating_sample_report(spark: SparkSession, data_dir: str, user_id: int | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Per-user text report of sampled ratings, ``<title> (<rating>)``."""
    out = out_dir or new_work_dir(spark, "sample_report")
    sample = user_rating_sample(spark, data_dir)
    if user_id is not None:
        sample = sample.where(F.col("user_id") == user_id)
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), "item_id", "title")
    rows = sample.select("user_id", F.row_number().over(w).alias("rank"),
                         export.report_line(F.col("title"), F.col("rating"), one_decimal=True).alias("line"))
    rows.write.parquet(f"{out}/lines")
    kept = spark.read.parquet(f"{out}/lines")
    export.write_short_user_reports(kept, f"{out}/reports")
    return kept.select("user_id", "line")


# --- ALS -------------------------------------------------------------------------------------

def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> ALSModel:
    """Fit ALS on the training split and save the model for later scoring."""
    model = rec.fit_als(training_rows(spark, data_dir))
    model.write().save(model_dir or new_work_dir(spark, "als_model"))
    return model


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor vectors of every trained user and item."""
    return rec.factor_table(train_model(spark, data_dir))


def als_recommend_items(spark: SparkSession, data_dir: str, n: int = 10, user_id: int | None = None) -> DataFrame:
    """The ten best items with titles of each trained user, or of one."""
    model = train_model(spark, data_dir)
    titles = title_ops.one_title_per_item(aliases(spark, data_dir))
    return rec.als_recommend_items(model, titles, n, None if user_id is None else [user_id])


def als_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of the scoring pairs whose user and item were trained."""
    return rec.als_predict_pairs(train_model(spark, data_dir), scoring_pairs(spark, data_dir))


def recommend_for_new_users(model: ALSModel, new_ratings: DataFrame, titles: DataFrame, n: int = 10,
                            reg_param: float = 0.01, user_ids: list[int] | None = None) -> DataFrame:
    """The n best items for users who joined after the model was trained: (user_id, rank, item_id, title, score).

    Their vectors follow from their own ratings and the saved item vectors; the model isn't changed.  Items
    they have rated are left out.  ``titles`` must hold one title per item.
    """
    if user_ids is not None:
        new_ratings = new_ratings.where(F.col("user_id").isin(user_ids))
    users = factors.new_user_vectors(new_ratings, model.itemFactors, reg_param)
    return rec.with_titles(factors.best_items(users, model.itemFactors, n, new_ratings), titles)


def evaluate_recommendations(spark: SparkSession, data_dir: str, n: int = 10, min_rating: float = 4.0,
                             out_dir: str | None = None) -> DataFrame:
    """How well each user's n recommended items match the held-out items they rated highly.

    Items of the user's training ratings aren't recommended.  The means over all users are written
    to ``means`` in the output folder.
    """
    out = out_dir or new_work_dir(spark, "evaluate_ranking")
    split = rec.train_test_split(ingest_ratings(spark, data_dir, f"{out}/ratings"))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = rec.fit_als(train)
    model.write().save(f"{out}/model")
    relevant = test.where(F.col("rating") >= min_rating).select("user_id", "item_id")
    trained = model.userFactors.join(relevant.select(F.col("user_id").alias("id")), "id", "left_semi")
    relevant = relevant.join(trained.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    recommended = factors.best_items(trained, model.itemFactors, n, train.select("user_id", "item_id"))
    factors.ranking_metrics(recommended, relevant, n).write.parquet(f"{out}/users")
    found = spark.read.parquet(f"{out}/users")
    found.agg(F.count("*").alias("users"), *(F.avg(c).alias(c) for c in ("precision", "recall", "ndcg"))).write.parquet(f"{out}/means")
    return found


def tune_recommender(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (10, 20),
                     reg_params: tuple[float, ...] = (0.01, 0.05, 0.1), out_dir: str | None = None) -> DataFrame:
    """(rank, reg_param, n, rmse, chosen): the error of each setting on held-out training ratings.

    Training ratings are split once more; each setting learns from one part and is judged on the other.  The
    setting with the least error is fitted again on all training ratings and saved to ``model`` in the
    output folder, with its error on the test ratings, which play no part in the choice, beside it in ``test``.
    """
    out = out_dir or new_work_dir(spark, "tune")
    split = rec.train_test_split(ingest_ratings(spark, data_dir, f"{out}/ratings"))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    rec.train_test_split(train, seed=rec.SPLIT_SEED + 1).write.partitionBy("split").parquet(f"{out}/inner")
    inner = spark.read.parquet(f"{out}/inner")
    fit, valid = (inner.where(F.col("split") == part).drop("split") for part in ("train", "test"))

    def error(model: ALSModel, rows: DataFrame):
        return rec.rmse(model.transform(rows)).first()

    found = []
    for rank, reg_param in product(ranks, reg_params):
        result = error(rec.fit_als(fit, rank=rank, reg_param=reg_param), valid)
        found.append((rank, reg_param, result["n"], result["rmse"]))
    best = min(found, key=lambda f: float("inf") if f[3] is None else f[3])
    model = rec.fit_als(train, rank=best[0], reg_param=best[1])
    model.write().save(f"{out}/model")
    rec.rmse(model.transform(test)).write.parquet(f"{out}/test")
    return spark.createDataFrame([(*f, f is best) for f in found], "rank int, reg_param double, n bigint, rmse double, chosen boolean")


def train_and_evaluate_recommender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, split, train, score the test rows and report (n, rmse)."""
    out = out_dir or new_work_dir(spark, "evaluate")
    split = rec.train_test_split(ingest_ratings(spark, data_dir, f"{out}/ratings"))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = rec.fit_als(train)
    model.write().save(f"{out}/model")
    joined = rec.prediction_vs_actual(rec.als_predict_pairs(model, test), test)
    result = rec.rmse(joined)
    result.write.parquet(f"{out}/rmse")
    return spark.read.parquet(f"{out}/rmse")


def score_qualifying_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the qualifying pairs with the model and write them as prediction lines."""
    out = out_dir or new_work_dir(spark, "qualifying")
    pairs = ingest_scoring_pairs(spark, data_dir, out_dir=f"{out}/pairs")
    scored = rec.als_predict_pairs(train_model(spark, data_dir, f"{out}/model"), pairs)
    rows = export.with_prediction_lines(scored.withColumnRenamed("prediction", "rating"))
    rows.write.parquet(f"{out}/scored")
    kept = spark.read.parquet(f"{out}/scored")
    export.write_lines(kept, f"{out}/lines")
    return kept


def recommend_for_user_report(spark: SparkSession, data_dir: str, user_id: int | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Per-user text report of the ten recommended titles with scores."""
    out = out_dir or new_work_dir(spark, "recommend_report")
    recs = als_recommend_items(spark, data_dir, user_id=user_id)
    rows = recs.where(F.col("title").isNotNull()).select(
        "user_id", "rank", export.report_line(F.col("title"), F.col("score")).alias("line"))
    rows.write.parquet(f"{out}/lines")
    kept = spark.read.parquet(f"{out}/lines")
    export.write_short_user_reports(kept, f"{out}/reports")
    return kept
