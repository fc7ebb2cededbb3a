"""Rating recommender: reproducible split and samples, baseline, ALS, error metrics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.sampling import unit_hash
from clickwise.operators.factors import best_items

SPLIT_SEED = 42


def train_test_split(ratings: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8) -> DataFrame:
    """Label each rating 'train' or 'test' from a hash of (seed, user, item).

    Independent of row order and partitioning; repeats of a pair share a split.
    """
    u = unit_hash(seed, F.col("user_id"), F.col("item_id"))
    return ratings.withColumn("split", F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def mean_rating_baseline(train: DataFrame) -> DataFrame:
    """Per item: number of training ratings and their mean."""
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def baseline_predict(baseline: DataFrame, train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score pairs with their item's mean rating; pairs with an unseen user or item drop."""
    users = train.select("user_id").distinct()
    scored = pairs.join(baseline.select("item_id", F.col("mean_rating").alias("prediction")), "item_id")
    return scored.join(users, "user_id", "left_semi").select("user_id", "item_id", "prediction")


def prediction_vs_actual(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join on (user_id, item_id); a pair present k times on both sides gives k*k rows."""
    return predictions.select("user_id", "item_id", "prediction").join(
        actuals.select("user_id", "item_id", "rating"), ["user_id", "item_id"])


def rmse(pairs: DataFrame) -> DataFrame:
    """One row: n pairs and the root mean squared error (null with no pairs)."""
    err = F.col("prediction") - F.col("rating")
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def _with_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Each row with a reproducible draw ``_u`` of its own in [0, 1), equal rows included.

    Equal rows are counted, which combines them before the shuffle, and told apart by a running number.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    numbered = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    return numbered.select(*columns, unit_hash(seed, *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns), F.col("_copy")).alias("_u"))


def user_rating_sample(rows: DataFrame, fraction: float = 0.1, cap: int = 10, seed: int = 7) -> DataFrame:
    """Keep each rating with probability ``fraction`` (reproducibly), at most ``cap`` per user.

    The cap is a filtered ``row_number`` ordered by the same draw, so each task keeps at
    most ``cap`` rows per user before the shuffle, even for the heaviest users.
    """
    kept = _with_draws(rows.select("user_id", "item_id", "title", "rating"), seed).where(F.col("_u") < fraction)
    w = Window.partitionBy("user_id").orderBy("_u", "item_id", "rating", "title")
    return kept.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cap).select(
        "user_id", "item_id", "title", "rating")


def sample_predictions(predictions: DataFrame, titles: DataFrame, fraction: float = 0.05, seed: int = 5) -> DataFrame:
    """Keep about ``fraction`` of predictions, as (user_id, title, rating).

    ``titles`` must hold one title per item; predictions of items without one drop.
    """
    kept = _with_draws(predictions.select("user_id", "item_id", "rating"), seed).where(F.col("_u") < fraction)
    return kept.join(titles.select("item_id", "title"), "item_id").select(
        "user_id", "title", F.col("rating").cast("double").alias("rating"))


# --- alternating least squares -------------------------------------------------------------

def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01, seed: int = 42,
            blocks: int | None = None, implicit: bool = False, alpha: float = 1.0) -> ALSModel:
    """ALS with the given settings (Spark's defaults differ, so all are set).

    Ratings are opinions to be met, or with ``implicit`` counts that show interest: a count c weighs
    1 + ``alpha`` * c, and a pair without one is weak evidence of no interest.
    The training ratings are persisted for the fit alone; unseen users or items score nothing
    (``coldStartStrategy='drop'``).  Factors are split into ``blocks`` blocks, by default one for
    each core of the cluster.
    """
    blocks = blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    data = train.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=implicit, alpha=alpha,
              nonnegative=False, userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks)
    try:
        return als.fit(data)
    finally:
        data.unpersist()


def factor_table(model: ALSModel) -> DataFrame:
    """(kind, id, features) for every trained user ('user') and item ('item')."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def als_predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Dot-product scores of (user, item) pairs; pairs with an unseen side drop."""
    scored = model.transform(pairs.select("user_id", "item_id"))
    return scored.select("user_id", "item_id", F.col("prediction").cast("double").alias("prediction"))


def als_recommend_items(model: ALSModel, titles: DataFrame, n: int = 10, user_ids: list[int] | None = None) -> DataFrame:
    """Each trained user's n best-scoring items: (user_id, rank, item_id, title, score), ties by item_id.

    With ``user_ids`` only these users are scored.  ``titles`` must hold one title per item.
    """
    users = model.userFactors if user_ids is None else model.userFactors.where(F.col("id").isin(user_ids))
    return with_titles(best_items(users, model.itemFactors, n), titles)


def with_titles(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    return ranked.join(titles.select("item_id", "title"), "item_id", "left").select("user_id", "rank", "item_id", "title", "score")
