"""Film-graph jobs: fan and co-star pattern queries, and loading predicted ratings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import graph as g, recommender as rec, titles as title_ops
from clickwise.operators.graph_store import GraphStore
from clickwise.plans import recommender as rec_plans
from clickwise.session import new_work_dir
from clickwise.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _d_edges(spark, data_dir):
    return g.director_edges(_t(spark, data_dir, "people"), _t(spark, data_dir, "directed"), _t(spark, data_dir, "movies"))


def _a_edges(spark, data_dir):
    return g.actor_edges(_t(spark, data_dir, "people"), _t(spark, data_dir, "acts_in"), _t(spark, data_dir, "movies"))


def _r_edges(spark, data_dir):
    return g.rated_edges(_t(spark, data_dir, "rated"), _t(spark, data_dir, "movies"))


def _by_name(spark, data_dir, df, id_name, name):
    if name is None:
        return df
    chosen = _t(spark, data_dir, "people").where(F.col("name") == name).select(F.col("person_id").alias(id_name))
    return df.join(chosen, id_name, "left_semi")


def director_fans(spark: SparkSession, data_dir: str, director: str | None = None, min_stars: float = 4.0) -> DataFrame:
    """Users who rated a director's movie at ``min_stars`` or more, with path counts."""
    d = _by_name(spark, data_dir, _d_edges(spark, data_dir), "director_id", director)
    return g.director_fans(d, _r_edges(spark, data_dir), min_stars)


def directors_with_fans(spark: SparkSession, data_dir: str, min_stars: float = 4.0) -> DataFrame:
    """Directors with at least one qualifying rating path."""
    return g.directors_with_fans(_d_edges(spark, data_dir), _r_edges(spark, data_dir), min_stars)


def director_repeat_fans(spark: SparkSession, data_dir: str, director: str | None = None,
                         min_stars: float = 4.0) -> DataFrame:
    """Users who liked more than one of a director's movies."""
    d = _by_name(spark, data_dir, _d_edges(spark, data_dir), "director_id", director)
    return g.director_repeat_fans(d, _r_edges(spark, data_dir), min_stars)


def _costars(spark: SparkSession, data_dir: str, a_edges: DataFrame, actor: str | None, threshold: int = 3) -> DataFrame:
    """Frequent co-stars of all actors, or of those with a name; these are found from their own movies alone."""
    if actor is None:
        return g.frequent_costars(a_edges, threshold)
    chosen = _t(spark, data_dir, "people").where(F.col("name") == actor).select(F.col("person_id").alias("actor_id"))
    return g.frequent_costars(a_edges, threshold, chosen)


def frequent_costars(spark: SparkSession, data_dir: str, actor: str | None = None, threshold: int = 3) -> DataFrame:
    """Ordered actor pairs sharing more than ``threshold`` movies."""
    return _costars(spark, data_dir, _a_edges(spark, data_dir), actor, threshold)


def costar_rated_movies(spark: SparkSession, data_dir: str, actor: str | None = None) -> DataFrame:
    """Co-stars' highly rated movies that the actor is not in."""
    a = _a_edges(spark, data_dir)
    return g.costar_rated_movies(_costars(spark, data_dir, a, actor), a, _r_edges(spark, data_dir))


def costar_audience(spark: SparkSession, data_dir: str, actor: str | None = None) -> DataFrame:
    """Users who rate the actor's co-stars' movies highly but never rated the actor's."""
    a, r = _a_edges(spark, data_dir), _r_edges(spark, data_dir)
    return g.costar_audience(g.costar_rated_movies(_costars(spark, data_dir, a, actor), a, r), a, r)


def movies_without_actor(spark: SparkSession, data_dir: str, actor_a: str | None = None,
                         actor_b: str | None = None) -> DataFrame:
    """For frequent co-star pairs (A, B): movies B is in and A is not."""
    a = _a_edges(spark, data_dir)
    pairs = _costars(spark, data_dir, a, actor_a)
    pairs = _by_name(spark, data_dir, pairs.withColumnRenamed("costar_id", "b"), "b", actor_b).withColumnRenamed(
        "b", "costar_id")
    return g.movies_without_actor(pairs, a)


def actor_distance(spark: SparkSession, data_dir: str, actor: str | None = None) -> DataFrame:
    """How many shared movies lie between an actor, by default the most active one, and every other."""
    a, people = _a_edges(spark, data_dir), _t(spark, data_dir, "people")
    name = g.most_active_actor(people, a) if actor is None else actor
    starts = g.people_with_label(people, "Actor", "actor_id").where(F.col("name") == name)
    return g.actor_distance(a, starts, new_work_dir(spark, "actor_distance"))


def also_liked_movies(spark: SparkSession, data_dir: str, n: int = 10, min_stars: float = 4.0) -> DataFrame:
    """For every movie the ``n`` others most liked by the same users."""
    return g.also_liked_movies(_r_edges(spark, data_dir), n, min_stars)


def rated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles of rated movies."""
    return g.rated_movie_titles(_t(spark, data_dir, "movies"), _t(spark, data_dir, "rated"))


def load_rated_edges(spark: SparkSession, data_dir: str, rows: DataFrame, load_id: str,
                     root: str | None = None) -> DataFrame:
    """Append RATED edges for (user_id, title, stars) rows to the graph; return the new edges."""
    store = GraphStore(spark, root or new_work_dir(spark, "graph"), _t(spark, data_dir, "rated"))
    edges = g.rated_edges_by_title(rows, _t(spark, data_dir, "movies"))
    return store.load_edges(edges, load_id)


def load_predicted_ratings_to_graph(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                                    out_dir: str | None = None) -> DataFrame:
    """Score the qualifying pairs, sample about 5%, and load them as RATED edges by title."""
    out = out_dir or new_work_dir(spark, "graph_load")
    scored = rec_plans.score_qualifying_pairs(spark, data_dir, f"{out}/scored")
    titles = title_ops.one_title_per_item(rec_plans.aliases(spark, data_dir))
    sampled = rec.sample_predictions(scored, titles, fraction).withColumnRenamed("rating", "stars")
    load_id = hashlib.sha1(f"predictions|{data_dir}|{fraction}".encode()).hexdigest()[:16]
    return load_rated_edges(spark, data_dir, sampled, load_id, f"{out}/graph")
