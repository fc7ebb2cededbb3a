"""Fixed-length pattern queries over a film graph held as node and edge tables.

Edges count only when their endpoints are real nodes: an ACTS_IN or DIRECTED edge needs
a person with the right label and a movie in ``movies``; a RATED edge needs its movie
in ``movies``.  Path counts multiply per-movie edge counts instead of listing paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def people_with_label(people: DataFrame, label: str, id_name: str) -> DataFrame:
    return people.where(F.array_contains("labels", label)).select(F.col("person_id").alias(id_name), "name")


def labelled_edges(people: DataFrame, edges: DataFrame, movies: DataFrame, label: str, id_name: str) -> DataFrame:
    """(id_name, movie_id) edges from people with ``label`` to known movies; repeats kept."""
    persons = people_with_label(people, label, "person_id").select("person_id")
    kept = edges.join(persons, "person_id", "left_semi").join(movies.select("movie_id"), "movie_id", "left_semi")
    return kept.select(F.col("person_id").alias(id_name), "movie_id")


def actor_edges(people: DataFrame, acts_in: DataFrame, movies: DataFrame) -> DataFrame:
    return labelled_edges(people, acts_in, movies, "Actor", "actor_id")


def director_edges(people: DataFrame, directed: DataFrame, movies: DataFrame) -> DataFrame:
    return labelled_edges(people, directed, movies, "Director", "director_id")


def rated_edges(rated: DataFrame, movies: DataFrame) -> DataFrame:
    return rated.join(movies.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "stars")


def director_fans(d_edges: DataFrame, r_edges: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """(director_id, user_id, n_paths) over paths director -> movie <- user, stars >= min_stars.

    Both edge sets are counted per movie first, so the join meets one row per
    (director, movie) and per (movie, user) however many parallel edges exist.
    """
    d = d_edges.groupBy("director_id", "movie_id").agg(F.count(F.lit(1)).alias("d_n"))
    r = r_edges.where(F.col("stars") >= min_stars).groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("r_n"))
    return d.join(r, "movie_id").groupBy("director_id", "user_id").agg(
        F.sum(F.col("d_n") * F.col("r_n")).alias("n_paths"))


def directors_with_fans(d_edges: DataFrame, r_edges: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """(director_id, n_paths): paths to any user, without a per-user intermediate."""
    d = d_edges.groupBy("director_id", "movie_id").agg(F.count(F.lit(1)).alias("d_n"))
    r = r_edges.where(F.col("stars") >= min_stars).groupBy("movie_id").agg(F.count(F.lit(1)).alias("r_n"))
    return d.join(r, "movie_id").groupBy("director_id").agg(F.sum(F.col("d_n") * F.col("r_n")).alias("n_paths"))


def director_repeat_fans(d_edges: DataFrame, r_edges: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """(director_id, user_id, n_movies): users who liked more than one of the director's movies."""
    d = d_edges.select("director_id", "movie_id").distinct()
    r = r_edges.where(F.col("stars") >= min_stars).select("movie_id", "user_id").distinct()
    counts = d.join(r, "movie_id").groupBy("director_id", "user_id").agg(F.count(F.lit(1)).alias("n_movies"))
    return counts.where(F.col("n_movies") > 1)


def frequent_costars(a_edges: DataFrame, threshold: int = 3, actors: DataFrame | None = None) -> DataFrame:
    """(actor_id, costar_id, shared_movies) for ordered pairs sharing more than ``threshold`` movies.

    Actors in ``threshold`` movies or fewer cannot qualify and are removed before the
    self-join; each unordered pair is counted once (a < b) and mirrored at the end.  The
    self-join is skew-split by adaptive execution when one movie has a very large cast.
    With ``actors`` (actor_id) only their pairs are found, starting from their own movies.
    """
    e = a_edges.select("actor_id", "movie_id").distinct()
    busy = e.groupBy("actor_id").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > threshold)
    e = e.join(busy.select("actor_id"), "actor_id", "left_semi")
    a = e.select(F.col("actor_id").alias("a"), "movie_id")
    b = e.select(F.col("actor_id").alias("b"), "movie_id")
    if actors is not None:
        a = a.join(actors.select(F.col("actor_id").alias("a")), "a", "left_semi")
    pairs = a.join(b, "movie_id").where(F.col("a") < F.col("b") if actors is None else F.col("a") != F.col("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_movies")).where(
        F.col("shared_movies") > threshold)
    forward = counts.select(F.col("a").alias("actor_id"), F.col("b").alias("costar_id"), "shared_movies")
    backward = counts.select(F.col("b").alias("actor_id"), F.col("a").alias("costar_id"), "shared_movies")
    return forward.unionByName(backward) if actors is None else forward


def most_active_actor(people: DataFrame, a_edges: DataFrame) -> str | None:
    """The name of the actor with the most distinct movies; ties by person_id, nameless ones left out."""
    movies = a_edges.groupBy(F.col("actor_id").alias("person_id")).agg(F.countDistinct("movie_id").alias("movies"))
    first = movies.join(people.where("name is not null"), "person_id").orderBy(F.desc("movies"), "person_id").first()
    return first["name"] if first else None


def actor_distance(a_edges: DataFrame, starts: DataFrame, folder: str) -> DataFrame:
    """(actor_id, distance): how many shared movies lie between any start (actor_id) and each actor within reach.

    A breadth-first search from actors to their new movies to these movies' new actors, so no pair of actors is
    ever listed and each movie and actor is met once.  Each turn is written below ``folder``; the number
    of turns is the greatest distance.
    """
    spark = a_edges.sparkSession
    a_edges.select("actor_id", "movie_id").distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    starts.select("actor_id").distinct().write.parquet(f"{folder}/actors/distance=0")
    distance = 0
    while True:
        reached = spark.read.schema("actor_id long, distance long").parquet(f"{folder}/actors")
        frontier = spark.read.parquet(f"{folder}/actors/distance={distance}")
        if frontier.isEmpty():
            return reached
        movies = edges.join(frontier, "actor_id", "left_semi").select("movie_id").distinct()
        if distance:
            seen = spark.read.schema("movie_id long").parquet(*(f"{folder}/movies/distance={d}" for d in range(distance)))
            movies = movies.join(seen, "movie_id", "left_anti")
        movies.write.parquet(f"{folder}/movies/distance={distance}")
        movies = spark.read.parquet(f"{folder}/movies/distance={distance}")
        found = edges.join(movies, "movie_id", "left_semi").select("actor_id").distinct().join(reached, "actor_id", "left_anti")
        distance += 1
        found.write.parquet(f"{folder}/actors/distance={distance}")


def also_liked_movies(r_edges: DataFrame, n: int = 10, min_stars: float = 4.0) -> DataFrame:
    """(movie_id, rank, other_movie_id, both, similarity): for each movie the n others most liked by the same users.

    Similarity is the share of users who like both among those who like either.  Each unordered pair is counted
    once, combined before the shuffle, and mirrored at the end.
    """
    likes = r_edges.where((F.col("stars") >= min_stars) & ~F.isnan("stars")).select("user_id", "movie_id").distinct()
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("fans"))
    pairs = likes.withColumnRenamed("movie_id", "a").join(likes.withColumnRenamed("movie_id", "b"), "user_id").where("a < b")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    counts = counts.join(fans.toDF("a", "fans_a"), "a").join(fans.toDF("b", "fans_b"), "b")
    counts = counts.withColumn("similarity", F.col("both") / (F.col("fans_a") + F.col("fans_b") - F.col("both")))
    sides = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id")))
    each = counts.select(F.inline(sides), "both", "similarity")
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("both"), "other_movie_id")
    return each.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n).select(
        "movie_id", "rank", "other_movie_id", "both", "similarity")


def costar_rated_movies(costars: DataFrame, a_edges: DataFrame, r_edges: DataFrame,
                        min_stars: float = 4.0) -> DataFrame:
    """(actor_id, movie_id, n_paths): co-stars' movies without the actor, rated above min_stars."""
    high = r_edges.where(F.col("stars") > min_stars).groupBy("movie_id").agg(F.count(F.lit(1)).alias("r_n"))
    b_edges = a_edges.groupBy("actor_id", "movie_id").agg(F.count(F.lit(1)).alias("e_n")).join(high, "movie_id")
    via = costars.select("actor_id", "costar_id").join(
        b_edges.withColumnRenamed("actor_id", "costar_id"), "costar_id")
    own = a_edges.select("actor_id", "movie_id").distinct()
    via = via.join(own, ["actor_id", "movie_id"], "left_anti")
    return via.groupBy("actor_id", "movie_id").agg(F.sum(F.col("e_n") * F.col("r_n")).alias("n_paths"))


def costar_audience(cr_movies: DataFrame, a_edges: DataFrame, r_edges: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """(actor_id, user_id): high raters of the actor's co-star movies who never rated one of theirs."""
    fans = r_edges.where(F.col("stars") > min_stars).select("movie_id", "user_id").distinct()
    cand = cr_movies.select("actor_id", "movie_id").join(fans, "movie_id").select("actor_id", "user_id").distinct()
    raters = r_edges.select("movie_id", "user_id").distinct()
    # Only actors with a candidate can lose one, which spares the others' raters.
    own = a_edges.select("actor_id", "movie_id").distinct().join(cr_movies.select("actor_id"), "actor_id", "left_semi").join(raters, "movie_id").select("actor_id", "user_id")
    return cand.join(own, ["actor_id", "user_id"], "left_anti")


def movies_without_actor(costars: DataFrame, a_edges: DataFrame) -> DataFrame:
    """(actor_a, actor_b, movie_id): for each frequent pair, B's movies without A."""
    e = a_edges.select("actor_id", "movie_id").distinct()
    pairs = costars.select(F.col("actor_id").alias("actor_a"), F.col("costar_id").alias("actor_b"))
    b_movies = pairs.join(e.withColumnRenamed("actor_id", "actor_b"), "actor_b")
    return b_movies.join(e.withColumnRenamed("actor_id", "actor_a"), ["actor_a", "movie_id"], "left_anti").select(
        "actor_a", "actor_b", "movie_id")


def rated_movie_titles(movies: DataFrame, rated: DataFrame) -> DataFrame:
    """Distinct titles of movies with any rated edge."""
    return movies.join(rated.select("movie_id"), "movie_id", "left_semi").select("title").distinct()


def rated_edges_by_title(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars): one edge per input row and movie with exactly its title."""
    return rows.join(movies.select("movie_id", "title"), "title").select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("stars").cast("double").alias("stars"))
