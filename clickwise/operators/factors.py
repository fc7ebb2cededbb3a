"""Working with trained factor vectors: best items per user, vectors for new users, ranking metrics.

Vectors are tables (id, features).  Users and items meet in blocks.  The items of a block are grouped by
likeness, and a user is scored only against groups that may hold one of the user's best items; no other
item could be among them.  Only each user's best items leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

USER_BLOCK, ITEM_BLOCK = 1024, 65_536
#: Items of a group, and the classes of length into which items fall before they are grouped.
GROUP_ITEMS, LENGTHS = 128, 8
#: The items with the longest vectors, whose scores give each user a first bar.
LONGEST = 1024
#: Scores that a task holds before it keeps only the best of them.
HELD_SCORES = 1 << 20


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows of each partition side by side, up to ``size`` of them as one array ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.to_struct_array())], ["rows"])

    return rows.mapInArrow(pack, f"rows array<{rows.schema.simpleString()}>")


def _matrix(rows: pa.StructArray) -> np.ndarray:
    return np.asarray(rows.field("features").flatten(), np.float64).reshape(len(rows), -1)


def _alike(vectors: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The positions ``at`` in groups of similar vectors, halved across the direction in which they differ most."""
    if len(at) <= GROUP_ITEMS:
        return [at]
    apart = vectors[at] - vectors[at].mean(axis=0)
    order = at[np.argsort(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], kind="stable")]
    half = (len(at) // GROUP_ITEMS + 1) // 2 * GROUP_ITEMS  # whole groups, so that their places tell them apart
    return _alike(vectors, order[:half]) + _alike(vectors, order[half:])


def grouped(items: pa.StructArray) -> pa.StructArray:
    """The items in such an order that each ``GROUP_ITEMS`` in a row have vectors of similar length and direction."""
    vectors = _matrix(items)
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    step = -(-len(order) // (LENGTHS * GROUP_ITEMS)) * GROUP_ITEMS
    return items.take(pa.array(np.concatenate([part for at in range(0, len(order), step) for part in _alike(vectors, order[at:at + step])])))


def _group_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            rows = grouped(block.values)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["items"])


def may_reach(users: np.ndarray, bars: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each user and each group of items, whether an item of the group may score as high as the user's bar.

    A score exceeds that of the group's centre by at most the user's length times the group's radius, and
    never exceeds the product of the lengths.
    """
    starts = np.arange(0, len(items), GROUP_ITEMS)
    sizes = np.diff(np.append(starts, len(items)))
    centres = np.add.reduceat(items, starts) / sizes[:, None]
    greatest = lambda vectors: np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    lengths, longest = np.linalg.norm(users, axis=1)[:, None], greatest(items)
    most = np.minimum(users @ centres.T + lengths * greatest(items - np.repeat(centres, sizes, axis=0)), lengths * longest)
    return most + 1e-9 * lengths * longest >= bars[:, None]  # the added part is more than any rounding


def _bars(users: pa.StructArray, ids: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Each user's n-th best score among some items (in order of id) that the user doesn't know; minus infinity if there is none."""
    if len(ids) < n:
        return np.full(len(users), -np.inf)
    scores, known = _matrix(users) @ vectors.T, users.field("known")
    owner, flat = np.repeat(np.arange(len(users)), np.asarray(pc.list_value_length(known))), np.asarray(known.flatten())
    at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    scores[owner[ids[at] == flat], at[ids[at] == flat]] = -np.inf
    bars = np.partition(scores, -n, axis=1)[:, -n]
    return bars - 1e-9 * np.abs(bars)  # the same product may be rounded otherwise in another block


def _keep_best(found: list[tuple[np.ndarray, ...]], known: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Each user's n best of (user's position, item id, score), without ``known`` pairs; ties go to the smaller item id."""
    rows, ids, scores = (np.concatenate(part) for part in zip(*found))
    new = ~np.isin((rows << 32) + ids, known)
    rows, ids, scores = rows[new], ids[new], scores[new]
    order = np.lexsort((ids, -scores, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < n]
    return rows[order], ids[order], scores[order]


def _best(users: pa.StructArray, items: pa.StructArray, n: int) -> pa.RecordBatch:
    """Each user's n best items of a block, as far as they reach the user's bar, without those the user knows."""
    asked, vectors, bars = _matrix(users), _matrix(items), np.array(users.field("bar"))
    ids, lists = np.asarray(items.field("item_id")).astype(np.int64), users.field("known")
    known = (np.repeat(np.arange(len(users)), np.asarray(pc.list_value_length(lists))) << 32) + np.asarray(lists.flatten())
    near = may_reach(asked, bars, vectors)
    found, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    for group in np.flatnonzero(near.any(axis=0)):
        who, at = np.flatnonzero(near[:, group]), slice(group * GROUP_ITEMS, (group + 1) * GROUP_ITEMS)
        scores = asked[who] @ vectors[at].T
        row, column = np.nonzero(scores >= bars[who, None])
        found.append((who[row], ids[at][column], scores[row, column]))
        held += len(row)
        if held > HELD_SCORES:
            found, held = [_keep_best(found, known, n)], 0
            full = np.flatnonzero(np.bincount(found[0][0], minlength=len(users)) == n)
            bars[full] = np.maximum(bars[full], found[0][2][np.searchsorted(found[0][0], full, "right") - 1])
    rows, ids, scores = _keep_best(found, known, n)
    user_ids = np.asarray(users.field("id"))
    return pa.RecordBatch.from_arrays([pa.array(user_ids[rows]), pa.array(ids.astype(np.int32)), pa.array(scores)], ["user_id", "item_id", "score"])


def best_items(users: DataFrame, items: DataFrame, n: int = 10, known: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): each user's n items with the highest dot products, ties by item_id.

    ``users`` and ``items`` are (id, features).  Items that ``known`` (user_id, item_id) lists for a user are
    left out; they travel with the user as one list.
    """
    spark = users.sparkSession
    asked = users.select(F.col("id").cast("int").alias("id"), "features")
    if known is None:
        asked = asked.withColumn("known", F.array().cast("array<int>"))
    else:
        lists = known.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("known"))
        asked = asked.join(lists, "id", "left").withColumn("known", F.coalesce("known", F.array().cast("array<int>")))
    items = items.select(F.col("id").cast("int").alias("item_id"), "features")
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    longest = sorted(items.orderBy(F.desc(length), "item_id").limit(max(LONGEST, 2 * n)).collect())
    ids, vectors = np.array([r.item_id for r in longest]), np.array([r.features for r in longest], np.float64)

    def with_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, USER_BLOCK):
                part = batch.slice(at, USER_BLOCK)
                yield part.append_column("bar", pa.array(_bars(part.to_struct_array(), ids, vectors, n)))

    parts = 4 * spark.sparkContext.defaultParallelism
    asked = asked.repartition(parts)  # scoring takes far longer than reading, so all cores are to have users
    asked = asked.mapInArrow(with_bars, StructType([*asked.schema.fields, StructField("bar", DoubleType())]))
    # Each part of the users meets every block of items once.
    asked = in_blocks(asked, USER_BLOCK).select(F.col("rows").alias("users"), F.pmod(F.xxhash64(F.col("rows")[0]["id"]), F.lit(parts)).cast("int").alias("part"))
    block = F.pmod(F.xxhash64("item_id"), F.lit(items.count() // ITEM_BLOCK + 1))
    offered = items.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "features")).alias("items")).select("items")
    offered = offered.mapInArrow(_group_blocks, offered.schema).select("items", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, offer in zip(batch.column(0), batch.column(1), strict=True):
                yield _best(some.values, offer.values, n)

    scored = asked.join(offered, "part").select("users", "items").mapInArrow(score, "user_id int, item_id int, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "item_id", "score")


def new_user_vectors(ratings: DataFrame, items: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """(id, features) for users the model doesn't know, from their ratings and its unchanged item vectors.

    Each vector u minimises the sum of (rating - u·v)² over the user's k rated items with a vector v, plus
    ``reg_param`` * k * |u|².  Spark sums the products that the normal equations need, combined before the
    shuffle, so a user with very many ratings is never gathered in one place; only the small
    systems are solved in Python.  Users without a rated item in ``items`` get no vector.
    """
    first = items.select(F.size("features")).first()
    rank = first[0] if first else 0
    pairs = [(i, j) for i in range(rank) for j in range(i + 1)]
    rows = ratings.join(items.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("v")), "item_id")
    v = lambda i: F.col("v")[i]
    sums = rows.groupBy("user_id").agg(
        F.count("*").alias("k"), *(F.sum(v(i) * v(j)).alias(f"a{i}_{j}") for i, j in pairs), *(F.sum(F.col("rating") * v(i)).alias(f"b{i}") for i in range(rank)))
    systems = sums.select("user_id", "k", F.array(*(f"a{i}_{j}" for i, j in pairs)).alias("a"), F.array(*(f"b{i}" for i in range(rank))).alias("b"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = np.asarray(batch.column(1), np.float64)
            a = np.zeros((len(k), rank, rank))
            products = np.asarray(batch.column(2).flatten()).reshape(len(k), -1)
            for at, (i, j) in enumerate(pairs):
                a[:, i, j] = a[:, j, i] = products[:, at]
            a += (reg_param * k)[:, None, None] * np.eye(rank)
            u = np.linalg.solve(a, np.asarray(batch.column(3).flatten()).reshape(len(k), rank, 1))
            features = pa.ListArray.from_arrays(np.arange(len(k) + 1, dtype=np.int32) * rank, u.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["id", "features"])

    return systems.mapInArrow(solve, "id int, features array<double>")


def ranking_metrics(recommended: DataFrame, relevant: DataFrame, n: int = 10) -> DataFrame:
    """Per user with a relevant item: (user_id, relevant, hits, precision, recall, ndcg) of n recommended items.

    ``recommended`` is (user_id, item_id, rank) and ``relevant`` (user_id, item_id).  A hit at rank r gains
    1 / log2(r + 1); ndcg is the gain of all hits divided by the most that could be had.
    """
    relevant = relevant.select("user_id", "item_id").distinct()
    hits = relevant.join(recommended.where(F.col("rank") <= n).select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
    per_user = hits.groupBy("user_id").agg(
        F.count("*").alias("relevant"), F.count("rank").alias("hits"), F.coalesce(F.sum(1 / F.log2(F.col("rank") + 1)), F.lit(0.0)).alias("gain"))
    most = F.array(*map(F.lit, accumulate(1 / log2(rank + 1) for rank in range(1, n + 1))))
    ndcg = F.least(F.lit(1.0), F.col("gain") / F.element_at(most, F.least("relevant", F.lit(n)).cast("int")))
    return per_user.select("user_id", "relevant", "hits", (F.col("hits") / n).alias("precision"),
                           (F.col("hits") / F.col("relevant")).alias("recall"), ndcg.alias("ndcg"))
