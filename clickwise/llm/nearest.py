"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised on their own, so that k centroids each make k * k cells. A
query visits cells in the order of the summed distance of their two centroids, which a heap yields
one by one, until enough entries are met; these are ranked by the exact inner product.

Equal vectors are one entry, so a very common vector costs no more than a rare one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.factors import in_blocks

#: Vectors on which the centroids are fitted, at most.
SAMPLE = 20_000
#: The part of all entries that a query meets. Vectors without clusters need this much; clustered ones need far less.
REACH = 0.7
#: Queries and entries that are sent and compared as one.
CHUNK, GROUP = 256, 2048
#: Results a task holds before it passes on the best of each query.
HELD = 1_000_000


def fit_centroids(vectors: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """k-means centroids of some vectors from a fixed random start."""
    centroids = vectors[np.random.default_rng(11).permutation(len(vectors))[:k]].copy()
    for _ in range(turns):
        near = nearest_centroid(vectors, centroids)
        for c in range(len(centroids)):
            if (own := vectors[near == c]).size:
                centroids[c] = own.mean(axis=0)
    return centroids


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def visited_cells(left: np.ndarray, right: np.ndarray, entries: np.ndarray, enough: int) -> list[int]:
    """Cells by increasing summed distance of their centroid pair, until they hold enough entries."""
    rows, columns = np.argsort(left), np.argsort(right)
    left, right = left[rows].tolist(), right[columns].tolist()
    heap, seen, found, met = [(left[0] + right[0], 0, 0)], {(0, 0)}, [], 0
    while heap and met < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if entries[cell]:
            found.append(cell)
            met += entries[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[a] + right[b], a, b))
    return found


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of rows (query, id, score) the k best of each query."""
    query, ids, score = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < k
    return query[keep], ids[keep], score[keep]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is finite, complete and not zero."""
    return vectors.select("vec_id", "embedding").filter(
        "exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, reach: float = REACH) -> DataFrame:
    """The k rows with the largest inner product for every query row, its own row left out.

    Returns query_id, rank (from 1), vec_id and score, computed in double precision; ties go to the
    smaller vec_id. Rows whose vector is null, zero or holds a null or non-finite component take no
    part, nor do those whose length is not the usual one. `vec_id` must be unique; other columns are
    ignored. All rows are indexed; the sample only places the centroids.
    """
    usable = _usable(vectors)
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not usual:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = usual["size"]
    usable = usable.filter(F.size("embedding") == size).select(
        "vec_id", "embedding", F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")).alias("key")
    )
    same = Window.partitionBy("key").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = usable.select("vec_id", "embedding", F.row_number().over(same).alias("n"), F.min("vec_id").over(same).alias("first_id"))
    members = members.filter(F.col("n") <= k + 1)
    entries = members.filter("n = 1").select("first_id", "embedding")

    total = entries.count()
    sample = entries.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sample = np.array(sample.tolist(), np.float64).reshape(-1, size)
    half, centroids = size // 2, max(2, round(2 * total**0.25))
    books = fit_centroids(sample[:, :half], centroids), fit_centroids(sample[:, half:], centroids)
    width = len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"), size)
            cell = nearest_centroid(x[:, :half], books[0]) * width + nearest_centroid(x[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["first_id", "embedding", "cell"])

    celled = entries.mapInArrow(assign, "first_id long, embedding array<float>, cell int")
    held = np.zeros(len(books[0]) * width, np.int64)
    for row in celled.groupBy("cell").count().collect():
        held[row["cell"]] = row["count"]
    index = in_blocks(celled.sortWithinPartitions("cell"), GROUP).select(F.col("rows").alias("entries"))
    # Each query goes once to each part of the index, together with the cells it visits.
    parts = max(min(total // GROUP + 1, 4 * vectors.sparkSession.sparkContext.defaultParallelism), total // (32 * GROUP))
    index = index.withColumn("part", F.pmod(F.xxhash64(F.col("entries")[0]["first_id"]), F.lit(parts)).cast("int"))

    queries = usable.filter(is_query).select("vec_id", "key", "embedding")
    askers = queries.groupBy("key").agg(F.min("vec_id").alias("query"), F.min_by("embedding", "vec_id").alias("embedding"))
    enough = max(int(reach * total), 4 * k)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"), size)
            visited = np.zeros((len(x), len(held)), bool)
            near = -x[:, :half] @ books[0].T, -x[:, half:] @ books[1].T
            for i, (left, right) in enumerate(zip(*near, strict=True)):
                visited[i, visited_cells(left, right, held, enough)] = True
            cells = [row.tobytes() for row in np.packbits(visited, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())], ["query", "embedding", "cells"])

    probes = askers.select("query", "embedding").mapInArrow(visit, "query long, embedding array<float>, cells binary")
    probes = in_blocks(probes, CHUNK).select(F.col("rows").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["query", "first_id", "score"])
        found, rows = [], 0
        for batch in batches:
            for asked, stored in zip(batch.column(0), batch.column(1), strict=True):
                asked, stored = asked.values, stored.values
                visited = np.frombuffer(b"".join(asked.field("cells").to_pylist()), np.uint8).reshape(len(asked), -1)
                visited = np.unpackbits(visited, axis=1).astype(bool)[:, np.asarray(stored.field("cell"))]
                met = np.flatnonzero(visited.any(axis=0))
                if not len(met):
                    continue
                scores = _matrix(asked.field("embedding"), size) @ _matrix(stored.field("embedding"), size)[met].T
                scores[~visited[:, met]] = -np.inf
                bar = np.partition(scores, -min(k + 1, len(met)), axis=1)[:, -min(k + 1, len(met))]
                query, entry = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
                found.append((np.asarray(asked.field("query"))[query], np.asarray(stored.field("first_id"))[met[entry]], scores[query, entry]))
                rows += len(query)
                if rows > HELD:
                    found = [_best(found, k + 1)]
                    if (rows := len(found[0][0])) > HELD / 2:
                        yield table(found[0])
                        found, rows = [], 0
        if found:
            yield table(_best(found, k + 1))

    ranked = probes.join(index, "part").select("queries", "entries").mapInArrow(rank, "query long, first_id long, score double")

    def best(rows: DataFrame, of: str, tie: str, n: int) -> DataFrame:
        order = Window.partitionBy(of).orderBy(F.desc("score"), tie)
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    found = best(ranked, "query", "first_id", k + 1).select("query", "first_id", "score")
    found = best(found.join(members.select("first_id", "vec_id"), "first_id"), "query", "vec_id", k + 1)
    asked = queries.select(F.col("vec_id").alias("query_id"), "key").join(askers.select("key", "query"), "key")
    found = asked.join(found.select("query", "vec_id", "score"), "query").filter("query_id <> vec_id")
    return best(found, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
