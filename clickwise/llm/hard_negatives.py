"""Hard negatives by integer inner product, with angles that spare much of the scoring.

An anchor's positives are the rows of its label that score highest. Its hard negatives for a positive are
the best rows of other labels that score at most as high, but nearly as high. So once the positives are
known, only scores within certain windows matter.

Every row stores its angles to a few reference directions. By the triangle inequality on the sphere, the
angle between two vectors lies between the difference and the sum of their angles to any direction. The
cosines of these limits times both norms bound the score. Rows of one label with similar angles lie side
by side in pieces; a piece is scored only for anchors with a window that its bounds overlap. Clustered
vectors gain most by this; the result is exact for any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import new_work_dir

#: Directions to which angles are stored, and rows from which they are chosen at most.
DIRECTIONS, SAMPLE = 16, 4096
#: Rows and anchors that are stored, sent and compared as one, and rows of a piece.
GROUP, ANCHORS, PIECE = 2048, 512, 128
#: Results that a task holds before it passes on the best of each anchor.
HELD = 500_000
#: Allowances for rounding in angles and scores.
_ANGLE, _SCORE = 1e-6, 1.0


def reference_directions(vectors: np.ndarray, n: int = DIRECTIONS) -> np.ndarray:
    """Up to n unit vectors among the given ones, each as far as possible from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a zero vector, whose scores are all zero, counts as orthogonal."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, piece_angles: np.ndarray, piece_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any row of a piece."""
    low, high = piece_angles.min(axis=0), piece_angles.max(axis=0)
    apart = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1) - _ANGLE
    across = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + _ANGLE
    most, least = np.cos(np.clip(apart, 0, np.pi)), np.cos(np.clip(across, 0, np.pi))
    shortest, longest = piece_norms.min(), piece_norms.max()
    slack = _SCORE + 1e-9 * norms * longest
    return norms * least * np.where(least > 0, shortest, longest) - slack, norms * most * np.where(most > 0, longest, shortest) + slack


class _Rows:
    """A group of rows as arrays."""

    def __init__(self, rows: pa.StructArray):
        table = lambda name: np.asarray(rows.field(name).flatten()).reshape(len(rows), -1)
        self.ids, self.labels = (np.asarray(rows.field(name)) for name in ("vec_id", "label"))
        self.vectors, self.angles = table("vector"), table("angles")
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        if any(field.name == "wanted" for field in rows.type):
            self.wanted = rows.field("wanted").to_pylist()

    def scores(self, some: np.ndarray, other: _Rows, piece: slice) -> np.ndarray:
        """Exact inner products of some rows with a piece of others."""
        a, b = self.vectors[some], other.vectors[piece]
        if self.norms.max() * other.norms.max() < 2**52:  # then all partial sums are exact in doubles, which are faster
            return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        return a.astype(np.int64) @ b.T.astype(np.int64)

    def pieces(self) -> Iterator[slice]:
        """Parts of at most PIECE rows of one label each."""
        cuts = np.union1d(np.arange(0, len(self.ids), PIECE), np.flatnonzero(np.diff(self.labels)) + 1)
        yield from map(slice, cuts, [*cuts[1:], len(self.ids)])


_Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _best(found: list[_Found], k: int) -> _Found:
    """Of rows (anchor, place, id, score) the k best of each anchor and place."""
    anchor, place, ids, score = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((ids, -score, place, anchor))
    anchor, place, ids, score = (c[order] for c in (anchor, place, ids, score))
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    keep = np.arange(len(new)) - first < k
    return anchor[keep], place[keep], ids[keep], score[keep]


def same_label(anchors: _Rows, others: _Rows, k: int) -> Iterator[_Found]:
    """Each anchor's candidates for its k best rows of the same label, its own left out; place is 0."""
    for label in np.intersect1d(anchors.labels, others.labels):
        some, rows = np.flatnonzero(anchors.labels == label), np.flatnonzero(others.labels == label)
        scores = anchors.scores(some, others, slice(rows[0], rows[-1] + 1))
        own = anchors.ids[some][:, None] == others.ids[rows]
        scores[own] = np.iinfo(np.int64).min
        bar = np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), np.iinfo(np.int64).min)
        a, b = np.nonzero((scores >= bar[:, None]) & ~own)
        yield anchors.ids[some[a]], np.zeros(len(a), np.int64), others.ids[rows[b]], scores[a, b]


def within_windows(anchors: _Rows, others: _Rows, percent: int) -> Iterator[_Found]:
    """Rows of other labels that score from `percent` of a positive's score up to it; place is the positive's."""
    places = max(map(len, anchors.wanted))
    high = np.array([[*w, *[-1] * (places - len(w))] for w in anchors.wanted], np.int64)
    low = np.where(high < 0, 0, -(-percent * high // 100))  # a negative score has an empty window
    for piece in others.pieces():
        least, most = score_bounds(anchors.angles, anchors.norms, others.angles[piece], others.norms[piece])
        overlap = ((low <= most[:, None]) & (high >= least[:, None]) & (low <= high)).any(axis=1)
        some = np.flatnonzero(overlap & (anchors.labels != others.labels[piece.start]))
        if len(some):
            scores = anchors.scores(some, others, piece)
            for place in range(places):
                a, b = np.nonzero((scores >= low[some, place][:, None]) & (scores <= high[some, place][:, None]))
                yield anchors.ids[some[a]], np.full(len(a), place), others.ids[piece][b], scores[a, b]


def _grouped(rows: DataFrame, size: int) -> DataFrame:
    """Rows in order of label and angle, up to `size` of them as one: (rows, low, high), the last two being the range of labels."""

    def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        packed = pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()), table.to_struct_array())
        labels = np.asarray(table.column("label"))
        return pa.RecordBatch.from_arrays([packed, pa.array(labels[:1]), pa.array(labels[-1:])], ["rows", "low", "high"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, size - n))
                batch, n = batch.slice(held[-1].num_rows), n + held[-1].num_rows
                if n == size:
                    yield group(held)
                    held, n = [], 0
        if held:
            yield group(held)

    kind = rows.drop("direction").schema.simpleString()
    ordered = rows.sortWithinPartitions("label", "direction", F.col("angles")[F.col("direction")]).drop("direction")
    return ordered.mapInArrow(pack, f"rows array<{kind}>, low long, high long")


def _measured(rows: DataFrame, size: int, directions: np.ndarray, scale: float) -> DataFrame:
    """Rows (vec_id, label, vector of whole numbers, angles, nearest direction), one for each vec_id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.floor(scale * np.asarray(batch.column(2).flatten(), np.float64).reshape(-1, size))
                fits = np.linalg.norm(x, axis=1) < 2**28
                x, angles = x[fits].astype(np.int32), angles_to(x[fits], directions)
                lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * v.shape[1], v.ravel()) for v in (x, angles)]
                ids = [batch.column(i).filter(pa.array(fits)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *lists, pa.array(angles.argmin(axis=1), pa.int32())], ["vec_id", "label", "vector", "angles", "direction"])

    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    return one.mapInArrow(measure, "vec_id long, label long, vector array<int>, angles array<double>, direction int")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256) -> DataFrame:
    """The first hard negatives of every anchor for each of its positives.

    Components become floor(scale * x), and a score is the inner product of such vectors; higher ones come
    first, ties by smaller vec_id. An anchor's positives are its first other rows of the same label. The
    negatives for each are the first rows of other labels that score at least `percent` of the
    positive's score and at most as high. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part, nor do vectors
    whose length isn't the usual one or whose scaled norm reaches 2**28. Of rows that share a vec_id the one
    with the least label, then vector, counts. Other columns are ignored. All rows are compared; the sample
    only chooses the directions. Intermediate tables go to the session's shared work folder.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard-negatives")
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    usable = usable.filter(F.size("embedding") == size)
    sample = [row["embedding"] for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    directions = reference_directions(np.array(sample, np.float64).reshape(-1, size))

    _grouped(_measured(usable, size, directions, scale), GROUP).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    n = groups.count()
    # The anchors are sent to each part of the groups once.
    parts = max(min(n, 4 * spark.sparkContext.defaultParallelism), n // 32, 1)
    groups = groups.withColumn("part", F.pmod(F.xxhash64(F.col("rows")[0]["vec_id"]), F.lit(parts)))
    _measured(usable.filter(is_anchor), size, directions, scale).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    def compared(asked: DataFrame, labels_meet: bool, compare, k: int) -> DataFrame:
        asked = _grouped(asked, ANCHORS).select(F.col("rows").alias("anchors"), F.col("low").alias("from"), F.col("high").alias("to"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, held = [], 0
            table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["anchor_id", "place", "vec_id", "score"])
            for batch in batches:
                for a, b in zip(batch.column(0), batch.column(1), strict=True):
                    if new := list(compare(_Rows(a.values), _Rows(b.values))):
                        found.append(_best(new, k))
                        held += len(found[-1][0])
                    if held > HELD:
                        found = [_best(found, k)]
                        if (held := len(found[0][0])) > HELD / 2:
                            yield table(found[0])
                            found, held = [], 0
            if found:
                yield table(_best(found, k))

        met = groups.join(asked, "part")
        met = met.filter("low <= to and high >= from") if labels_meet else met
        rows = met.select("anchors", "rows").mapInArrow(best, "anchor_id long, place long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = compared(anchors, True, lambda a, b: same_label(a, b, positives), positives)
    near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("wanted"))
    asked = anchors.join(wanted.select("vec_id", "wanted.positive_score"), "vec_id").withColumnRenamed("positive_score", "wanted")
    found = compared(asked, False, lambda a, b: within_windows(a, b, percent), negatives)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
