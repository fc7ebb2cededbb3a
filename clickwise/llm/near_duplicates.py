"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles. Under every permutation of the shingles both
the smallest and the largest value are kept, which gives two signature values for one evaluation.
Bands of four such values bring similar documents together; every link is then confirmed on the full
sets. Equal sets are one class from the start, so copies never meet pair by pair.

A large group of copies that differ a little fills the same bands. There, each document is first
compared with one centre, the member with the fewest shingles of its own. Two documents linked with one
centre are in one group already. What else could be linked shows in how the members differ from the
centre: sets that are linked differ by little, so most of what tells each from the centre must be
common to both. Such pairs are found through the rarest of these differences and only they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.arrays import lower, mixed, prefix_sums, slices, span_hashes, text_bytes, word_spans
from clickwise.session import new_work_dir

#: Bands of four values from two permutations: a pair at similarity 0.8 is missed 3 times in a million.
BANDS = 24
_SHINGLE = np.dtype([("low", "<u4"), ("high", "<u2")])


def _multipliers(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct 48-bit shingle hashes of each text, A-Z in lower case."""
    raw, bounds = text_bytes(column)
    starts, ends, first = word_spans(raw, bounds)
    sums = prefix_sums(span_hashes(prefix_sums(lower(raw)), starts, ends))
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        at = np.arange(a, max(b - words + 1, min(a + 1, b)))
        found.append(np.unique(span_hashes(sums, at, np.minimum(at + words, b)) >> np.uint64(16)))
    return found


def _pack(shingles: np.ndarray) -> bytes:
    packed = np.empty(len(shingles), _SHINGLE)
    packed["low"], packed["high"] = shingles & np.uint64(0xFFFFFFFF), shingles >> np.uint64(32)
    return packed.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, _SHINGLE)
    return parts["low"].astype(np.uint64) | parts["high"].astype(np.uint64) << np.uint64(32)


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, identity and bands."""
    multipliers = _multipliers(2 * BANDS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            identity = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                values = mixed(np.concatenate(sets))
                at = (np.cumsum(sizes) - sizes)[full]
                identity[0, full] = np.add.reduceat(values, at)
                identity[1, full] = np.add.reduceat(mixed(values), at)
                for band in range(BANDS):
                    h = np.full(len(full), band, np.uint64)
                    for m in multipliers[2 * band : 2 * band + 2]:
                        permuted = values * m
                        for extreme in (np.minimum, np.maximum):
                            h = mixed(h * np.uint64(31) + extreme.reduceat(permuted, at))
                    bands[full, band] = h
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(identity[0].view(np.int64)),
                    pa.array(identity[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                ],
                ["doc_id", "size", "set_a", "set_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, size long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Rows (id, size, shingles): the packed set of each document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(_pack, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(pack, "id long, size long, shingles binary")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """Per document (id, own) how many of its shingles no other of these documents has."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                low = np.unique(np.frombuffer(packed.as_buffer(), _SHINGLE)["low"]).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(np.full(len(low), doc))], ["shingle", "id"])

    return (
        sets.select("id", "shingles")
        .mapInArrow(spread, "shingle int, id long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .filter("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with their sets' sizes, whether these link them, and the shingles that only one of them has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, apart = np.zeros(batch.num_rows, bool), []
            for i, (x, y) in enumerate(zip(batch.column(4), batch.column(5), strict=True)):
                both = np.sort(np.concatenate([_unpack(x.as_buffer()), _unpack(y.as_buffer())]))
                again = np.flatnonzero(both[1:] == both[:-1])
                linked[i] = 100 * len(again) >= percent * (len(both) - len(again))
                apart.append(np.delete(both, np.concatenate([again, again + 1])).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(linked), pa.array(apart, pa.list_(pa.int64()))], ["a", "b", "size_a", "size_b", "linked", "apart"])

    side = lambda name: sets.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "set_a", "set_b")
    return joined.mapInArrow(compare, "a long, b long, size_a long, size_b long, linked boolean, apart array<long>")


def _still_possible(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one centre that could be linked though not both are linked with the centre.

    Let D(x) be what tells x from the centre c. Sets x and y differ by |D(x)| + |D(y)| - 2 * common, and linked
    ones by at most r * (|x| + |y|) with r = (1 - s) / (1 + s) for the least similarity s. That gives the least
    number of common differences that a pair needs, and a lower one for each member alone, given that one
    of the two isn't linked with c. Two sets that have so many in common share one among their rarest,
    and from its place on each has enough left. No link is lost.
    """
    s, col = percent / 100, F.col
    r = (1 - s) / (1 + s)
    crowd = stars.groupBy("b").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked")).filter("n > 1 and not all_linked")
    members = stars.join(crowd.select("b"), "b").withColumn("d", F.size("apart"))
    rows = members.select("b", "a", F.explode("apart").alias("shingle"))
    # What only one member differs by can't be common; such differences come first in its order.
    common = rows.groupBy("b", "shingle").agg(F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(common, ["b", "shingle"])
    from_last = F.row_number().over(Window.partitionBy("b", "a").orderBy(F.desc("n"), F.desc("shingle")))
    rows = rows.select("b", "shingle", "a", from_last.alias("left")).join(members.select("b", "a", "size_a", "size_b", "linked", "d"), ["b", "a"])
    with_open = (col("d") + r * (col("size_b") - col("size_a"))) / 2
    with_linked = col("d") - (1 - s) / s * col("size_a")
    enough = lambda needed: col("left") >= F.greatest(needed, F.lit(1)) - 1e-6
    x = rows.filter(~col("linked") & enough(F.least(with_open, with_linked))).alias("x")
    y = rows.filter(enough(with_open)).alias("y")
    needed = (col("x.d") + col("y.d") - r * (col("x.size_a") + col("y.size_a"))) / 2 - 1e-6
    pairs = x.join(
        y,
        (col("x.b") == col("y.b"))
        & (col("x.shingle") == col("y.shingle"))
        & ((col("x.a") < col("y.a")) | col("y.linked"))
        & (F.least("x.left", "y.left") >= needed),
    )
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from each id over links (a, b): rows (id, component).

    Labels move along links and then jump to the label of their label. Each turn is written below
    `folder`, so a lost executor costs no earlier turn.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a"))
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).write.parquet(f"{folder}/turn=0")
    turn = 0
    while True:
        now = spark.read.parquet(f"{folder}/turn={turn}")
        near = both.join(now, both.b == now.id).groupBy("a").agg(F.min("component").alias("near"))
        moved = now.join(near, now.id == near.a).select("id", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        jump = now.select(F.col("id").alias("to"), F.col("component").alias("further"))
        moved = moved.join(jump, "to").select("id", F.least("to", "further").alias("component"), (F.least("to", "further") != F.col("was")).alias("changed"))
        turn += 1
        moved.write.parquet(f"{folder}/turn={turn}")
        written = spark.read.parquet(f"{folder}/turn={turn}")
        if written.filter("changed").isEmpty():
            return written.select("id", "component")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have 100 * intersection >= percent * union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links, itself
    included) and kept (doc_id = component_id). A text of fewer words is one shingle; a null text or
    one without words has none and is linked with nothing. doc_id must be unique; other columns are
    ignored. Intermediate tables go to the session's shared work folder.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    _sketch(docs, words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same = ["set_a", "set_b"]
    classes = sketches.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    filled = classes.select("id", "bands", F.explode("bands").alias("band"))
    met = filled.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    filled.join(met, "band").write.parquet(f"{folder}/bands")
    filled = spark.read.parquet(f"{folder}/bands")
    # Only documents that meet another are hashed once more; storing the sets of all would take more room than the texts.
    met = docs.join(filled.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    _sets(met, words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    shared = sets.select("id", "size").join(_own_shingles(sets), "id", "left")
    shared = shared.select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
    members = filled.join(shared.filter(F.col("shared") * 100 >= F.col("size") * percent), "id")
    centre = F.min(F.struct((1 - F.col("shared") / F.col("size")).alias("own"), "id", "size", "shared")).alias("centre")
    members = members.join(members.groupBy("band").agg(centre), "band")
    stars = members.filter("id != centre.id").select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()
    _compared(stars, sets, percent).write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")
    rest = _compared(_still_possible(stars, percent), sets, percent)
    links = stars.filter("linked").select("a", "b").union(rest.filter("linked").select("a", "b"))
    groups = components(links, folder)

    classes = classes.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    found = sketches.select("doc_id", "size", *same).join(classes, same, "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
