"""Remove byte strings that occur more than once in a corpus.

Every string of the least length has an anchor: of the short grams in it, the one with the smallest
hash. Equal strings have equal anchors, so the text around one anchor value holds all copies of the
strings that belong to it, and such pieces can be compared bucket by bucket. Equal pieces are one,
with their number of copies.

In a bucket, the pieces' suffixes are sorted and the Burrows-Wheeler transform is searched backward,
breadth first: the intervals of all strings of length 1, 2, 3, ... bound the suffixes whose common
prefix is 0, 1, 2, ... long. At the least length the search stops, and suffixes without a bound
between them share at least that much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrays import prefix_sums, slices, span_hashes, spread, text_bytes
from clickwise.llm.carrying import carried, with_carried, without_empty
from clickwise.session import new_work_dir

#: Bytes in a gram, and bytes of pieces that are sorted at once.
GRAM, BUCKET_BYTES = 32, 1 << 20
#: Different pieces of one anchor that are compared in one task. Where more meet, as at the edge of a passage
#: that very many documents share, their strings are counted by hash instead, spread over all tasks.
CROWD = 4000
#: A text longer than this is handled in parts that overlap by one string.
_PART = 1 << 22
#: Between pieces: a byte that UTF-8 never has.
_GAP = 0xFF


def anchored(raw: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: hash of the anchor, hash of the run's bytes, first string, number of strings."""
    grams, window = len(raw) - GRAM + 1, least - GRAM + 1
    if grams < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = prefix_sums(raw)
    at = np.arange(grams)
    hashes = span_hashes(sums, at, at + GRAM)
    low = (hashes & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)
    size = 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: len(low) - window + size], low[window - size :])
    inside = np.zeros(len(low) + 1, np.int64)
    fits = np.diff(bounds) >= least
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - least + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    opens = inside.copy()
    opens[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    opens[bounds[:-1][fits]] = True
    first = np.flatnonzero(opens)
    ends = np.append(first[1:], len(low))
    n = np.add.reduceat(inside.astype(np.int64), first) if len(first) else ends
    anchor = hashes[(low[first] & np.uint64(0xFFFFFF)).astype(np.int64)]
    return anchor, span_hashes(sums, first, first + n + least - 1), first, n


def _sorted(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of so many bits, and where each stood; sorting values is much faster than sorting places."""
    place = len(key).bit_length()
    if bits + place > 64:
        order = np.argsort(key)
        return key[order], order
    both = np.sort(key << np.uint64(place) | np.arange(len(key), dtype=np.uint64))
    return both >> np.uint64(place), (both & np.uint64((1 << place) - 1)).astype(np.int64)


def _suffixes(text: np.ndarray) -> np.ndarray:
    """The suffixes of a text in order, by prefix doubling."""
    n, known = len(text), 5
    padded = np.concatenate([text, np.zeros(known, np.uint8)]).astype(np.uint64)
    key, bits = np.zeros(n, np.uint64), 8 * known
    for k in range(known):
        key = key << np.uint64(8) | padded[k : n + k]
    rank, width = np.empty(n, np.uint64), n.bit_length()
    while True:
        ordered, order = _sorted(key, bits)
        numbers = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        rank[order] = numbers
        if numbers[-1] == n:
            return order
        key, bits = rank << np.uint64(width), 2 * width
        key[: n - known] |= rank[known:]
        known *= 2


def shared_prefixes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and for each the number of its group; a group shares its first `least` bytes.

    Suffixes with a gap in these bytes are in groups of no meaning.
    """
    n = len(text)
    order = _suffixes(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1]
    step = place[order - 1]
    by_byte = np.argsort(before, kind="stable")
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    bound = np.zeros(n + 1, bool)
    bound[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        sizes = high - low
        at = spread(low, sizes)
        real = before[at] != _GAP
        last = at[real & (following[at] >= np.repeat(high, sizes))]
        first = at[real & (previous[at] < np.repeat(low, sizes))]
        low, high = np.sort(step[first]), np.sort(step[last]) + 1
        new = ~bound[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        bound[high] = True
    return order, np.cumsum(bound[:-1])


def repeated_strings(pieces: list[np.ndarray], copies: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that occur twice or more in the pieces: piece number, first string and number of strings."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.full(sizes.sum(), _GAP, np.uint8)
    begins = np.cumsum(sizes) - sizes
    text[spread(begins, sizes - 1)] = np.concatenate(pieces)
    order, group = shared_prefixes(text, least)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    valid = np.arange(len(text)) + least <= (begins + sizes - 1)[piece]
    found = np.bincount(group, np.where(valid, copies[piece], 0)[order]) > 1
    twice = np.zeros(len(text) + 1, bool)
    twice[order] = found[group]
    twice[:-1] &= valid
    edge = np.flatnonzero(np.diff(np.append(False, twice)))
    first, end = edge[::2], edge[1::2]
    return piece[first], first - begins[piece[first]], end - first


def remove_repeats(docs: DataFrame, least: int = 200, carry: bool = False) -> DataFrame:
    """Cut every byte covered by a string of `least` bytes that also starts elsewhere in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining
    bytes) and kept_text, where bytes that a cut left without their character are dropped. Strings lie
    within one document and are judged on the input. A null text counts as empty. doc_id must be unique;
    other columns are ignored, or come along in the struct `carried` if `carry` is set. Intermediate tables go to the session's shared work folder.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            raw, bounds = text_bytes(batch.column(1))
            ids = np.asarray(batch.column(0))
            for part in range(0, max(len(raw), 1), _PART):
                some = raw[part : part + _PART + least - 1]
                within = bounds if len(bounds) > 2 else np.array([0, len(some)])
                anchor, piece, first, n = anchored(some, within, least)
                doc = np.searchsorted(within, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(ids[doc]), pa.array(first - within[doc] + part), pa.array(n)],
                    ["anchor", "piece", "doc_id", "start", "strings"],
                )
                if len(bounds) > 2:
                    break

    places = texts.mapInArrow(find, "anchor long, piece long, doc_id long, start long, strings long")
    # A string can only occur again where its anchor does. Finding the pieces twice spares the disk all others.
    again = places.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    places.join(again, "anchor").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    different = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "strings")).alias("at"))
    met = different.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = different.join(met, "anchor").groupBy("at.doc_id").agg(
        F.collect_list(F.struct("anchor", "piece", "copies", "at.start", "at.strings", "crowded")).alias("wanted")
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column(0), batch.column(1), strict=True):
                raw, asked = text.as_buffer(), asked.values
                cuts = zip(np.asarray(asked.field("start")).tolist(), np.asarray(asked.field("strings")).tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [asked.field(c) for c in ("anchor", "piece", "copies", "crowded")] + [pa.array([raw[a : a + n + least - 1].to_pybytes() for a, n in cuts], pa.binary())],
                    ["anchor", "piece", "copies", "crowded", "bytes"],
                )

    texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        cut_out, "anchor long, piece long, copies long, crowded boolean, bytes binary"
    ).write.partitionBy("crowded").option("compression", "zstd").parquet(f"{folder}/cuts")
    cuts = spark.read.schema("anchor long, piece long, copies long, bytes binary, crowded boolean").parquet(f"{folder}/cuts")

    runs = "anchor long, piece long, first long, strings long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: pa.Table) -> pa.RecordBatch:
            raw = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows.column("bytes")]
            which, first, n = repeated_strings(raw, rows.column("copies").to_numpy(), least)
            return pa.RecordBatch.from_arrays(
                [rows.column(c).combine_chunks().take(pa.array(which)) for c in ("anchor", "piece")] + [pa.array(first), pa.array(n)],
                ["anchor", "piece", "first", "strings"],
            )

        held, size = [], 0
        for batch in batches:
            anchors = np.asarray(batch.column(0))
            lengths = np.cumsum(np.asarray(pc.binary_length(batch.column(3))))
            at = 0
            for edge in np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])).tolist():
                new = edge > 0 or bool(held) and held[-1].column(0)[-1].as_py() != anchors[0]
                if new and size + (lengths[edge - 1] if edge else 0) - (lengths[at - 1] if at else 0) >= BUCKET_BYTES:
                    yield search(pa.Table.from_batches([*held, batch.slice(at, edge - at)]))
                    held, size, at = [], 0, edge
            held.append(batch.slice(at))
            size += int(lengths[-1] - (lengths[at - 1] if at else 0))
        if size:
            yield search(pa.Table.from_batches(held))

    usual = cuts.filter("not crowded").select("anchor", "piece", "copies", "bytes").repartition("anchor").sortWithinPartitions("anchor")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, copies, text in zip(*batch.columns, strict=True):
                raw = np.frombuffer(text.as_buffer(), np.uint8)
                at = np.arange(len(raw) - least + 1)
                same = lambda x, at=at: pa.array(np.full(len(at), x.as_py()))
                hashes = span_hashes(prefix_sums(raw), at, at + least).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), same(copies), same(anchor), same(piece), pa.array(at)], ["string", "copies", "anchor", "piece", "first"])

    strings = cuts.filter("crowded").select("anchor", "piece", "copies", "bytes").mapInArrow(
        single, "string long, copies long, anchor long, piece long, first long"
    )
    twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
    found = usual.mapInArrow(compare, runs).union(strings.join(twice, "string").select("anchor", "piece", "first", F.lit(1).cast("long")))
    spans = pieces.select("anchor", "piece", "doc_id", "start").join(found, ["anchor", "piece"])
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), "strings")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        for batch in slices(batches, 1):
            rows = []
            raw, bounds = text_bytes(batch.column(1))
            for a, b, spans in zip(bounds[:-1], bounds[1:], batch.column(2), strict=True):
                text = raw[a:b]
                removed = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    start = np.asarray(spans.values.field("start"))
                    np.add.at(removed, start, 1)
                    np.add.at(removed, start + np.asarray(spans.values.field("strings")) + least - 1, -1)
                removed = np.cumsum(removed)[:-1] > 0
                kept = text[~removed].tobytes()
                n_spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
                rows.append((len(text), int(removed.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True)), batch.column(3)], [*names, "carried"])

    rows = carried(docs, carry).join(spans, "doc_id", "left").select("doc_id", "text", "spans", "carried")
    found = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return without_empty(rows.mapInArrow(remove, with_carried(rows, found)), carry)
