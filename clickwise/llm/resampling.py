"""Importance resampling: documents drawn so that their word features follow a target's.

Features are runs of one to three words, hashed into buckets. How much commoner a bucket is in the target
than in the documents gives its gain, and a document weighs what its features gain. Weights with Gumbel
noise added are drawn from the top, which samples without replacement in proportion to importance.

The order is made by a distributed radix sort. Each pass sorts by one digit of the key, the least first:
rows are counted per digit and block of earlier positions, sums of these counts give each row its next
position, and a row never meets more rows than its block holds, however many have the same key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.arrays import slices
from clickwise.session import new_work_dir

BUCKETS = 10_000
#: Digits of the radix sort have at most this many bits.
DIGIT_BITS = 12
#: Rows that are placed together in one pass.
BLOCK = 1 << 18
#: Maps bytes to themselves if they belong to words, capital letters to small ones, and all others to blanks.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Of a long text so many bytes are split into words at once.
_PIECE = 1 << 20


@cache
def _zero_bytes(k: int) -> np.ndarray:
    """What each of a CRC-32 checksum's four bytes (rows) becomes when 2**k zero bytes follow."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if k:
        return _followed(_followed(values, k - 1), k - 1)
    for _ in range(8):
        values = values >> 1 ^ (values & 1) * np.uint32(0xEDB88320)
    return values


def _followed(crc: np.ndarray, k: int) -> np.ndarray:
    """Checksums moved on by 2**k zero bytes."""
    table = _zero_bytes(k)
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, then: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from the checksums of both parts and the bytes of the second."""
    moved = first.copy()
    for k in range(int(size.max(initial=0)).bit_length()):
        rows = np.flatnonzero(size >> k & 1)
        moved[rows] = _followed(moved[rows], k)
    return moved ^ then


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, a bounded part of it at a time."""
    at = 0
    while at < len(text):
        piece = text[at : at + _PIECE].translate(_WORDS)
        if at + _PIECE < len(text) and (cut := piece.rfind(b" ") + 1):
            piece = piece[:cut]
        elif at + _PIECE < len(text):  # one word fills the piece
            rest = text[at + _PIECE :].translate(_WORDS)
            piece += rest[: rest.find(b" ") if b" " in rest else len(rest)]
        at += len(piece)
        yield piece.split()


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the runs of one to three words of each text: their buckets, the text that each belongs to, and each text's words."""
    crcs, sizes, n_words = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        for words in _words(text):
            n_words[i] += len(words)
            crcs.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
    crc, size = np.concatenate([np.zeros(0, np.uint32), *crcs]), np.concatenate([np.zeros(0, np.int64), *sizes])
    text = np.repeat(np.arange(len(texts)), n_words)
    after_blank = joined_crc(np.full(len(crc), crc32(b" "), np.uint32), crc, size)
    found, owners, runs = [crc], [text], crc
    for more in (1, 2):
        runs = joined_crc(runs[:-1], after_blank[more:], size[more:] + 1)
        whole = text[more:] == text[: len(runs)]
        found.append(runs[whole])
        owners.append(text[more:][whole])
    return np.concatenate(found) % np.uint32(buckets), np.concatenate(owners), n_words


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return batch.column(column).fill_null("").cast(pa.large_binary()).to_pylist()


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: rows (bucket, n). Each task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, 0):
            total += np.bincount(feature_buckets(_texts(batch, 0), buckets)[0], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], ["bucket", "n"])

    return rows.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its share in the target by its share in the documents, smoothed by one."""
    counts = np.zeros((2, buckets), np.int64)
    for side, rows in zip(counts, (docs, target), strict=True):
        for row in bucket_counts(rows, buckets).collect():  # one short row a bucket
            side[row["bucket"]] = row["n"]
    in_docs, in_target = (float(side.sum() + buckets) for side in counts)
    gain = lambda s, t: floor(1000 * log((t + 1) * in_docs / ((s + 1) * in_target)))
    return np.array([gain(float(s), float(t)) for s, t in counts.T], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight): the summed gains of each document's features."""
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found, text, n_words = feature_buckets(_texts(batch, 1), buckets)
            features = np.bincount(text, minlength=batch.num_rows)
            weight = np.bincount(text, gains[found], batch.num_rows).astype(np.int64)  # whole numbers far below 2**53
            columns = [batch.column(0), *map(pa.array, (n_words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def radix_order(rows: DataFrame, key: list[Column], folder: str, block: int = BLOCK) -> DataFrame:
    """The rows with `position`, from 0, in ascending order of integer key columns, the first counting most.

    Values of one key column may lie up to 2**62 apart. Rows with equal keys get different positions in
    no set order. Each pass is written below `folder`, so that a lost executor costs no earlier pass.
    """
    spark, names = rows.sparkSession, rows.columns
    keys = [f"_key{i}" for i in range(len(key))]
    rows.select("*", *(k.alias(name) for k, name in zip(key, keys, strict=True)), F.monotonically_increasing_id().alias("_id")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    ends = rows.agg(F.count("*").alias("n"), *(f(k).alias(f"{f.__name__}{k}") for k in keys for f in (F.min, F.max))).first()
    blocks = ends["n"] // block + 1
    # Any first order will do, as long as no block is large.
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(blocks))).withColumnRenamed("_id", "position")
    digits = []
    for k in reversed(keys):
        bits = (ends[f"max{k}"] - ends[f"min{k}"]).bit_length() if ends["n"] else 0
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // passes) if passes else 0
        digits += [F.shiftrightunsigned(F.col(k) - ends[f"min{k}"], i * width).bitwiseAND((1 << width) - 1) for i in range(passes)]
    for turn, digit in enumerate(digits or [F.lit(0)]):
        _placed(rows.withColumn("_digit", digit), [*names, *keys], block).write.parquet(f"{folder}/pass={turn}")
        rows = spark.read.parquet(f"{folder}/pass={turn}")
    return rows.select(*names, "position")


def _placed(rows: DataFrame, names: list[str], block: int) -> DataFrame:
    """One stable counting sort by `_digit` of rows that lie in blocks by position."""
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
    digits = digits.select("_digit", before(Window.orderBy("_digit")).alias("_lower"))  # one row a digit
    starts = counts.join(digits, "_digit").select("_digit", "_block", (F.col("_lower") + before(Window.partitionBy("_digit").orderBy("_block"))).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position")) - 1
    placed = rows.withColumn("_within", within).join(starts, ["_digit", "_block"])
    placed = placed.select(*names, (F.col("_start") + F.col("_within")).alias("position"))
    return placed.withColumn("_block", F.floor(F.col("position") / block))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Weigh all documents by how much they read like the target, and draw `percent` of those with enough words.

    Returns per row of `docs` its doc_id, n_words, n_features, weight, score (the weight with noise that
    hangs on seed and doc_id) and rank: 1 for the highest score, ties to the smaller doc_id, null if not
    drawn. A null or empty text has no features and weight 0. A row without a doc_id has no score and isn't
    drawn. Repeated rows count and are drawn one by one; other columns are ignored. An empty target gives
    gains from the documents alone. Intermediate tables go to the session's shared work folder.
    """
    weighed = weigh(docs, bucket_gains(docs, target, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    folder = new_work_dir(docs.sparkSession, "resampling")
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/weighed")
    scored = docs.sparkSession.read.parquet(f"{folder}/weighed")
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = scored.filter(able).count() * percent // 100
    low = F.col("doc_id").bitwiseAND(0xFFFFFFFF)
    order = radix_order(scored.filter(able), [-F.col("score"), F.shiftright("doc_id", 32), low], folder)
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return order.withColumn("rank", rank).drop("position").union(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
