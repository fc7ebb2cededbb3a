"""Delete later copies of runs of lines that repeat across or within documents.

Every document is a sequence of line ids, and the suffixes of these sequences are put in order by distributed
prefix doubling. A suffix's rank is the place in the suffix array where those with the same first lines begin.
Suffixes that share their rank are told apart by the rank of what follows, which doubles the number of lines
that a rank stands for, until all ranks differ. So the suffixes of one rank are always an interval of the array
with a common prefix of that many lines. The first text in each interval keeps its lines, and every other one
loses the longest prefix that it has in common with an earlier text; together these are the maximal repeated runs.

Lines that occur once end every repeated run, so only the others are ranked, with an end mark after each
stretch of them. A long line is a passage by itself: its later copies go, whatever lines stand beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.carrying import carried, with_carried, without_empty
from clickwise.session import new_work_dir


def _divide(members: DataFrame, shift: int, least: int = 1) -> DataFrame:
    """Suffixes (doc_id, at, rank, ahead, ...) of one rank, ranked anew by what is ahead of them.

    Adds `shared`, whether others have the new rank too, and `first`, the earliest of them. Groups of fewer
    than `least` are left out and take up no places. Members before each group are counted by blocks of
    2**shift values of `ahead`, so that no task counts through all groups of a very frequent line.
    """
    groups = members.groupBy("rank", "ahead").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
    groups = groups.filter(F.col("n") >= least).withColumn("block", F.shiftright("ahead", shift))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = groups.groupBy("rank", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("rank", "block", before(Window.partitionBy("rank").orderBy("block")).alias("lower"))
    places = groups.withColumn("within", before(Window.partitionBy("rank", "block").orderBy("ahead"))).join(blocks, ["rank", "block"])
    places = places.select("rank", "ahead", "first", (F.col("n") > 1).alias("shared"), (F.col("rank") + F.col("lower") + F.col("within")).alias("place"))
    return members.join(places, ["rank", "ahead"]).drop("rank", "ahead").withColumnRenamed("place", "rank")


def rank_suffixes(lines: DataFrame, folder: str, least: int = 2) -> DataFrame:
    """Rank the suffixes of sequences (doc_id, at, line, long), `line` being a line's 64-bit id.

    Returns (doc_id, at, rank, shared, later, length): each suffix's rank by its first 1, 2, 4 and so on lines, as
    long as others share it, and last its own place in the suffix array. `least` is one of the lengths. `later`
    marks all but the earliest suffix of a rank; with fewer than `least` lines it is set for long lines only.
    Lines that occur once have no rank. End marks have length 0 and places below 0. All is written to `folder`.
    """
    spark, length = lines.sparkSession, 1

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ranked(rows: DataFrame, counts: F.Column) -> DataFrame:
        is_later = F.col("shared") & counts & ((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.at") != F.col("at")))
        return written(rows.select("doc_id", "at", "rank", "shared", is_later.alias("later")), f"ranks/length={length}")

    lines = written(lines.select("doc_id", "at", F.lit(0).cast("long").alias("rank"), F.col("line").alias("ahead"), "long"), "lines")
    newest = ranked(_divide(lines, 48, 2), F.lit(least <= 1) | F.col("long"))
    ends = newest.select("doc_id", (F.col("at") + 1).alias("at")).join(newest, ["doc_id", "at"], "left_anti")
    written(ends.select("*", (-1 - F.monotonically_increasing_id()).alias("rank"), F.lit(False).alias("shared"), F.lit(False).alias("later")), "ranks/length=0")
    while not newest.filter("shared").isEmpty():
        step = min(length, least - length) if length < least else length
        known = spark.read.parquet(f"{folder}/ranks").filter(~F.col("shared") | (F.col("length") == length))
        ahead = known.select("doc_id", (F.col("at") - step).alias("at"), F.col("rank").alias("ahead"))
        pairs = newest.filter("shared").select("doc_id", "at", "rank").join(ahead, ["doc_id", "at"])
        length += step
        newest = ranked(_divide(pairs, 20), F.lit(length >= least))
    return spark.read.parquet(f"{folder}/ranks")


def delete_repeated_runs(docs: DataFrame, least: int = 2, long: int = 50, carry: bool = False) -> DataFrame:
    """Delete each run of at least `least` lines, or line of at least `long` words, that occurs earlier.

    Earlier is by doc_id and place in the text; white space separates words. Returns doc_id, n_lines,
    n_deleted, n_runs (maximal deleted runs) and kept_text. Lines without a word are not counted and
    stay. The first copy of every line stays. A null text stays null, with no lines.
    doc_id must be unique; other columns are ignored, or come along in the struct `carried` if `carry`
    is set. Ranks are written to the shared work folder.
    """
    texts = docs.select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.expr(r"filter(split(text, '\n'), line -> line rlike '[^ \\t-\\r]')")).alias("at", "line"))
    is_long = F.col("line").rlike(rf"^[ \t-\r]*+(?:[^ \t-\r]++[ \t-\r]++){{{long - 1}}}[^ \t-\r]")
    ranks = rank_suffixes(lines.select("doc_id", "at", F.xxhash64("line").alias("line"), is_long.alias("long")), new_work_dir(docs.sparkSession, "line-runs"), least)
    runs = ranks.filter("later").groupBy("doc_id", "at").agg(F.max("length").alias("length"))
    gone = runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "length")).alias("gone"))

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                lines = text.split("\n") if text is not None else []
                counted = np.array([bool(line.strip(" \t\n\v\f\r")) for line in lines], bool)
                opened = np.zeros(counted.sum() + 1, np.int64)
                if runs.is_valid:
                    at, length = (np.asarray(runs.values.field(name)) for name in ("at", "length"))
                    np.add.at(opened, at, 1)
                    np.add.at(opened, at + length, -1)
                deleted = opened.cumsum()[:-1] > 0
                kept = np.ones(len(lines), bool)
                kept[counted] = ~deleted
                n_runs = np.count_nonzero(np.diff(deleted, prepend=False) & deleted)
                rest = None if text is None else "\n".join(line for line, stays in zip(lines, kept, strict=True) if stays)
                found.append((len(deleted), int(deleted.sum()), n_runs, rest))
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True)), batch.column(3)],
                ["doc_id", "n_lines", "n_deleted", "n_runs", "kept_text", "carried"],
            )

    rows = carried(docs, carry).join(gone, "doc_id", "left").select("doc_id", "text", "gone", "carried")
    found = rows.mapInArrow(delete, with_carried(rows, "doc_id long, n_lines long, n_deleted long, n_runs long, kept_text string"))
    return without_empty(found, carry)
