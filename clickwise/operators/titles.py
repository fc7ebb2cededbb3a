"""Title matching between a catalog and a canonical title list.

Blocking is an equi-join on (year, title_key): a catalog item takes the canonical title
when exactly one canonical row shares both, and keeps its own title otherwise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.titles import title_key

OUTCOMES = ("unique", "ambiguous", "none")
#: Titles of one side that a task compares at once with as many of the other.
BLOCK_TITLES = 8192


def distinct_title_keys(*title_frames: DataFrame) -> DataFrame:
    """(title, title_key) for every distinct title of the given frames."""
    titles = title_frames[0].select("title")
    for frame in title_frames[1:]:
        titles = titles.unionByName(frame.select("title"))
    return titles.distinct().select("title", title_key(F.col("title")).alias("title_key"))


def canonical_title_index(canonical: DataFrame) -> DataFrame:
    """One row per (year, title_key): n canonical rows (repeats counted), least title."""
    return canonical.groupBy("year", "title_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("title").alias("title"))


def _with_index(catalog: DataFrame, index: DataFrame) -> DataFrame:
    idx = index.select("year", "title_key", F.col("n").alias("_n"), F.col("title").alias("_canonical"))
    return catalog.join(idx, ["year", "title_key"], "left")


def resolve_title_aliases(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """(item_id, title, matched) for every catalog row."""
    joined = _with_index(catalog, index)
    matched = F.coalesce(F.col("_n") == 1, F.lit(False))
    return joined.select("item_id", F.when(matched, F.col("_canonical")).otherwise(F.col("title")).alias("title"),
                         matched.alias("matched"))


def alias_match_summary(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Catalog rows per outcome: 'unique', 'ambiguous' or 'none'; all three present."""
    joined = _with_index(catalog, index)
    outcome = (F.when(F.col("_n").isNull(), F.lit("none"))
               .when(F.col("_n") == 1, F.lit("unique")).otherwise(F.lit("ambiguous")))
    counts = joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("items"))
    spark = catalog.sparkSession
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select("outcome", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def attach_titles(rows: DataFrame, aliases: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Each row with the title of its item (one output row per matching alias row).

    ``on_unknown='fail'`` raises an error when the job meets an item without an alias;
    ``'drop'`` leaves such rows out (see ``unknown_items`` for the side report).
    """
    titles = aliases.select("item_id", "title")
    if on_unknown == "drop":
        return rows.join(titles, "item_id")
    if on_unknown != "fail":
        raise ValueError("on_unknown must be 'fail' or 'drop'")
    known = titles.withColumn("_known", F.lit(True))
    joined = rows.join(known, "item_id", "left")
    check = F.when(F.col("_known").isNull(),
                   F.raise_error(F.concat(F.lit("unknown item id "), F.col("item_id").cast("string"))))
    return joined.where(check.isNull()).drop("_known")


def unknown_items(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Item ids of rows without an alias, with how many rows each has."""
    return rows.join(aliases.select("item_id"), "item_id", "left_anti").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"))


def one_title_per_item(aliases: DataFrame) -> DataFrame:
    """(item_id, title) with a single title per item: the least when there are several."""
    return aliases.groupBy("item_id").agg(F.min("title").alias("title"))


def title_parts(key: Column) -> Column:
    """The distinct runs of three characters of a match key; a shorter key is its own only part, an empty one has none."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(key) - 2, F.lit(1))), lambda at: F.substring(key, at, F.lit(3)))
    return F.when(F.length(key) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def _part_codes(key: Column) -> Column:
    """The parts of a match key as numbers: three characters of 21 bits each."""
    code = lambda part, at: F.ascii(F.substring(part, at, 1)).cast("long")
    return F.transform(title_parts(key), lambda part: F.shiftleft(code(part, 1), 42) + F.shiftleft(code(part, 2), 21) + code(part, 3))


def suggest_title_matches(items: DataFrame, canonical: DataFrame, n: int = 3) -> DataFrame:
    """For each item (item_id, year, title, title_key) the n canonical titles that are most alike, for a person to confirm.

    Returns item_id, year, title, rank, canonical_title, canonical_year and similarity, the share of common
    parts (see ``title_parts``).  Ties go by nearer year, then title and year.  Both sides are cut into blocks, and
    every block of items meets every block of canonical titles in a task of its own, which keeps n titles an item.
    """
    items = items.select("item_id", "year", "title", _part_codes(F.col("title_key")).alias("parts")).distinct().where(F.size("parts") > 0)
    canonical = canonical.select(F.col("title").alias("canonical_title"), F.col("year").alias("canonical_year"), _part_codes(F.col("title_key")).alias("parts"))
    canonical = canonical.distinct().where(F.size("parts") > 0)
    blocks = [rows.count() // BLOCK_TITLES + 1 for rows in (items, canonical)]
    block = lambda rows, of: F.pmod(F.xxhash64(*rows.columns), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    items = items.select("*", block(items, blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    canonical = canonical.select("*", every(blocks[0]).alias("a"), block(canonical, blocks[1]).alias("b"))
    schema = "item_id int, year int, title string, canonical_title string, canonical_year int, similarity double"
    found = items.groupBy("a", "b").cogroup(canonical.groupBy("a", "b")).applyInPandas(_most_alike(n), schema)
    order = Window.partitionBy("item_id", "year", "title").orderBy(
        F.desc("similarity"), F.abs(F.col("year").cast("long") - F.col("canonical_year")), "canonical_title", "canonical_year")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n).select(
        "item_id", "year", "title", "rank", "canonical_title", "canonical_year", "similarity")


def _most_alike(n: int):
    """A function that finds each item's n most similar titles within one block of canonical titles."""

    def best(items: pd.DataFrame, canonical: pd.DataFrame) -> pd.DataFrame:
        if items.empty or canonical.empty:
            return pd.DataFrame({c: [] for c in ("item_id", "year", "title", "canonical_title", "canonical_year", "similarity")})
        canonical = canonical.sort_values(["canonical_title", "canonical_year"], ignore_index=True)  # so the position settles ties
        sizes, years = canonical["parts"].map(len).to_numpy(), canonical["canonical_year"].to_numpy(np.int64)
        parts, part = np.unique(np.concatenate(canonical["parts"].to_list()), return_inverse=True)
        having = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(part, kind="stable")]
        bounds = np.append(0, np.cumsum(np.bincount(part)))
        at, chosen, similarity = [], [], []
        for i, (codes, year) in enumerate(zip(items["parts"], items["year"])):
            known = np.minimum(np.searchsorted(parts, codes), len(parts) - 1)
            known = known[parts[known] == codes]
            if not len(known):
                continue
            common = np.bincount(np.concatenate([having[bounds[p]:bounds[p + 1]] for p in known]), minlength=len(sizes))
            alike = common / (len(codes) + sizes - common)
            least = np.partition(alike, -n)[-n] if n < len(alike) else 0.0
            near = np.flatnonzero((alike >= least) & (common > 0))
            near = near[np.lexsort((near, np.abs(years[near] - year), -alike[near]))[:n]]
            at += [i] * len(near)
            chosen += near.tolist()
            similarity += alike[near].tolist()
        pairs = [items[["item_id", "year", "title"]].iloc[at], canonical[["canonical_title", "canonical_year"]].iloc[chosen]]
        return pd.concat([side.reset_index(drop=True) for side in pairs], axis=1).assign(similarity=similarity)

    return best
