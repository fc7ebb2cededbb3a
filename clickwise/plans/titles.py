"""Title jobs: ingest the title files, key them, index and resolve aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.titles import title_key
from clickwise.operators import titles as title_ops
from clickwise.session import new_work_dir
from clickwise.sources import lines
from clickwise.sources.quarantine import read_accepted, write_with_quarantine
from clickwise.sources.tables import read_table


def catalog(spark: SparkSession, data_dir: str, truncate_at_comma: bool = False) -> DataFrame:
    return lines.catalog_rows(read_table(spark, data_dir, "catalog_lines"), truncate_at_comma)


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.canonical_rows(read_table(spark, data_dir, "canonical_lines"))


def ingest_catalog_titles(spark: SparkSession, data_dir: str, truncate_at_comma: bool = False,
                          out_dir: str | None = None) -> DataFrame:
    """Catalog items (item_id, year, title, title_key); unreadable lines quarantined."""
    out = out_dir or new_work_dir(spark, "catalog")
    decoded = lines.decode_catalog_lines(read_table(spark, data_dir, "catalog_lines"), truncate_at_comma)
    write_with_quarantine(decoded, out, ["item_id", "year", "title"], ["line", "reject_reason"])
    items = read_accepted(spark, out, ["item_id", "year", "title"]).distinct()
    return items.withColumn("title_key", title_key(F.col("title")))


def ingest_canonical_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical titles (title, year, title_key), every line kept."""
    return canonical(spark, data_dir)


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, title_key) for every distinct title of both title files."""
    return title_ops.distinct_title_keys(
        lines.catalog_rows(read_table(spark, data_dir, "catalog_lines")).select("title"),
        lines.canonical_rows(read_table(spark, data_dir, "canonical_lines")).select("title"))


def canonical_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match candidates per (year, title_key)."""
    return title_ops.canonical_title_index(canonical(spark, data_dir))


def resolve_title_aliases(spark: SparkSession, data_dir: str, truncate_at_comma: bool = False) -> DataFrame:
    """(item_id, title, matched) for every catalog item."""
    return title_ops.resolve_title_aliases(catalog(spark, data_dir, truncate_at_comma),
                                           title_ops.canonical_title_index(canonical(spark, data_dir)))


def alias_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items per match outcome."""
    return title_ops.alias_match_summary(catalog(spark, data_dir),
                                         title_ops.canonical_title_index(canonical(spark, data_dir)))


def build_title_aliases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse both title files, resolve aliases and store the alias table; return it."""
    out = out_dir or new_work_dir(spark, "aliases")
    items = ingest_catalog_titles(spark, data_dir, out_dir=f"{out}/_catalog")
    aliases = title_ops.resolve_title_aliases(items, title_ops.canonical_title_index(canonical(spark, data_dir)))
    aliases.write.parquet(f"{out}/aliases")
    return spark.read.parquet(f"{out}/aliases")


def suggest_title_matches(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The canonical titles most like each catalog item that has no single canonical title."""
    others, index = canonical(spark, data_dir), title_ops.canonical_title_index(canonical(spark, data_dir))
    matched = index.where("n = 1").select("year", "title_key")
    return title_ops.suggest_title_matches(catalog(spark, data_dir).join(matched, ["year", "title_key"], "left_anti"), others, n)
