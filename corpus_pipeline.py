"""A training corpus from raw documents: identify, deduplicate in three ways, and pack.

`STAGES` lists the stages in order. Each takes (spark, docs, sf_dir), works on all documents that the
stage before kept, and returns a DataFrame that is written as Parquet and read again for the next.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import language, line_runs, near_duplicates, packing, repeats
from clickwise.llm.jobs import default_tokenizer
from clickwise.session import new_work_dir


def _with_text(docs: DataFrame, found: DataFrame, n_removed: str) -> DataFrame:
    """The documents, carried along by the operator, with the text that is left of them; those that lost all of it go."""
    changed = F.col(n_removed) > 0
    new = {"text": F.col("kept_text"), "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("carried.n_chars"))}
    return found.filter(~changed | (F.col("kept_text") != "")).select(*(new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in the language where it is missing.

    A text has none if it has no letters, or if most of it is in scripts that no labelled document uses.
    """
    found = language.identify(docs, language.train(docs), carry=True).filter((F.col("lang_pred") != language.UNKNOWN) & ~F.col("foreign"))
    new = {"text": F.col("text"), "lang": F.coalesce("carried.lang", "lang_pred")}
    return found.select(*(new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs."""
    return _with_text(docs, line_runs.delete_repeated_runs(docs, carry=True), "n_deleted")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that occur more than once."""
    return _with_text(docs, repeats.remove_repeats(docs, carry=True), "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result stays in the shared work folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
