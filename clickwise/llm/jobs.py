"""The operators of this package as jobs over a folder of tables.

Each takes (spark, data_dir) and works on the whole `documents` or `embeddings` table. Tokenizer files
come from the folder that TOKENIZER_DIR names, unless another path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import bpe, hard_negatives, hidden_markov, language, line_runs, near_duplicates, nearest, packing, quality, repeats, resampling, secret_scan


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(of: int) -> Column:
    """A document's number from 0 to `of` - 1, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without later copies of repeated line runs."""
    return line_runs.delete_repeated_runs(_documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packing.pack(_documents(spark, data_dir), tokenizer_file or default_tokenizer())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned on three folds of four."""
    docs, held_out = _documents(spark, data_dir), fold(4) == 2
    found = language.identify(docs, language.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(_documents(spark, data_dir))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model likelihood of every document, learned on six folds of seven."""
    return hidden_markov.score_texts(_documents(spark, data_dir), fold(7) == 2)


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere."""
    return repeats.remove_repeats(_documents(spark, data_dir)).drop("kept_text")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_decode(_documents(spark, data_dir), tokenizer_file or default_tokenizer())


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), words=4)


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the texts of `benchmark`, and the twentieth that is drawn by it."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampling.resample(_documents(spark, data_dir), target).select("doc_id", "n_features", "weight", "score", "rank")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100.

    Labels stand for the ids' own classes except for every seventh id, which counts as the next of ten
    labels, so that some labels disagree with the vectors.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 100 == 0)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the secrets of every document are: counts and a digest of the known forms, and all spans as text."""
    found, count = secret_scan.find_secrets(_documents(spark, data_dir)), secret_scan.count_of
    known = secret_scan.listed(secret_scan.known_only(F.col("secrets")))
    counts = [count(kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN]
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))
