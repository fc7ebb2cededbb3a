"""Access to the input tables of a data folder and to written tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of raw text or JSON about to be parsed row by row.

    Parsing is CPU-bound, so an input with fewer splits than the cluster has cores
    (a few large row groups) is spread round-robin over all cores first.  A large input
    already has more splits than cores and is left as it is, without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as rows (line), the form in which title, rating and pair files are parsed."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in fs.listStatus(folder)] if fs.exists(folder) else []


def full_path(spark: SparkSession, path: str) -> str:
    """A path with the file system that Spark uses for it, such as ``file:/data/x``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written Parquet table, or no rows of ``schema`` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
