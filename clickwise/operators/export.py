"""Text outputs: prediction lines and per-user report files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.parsing import decimal_text, one_decimal_text
from clickwise.sources.tables import full_path, path_exists


def prediction_line(user: Column, item: Column, rating: Column) -> Column:
    """``Rating(user=U, product=I, rating=R)`` with R as plain decimal text."""
    return F.format_string("Rating(user=%d, product=%d, rating=%s)", user, item, decimal_text(rating))


def report_line(title: Column, value: Column, one_decimal: bool = False) -> Column:
    """``<title> (<value>)``; the value with one decimal or as plain decimal text."""
    text = one_decimal_text(value) if one_decimal else decimal_text(value)
    return F.format_string("%s (%s)", title, text)


def with_prediction_lines(predictions: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, line) for rows of (user_id, item_id, rating)."""
    return predictions.select("user_id", "item_id", "rating",
                              prediction_line(F.col("user_id"), F.col("item_id"), F.col("rating")).alias("line"))


def write_lines(rows: DataFrame, path: str) -> None:
    """Write the ``line`` column as text part files in ``path``."""
    rows.select("line").write.text(path)


def write_short_user_reports(rows: DataFrame, path: str) -> None:
    """Write one file per user under ``path/user_id=<id>/``, for reports of at most a few lines each."""
    _write_user_files(rows.repartition("user_id").sortWithinPartitions("user_id", "rank"), path)


def write_user_reports(rows: DataFrame, path: str) -> None:
    """Write one report per user under ``path/user_id=<id>/``, lines in rank order.

    Rows are range-partitioned on (user_id, rank), so a very long report is split over
    several ordered part files instead of landing in one task; concatenating a user's
    part files in name order gives the lines in rank order.
    """
    _write_user_files(rows.repartitionByRange("user_id", "rank").sortWithinPartitions("user_id", "rank"), path)


def _write_user_files(ordered: DataFrame, path: str) -> None:
    """Write the lines of each user, who are together in a partition, to ``path/user_id=<id>/``.

    In a mounted folder Spark's own writer starts a process for every file and folder it makes, to set
    their permissions.  There may be a file for each of millions of users, so tasks make them directly there.
    """
    ordered, folder = ordered.select("user_id", "line"), urlsplit(full_path(ordered.sparkSession, path))
    if folder.scheme != "file":
        ordered.write.partitionBy("user_id").text(path)
        return
    if path_exists(ordered.sparkSession, path):
        raise FileExistsError(path)
    ordered.mapInArrow(_file_writer(folder.path), "files long").agg(F.sum("files")).collect()
    os.makedirs(folder.path, exist_ok=True)
    open(f"{folder.path}/_SUCCESS", "w").close()


def _file_writer(folder: str):
    """A function for ``mapInArrow`` that writes each user's lines to one file and returns the number of files.

    A file gets its name once it is whole, so a task that is run again replaces it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files = TaskContext.get(), 0
        name, attempt = f"part-{task.partitionId():05d}.txt", f".{task.taskAttemptId()}.txt"
        lines = (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns)))
        for user, report in groupby(lines, lambda pair: pair[0]):
            place = f"{folder}/user_id={'__HIVE_DEFAULT_PARTITION__' if user is None else user}"
            os.makedirs(place, exist_ok=True)
            with open(f"{place}/{attempt}", "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{line}\n" for _, line in report)
            os.replace(f"{place}/{attempt}", f"{place}/{name}")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write
