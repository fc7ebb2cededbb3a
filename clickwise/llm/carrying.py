"""Columns that go through an operator unread, so that its result needn't be joined with the documents again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def carried(docs: DataFrame, carry: bool) -> DataFrame:
    """Rows (doc_id, text, carried): the last a struct of all columns but the text, or null if none are to be carried.

    In a struct, no column's name can clash with those that the operator adds.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")) if carry else F.lit(None).cast("string")
    return docs.select("doc_id", "text", rest.alias("carried"))


def with_carried(rows: DataFrame, found: str) -> StructType:
    """The schema of what an operator finds, followed by the column `carried` of its input."""
    return StructType([*StructType.fromDDL(found).fields, rows.schema["carried"]])


def without_empty(found: DataFrame, carry: bool) -> DataFrame:
    return found if carry else found.drop("carried")
