"""Shared helpers for document operators: input columns, join keys and shard sizing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, zeroifnull

_ROW_OVERHEAD_BYTES = 64


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, F.hash(text_or_empty()).alias("variant"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def compute_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of ``shard_bytes`` needed, based on the total text size."""
    row_bytes = octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES
    return max(
        1, math.ceil(docs.agg(zeroifnull(F.sum(row_bytes))).first()[0] / shard_bytes)
    )
