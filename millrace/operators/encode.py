"""Encode typed changes as raw topic messages, the inverse of ``decode_changes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from millrace.functions.times import epoch_millis
from millrace.schemas import ARRIVAL_ORDER

# Serialize null fields explicitly, because upserts treat missing and null fields differently.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def encode_changes(
    transitions: DataFrame, keys: Sequence[str], source_db: str, source_table: str
) -> DataFrame:
    """Serialize rows with ``before`` and ``after`` images as JSON change envelopes."""
    op = (
        when(col("before").isNull(), "c")
        .when(col("after").isNull(), "d")
        .otherwise("u")
    )
    envelope = struct(
        "before",
        "after",
        op.alias("op"),
        epoch_millis("arrived_at").alias("ts_ms"),
        struct(lit(source_db).alias("db"), lit(source_table).alias("table")).alias(
            "source"
        ),
    )
    return transitions.select(
        *ARRIVAL_ORDER,
        to_json(struct(*keys), JSON_WRITE_OPTIONS).cast("binary").alias("msg_key"),
        to_json(envelope, JSON_WRITE_OPTIONS).cast("binary").alias("msg_value"),
    )
