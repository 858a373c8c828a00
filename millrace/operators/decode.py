"""Decode raw topic messages into typed records and changes, in batch or streaming queries.

A *record* is a message whose value is valid UTF-8 and a single strict JSON object. A *change* is a
record containing a Debezium envelope with a known ``op`` and the row images that op requires.
Fields that are missing or fail to cast become null without invalidating the rest of the message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    is_valid_utf8,
    lit,
    ltrim,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import LongType, MapType, StructType

from millrace.functions.columns import all_not_null
from millrace.functions.convert import cast_from_strings, to_string_schema
from millrace.schemas import ARRIVAL_ORDER, PRIMARY_KEY, Schema, to_struct_type

# Envelope op codes: c = insert, r = snapshot read, u = update, d = delete.
OPS_WITH_AFTER = ("c", "r", "u")
OPS_WITH_BEFORE = ("u", "d")

_HEADER_SCHEMA = "op string, ts_ms bigint, source struct<db: string, table: string>"
_TRANSACTION_HEADER_SCHEMA = (
    "op string, ts_ms bigint, source struct<db: string, table: string, pos: bigint>, "
    "transaction struct<id: string, total_order: bigint>, "
    "status string, id string, event_count bigint"
)
_CORRUPT_RECORD_COLUMN = "_refused"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_json_fields(messages: DataFrame, schema: Schema) -> DataFrame:
    """Add a ``fields`` struct with the ``schema`` fields as strings, or null if malformed."""
    string_schema = to_string_schema(to_struct_type(schema))
    text = try_validate_utf8(col("msg_value").cast("string"))
    parsed = from_json(
        text,
        StructType(list(string_schema)).add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )

    def reparse_if_corrupt(result: Column) -> Column:
        # from_json also marks valid JSON as corrupt if it has a scalar where a struct is expected.
        # The slower variant parser distinguishes the two cases and only runs on corrupt records.
        fallback = try_parse_json(result[_CORRUPT_RECORD_COLUMN]).try_cast(
            string_schema
        )
        return when(
            result[_CORRUPT_RECORD_COLUMN].isNull(),
            result.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(fallback)

    # explode stops the optimizer from inlining the JSON parsing into every downstream filter.
    return messages.withColumn(
        "fields", explode(transform(array(parsed), reparse_if_corrupt))
    )


def decode_records(messages: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per record, with the arrival order columns and the fields of ``schema``."""
    fields = col("fields")
    typed_cols = [
        cast_from_strings(fields[f.name], f.dataType).alias(f.name)
        for f in to_struct_type(schema)
    ]
    records = with_json_fields(messages, schema).filter(fields.isNotNull())
    return records.select(*ARRIVAL_ORDER, *typed_cols)


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``decode_records`` skips, unchanged and with a ``reason``."""
    text = col("msg_value").cast("string")
    trimmed = ltrim(text, lit(" \t\n\r"))
    reason = (
        when(text.isNull(), "null_value")
        .when(~is_valid_utf8(text), "not_utf8")
        .when(trimmed == "", "blank")
        .when(~trimmed.startswith("{"), "not_object")
        .otherwise("malformed")
    )
    return (
        with_json_fields(messages, "any_field string")
        .filter(col("fields").isNull())
        .select(*messages.columns, reason.alias("reason"))
    )


def unwrap_payloads(messages: DataFrame) -> DataFrame:
    """Return the messages whose envelope is nested in ``payload``, with the payload as their value.

    Connectors emit this format when configured to include schemas.
    """
    return (
        with_json_fields(messages, "op string, payload string")
        .filter(col("fields.op").isNull() & col("fields.payload").isNotNull())
        .withColumn("msg_value", col("fields.payload").cast("binary"))
        .drop("fields")
    )


def parse_changes(
    messages: DataFrame, row_schema: Schema | MapType, transactions: bool = False
) -> DataFrame:
    """Add the envelope columns and a ``defect`` reason (null for valid changes) to every message.

    ``before`` and ``after`` have type ``row_schema`` and are null when the op does not use them.

    If ``transactions`` is true, also add transaction metadata: ``log_pos`` and ``total_order``
    (position in the transaction) for changes, ``marker`` (BEGIN or END) and ``event_count`` for
    transaction boundary messages, and ``txn_id`` for both.
    """
    row_schema = (
        row_schema if isinstance(row_schema, MapType) else to_struct_type(row_schema)
    )
    header_schema = _TRANSACTION_HEADER_SCHEMA if transactions else _HEADER_SCHEMA
    envelope_schema = (
        to_struct_type(header_schema).add("before", row_schema).add("after", row_schema)
    )
    fields = col("fields")
    needs_before = fields["op"].isin(*OPS_WITH_BEFORE)
    needs_after = fields["op"].isin(*OPS_WITH_AFTER)
    reject_reason = (
        when(col("msg_value").isNull(), "tombstone")
        .when(fields.isNull(), "unreadable")
        .when(fields["op"].isNull() | ~(needs_before | needs_after), "unknown_op")
        .when(needs_before & fields["before"].isNull(), "missing_image")
        .when(needs_after & fields["after"].isNull(), "missing_image")
    )
    columns = {
        "op": fields["op"],
        "before": when(needs_before, cast_from_strings(fields["before"], row_schema)),
        "after": when(needs_after, cast_from_strings(fields["after"], row_schema)),
        "ts_ms": cast_from_strings(fields["ts_ms"], envelope_schema["ts_ms"].dataType),
        "source_db": fields["source"]["db"],
        "source_table": fields["source"]["table"],
        "defect": reject_reason,
    }
    if transactions:
        is_marker = reject_reason.isNotNull() & fields["status"].isin("BEGIN", "END")
        transaction = fields["transaction"]
        columns |= {
            "log_pos": cast_from_strings(fields["source"]["pos"], LongType()),
            "txn_id": when(reject_reason.isNull(), transaction["id"]).when(
                is_marker, fields["id"]
            ),
            "total_order": cast_from_strings(transaction["total_order"], LongType()),
            "marker": when(is_marker, fields["status"]),
            "event_count": cast_from_strings(fields["event_count"], LongType()),
        }
    return (
        with_json_fields(messages, envelope_schema).withColumns(columns).drop("fields")
    )


def filter_valid_changes(parsed_messages: DataFrame) -> DataFrame:
    """Filter the output of ``parse_changes`` to valid changes."""
    return parsed_messages.filter(col("defect").isNull()).drop(
        "defect", "topic", "msg_key", "msg_value"
    )


def decode_changes(messages: DataFrame, row_schema: Schema | MapType) -> DataFrame:
    """Return one row per change, with its arrival order, op, images, commit time and source."""
    return filter_valid_changes(parse_changes(messages, row_schema))


def find_rejected_changes(
    messages: DataFrame, row_schema: Schema, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the messages that a replica skips in whole or in part, with a ``reason``."""

    def has_null_key(image_col: str) -> Column:
        return col(image_col).isNotNull() & ~all_not_null(
            [f"{image_col}.{key}" for key in keys]
        )

    reason = coalesce(
        "defect", when(has_null_key("before") | has_null_key("after"), "null_key")
    )
    return (
        parse_changes(messages, row_schema)
        .select(*messages.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
