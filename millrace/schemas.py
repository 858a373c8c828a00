"""Schemas of the standard inputs and targets, as Spark DDL strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Schema = str | StructType

MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_no bigint, arrived_at timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
ARCHIVED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, topic string, hour string"
MESSAGE_POSITION_SCHEMA = (
    "partition_no bigint, msg_offset bigint, arrived_at timestamp_ntz"
)
GROUP_OFFSET_SCHEMA = (
    "group_name string, topic string, partition_no bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)
BEHAVIOR_SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp_ntz"
ACTIVITY_SCHEMA = "id bigint, username string"
USER_SCHEMA = "id bigint, username string, email string, created_at timestamp_ntz"
AUDITED_USER_SCHEMA = f"{USER_SCHEMA}, updated_at timestamp_ntz"
MEMBER_SCHEMA = "id bigint, name string, email string, created_at string"
MEMBERS_TABLE = "members"
ORDER_SCHEMA = "id bigint, member_id bigint, status string, amount_cents bigint"
ORDER_LINE_SCHEMA = (
    "id bigint, order_id bigint, item_id bigint, quantity bigint, amount_cents bigint"
)
ORDERS_TABLE = "orders"
LINES_TABLE = "order_lines"
SALES_TABLE_SCHEMAS = {ORDERS_TABLE: ORDER_SCHEMA, LINES_TABLE: ORDER_LINE_SCHEMA}

MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID_COLUMNS)
SOURCE_COLUMNS = ("source_db", "source_table")
PRIMARY_KEY = ("id",)


def to_struct_type(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is DDL."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def append_fields(schema: Schema, columns: Schema) -> StructType:
    """Return the fields of ``schema`` followed by ``columns``."""
    return StructType([*to_struct_type(schema), *to_struct_type(columns)])


def merge_schemas(schemas: Iterable[Schema]) -> StructType:
    """Merge ``schemas`` into one, deduplicating fields by name."""
    fields = {
        field.name: field for schema in schemas for field in to_struct_type(schema)
    }
    return StructType(list(fields.values()))


def drop_fields(schema: Schema, columns: Schema) -> StructType:
    """Return ``schema`` without the fields named in ``columns``."""
    dropped_names = to_struct_type(columns).names
    return StructType(
        [field for field in to_struct_type(schema) if field.name not in dropped_names]
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def require_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` unless a table has the expected column names and types, in any order."""

    def get_column_types(schema: StructType) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in schema}

    if get_column_types(actual) != get_column_types(expected):
        raise ValueError(
            f"{table_name} has the columns {get_column_types(actual)}, not {get_column_types(expected)}"
        )
