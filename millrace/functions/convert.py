"""Lenient casts from strings to schema types. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, substring, when
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_SQL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(\.[0-9]{{1,9}})?\z"
_DATE_OR_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN}(\.[0-9]+)?Z?)?\z"
_MILLISECOND_WIDTH = len("yyyy-MM-dd HH:mm:ss.SSS")


def parse_sql_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.fraction]``, truncating to milliseconds."""
    return _parse_timestamp(text, _SQL_TIMESTAMP_PATTERN)


def parse_date_or_timestamp(text: Column) -> Column:
    """Parse a date, or a UTC timestamp in SQL or ISO format, truncating to milliseconds."""
    return _parse_timestamp(text, _DATE_OR_TIMESTAMP_PATTERN)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    without_micros = substring(text, 1, _MILLISECOND_WIDTH)
    return when(text.rlike(pattern), without_micros.try_cast(TimestampNTZType()))


def to_string_schema(data_type: DataType) -> DataType:
    """Return ``data_type`` with each scalar field as a string, for ``cast_from_strings``."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_string_schema(f.dataType)) for f in data_type]
        )
    return StringType() if isinstance(data_type, AtomicType) else data_type


def cast_from_strings(column: Column, data_type: DataType) -> Column:
    """Cast a column read with ``to_string_schema`` to ``data_type``, field by field."""
    if isinstance(data_type, StructType):
        fields = [
            cast_from_strings(column[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(column.isNotNull(), struct(*fields))
    if isinstance(data_type, IntegralType):
        return when(column.rlike(_INTEGER_PATTERN), column.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_sql_timestamp(column)
    return (
        column
        if to_string_schema(data_type) == data_type
        else column.try_cast(data_type)
    )
