"""Conform a DataFrame to a target schema using ``INSERT INTO ... SELECT`` semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from millrace.functions.convert import parse_date_or_timestamp
from millrace.functions.times import MILLISECOND, floor_time, from_instant
from millrace.schemas import Schema, to_struct_type


def conform_to_schema(df: DataFrame, target_schema: Schema) -> DataFrame:
    """Map columns to ``target_schema`` by position and cast them. Failed casts return null."""
    target_schema = to_struct_type(target_schema)
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"the source has {len(df.columns)} columns, the target {len(target_schema)}"
        )
    renamed_df = df.toDF(*target_schema.names)
    cast_cols = [
        _cast_value(renamed_df[target.name], source.dataType, target.dataType).alias(
            target.name
        )
        for source, target in zip(df.schema, target_schema, strict=True)
    ]
    return renamed_df.select(*cast_cols)


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if not isinstance(target_type, TimestampNTZType):
        return value.try_cast(target_type)
    if isinstance(source_type, StringType):
        return parse_date_or_timestamp(value)
    timestamp = (
        from_instant(value)
        if isinstance(source_type, TimestampType)
        else value.try_cast(target_type)
    )
    return floor_time(timestamp, MILLISECOND)
