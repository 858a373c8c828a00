"""Per-group operations that stay parallel under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.schemas import ARRIVAL_ORDER

NUM_SALTS = 4096
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the full latest row per key by ``order_by``, plus any named per-key aggregates.

    Implemented as an aggregation, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*order_by, *value_cols)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(
            latest_row, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        .select(
            *(name if name in keys else f"_last.{name}" for name in df.columns),
            *aggregates,
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their row number in ``rank_no``.

    Spark also applies the limit within each task, before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def with_group_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the minimum, maximum or sum of ``value`` over rows with the same ``key``.

    AQE cannot split a skewed join whose other side is an aggregate, so groups are salted with a
    hash of the ``salt_by`` column. Rows with a null key are dropped.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    aggregated_df = (
        salted_df.groupBy(key, "_salt")
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(col(output_col)).over(Window.partitionBy(key)))
    )
    return salted_df.join(aggregated_df, [key, "_salt"]).select(*df.columns, output_col)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a DataFrame of scalar columns if it fits in ``max_bytes``.

    Larger inputs are returned unchanged and use a shuffle join. Estimating the size takes one scan.
    """
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("long")
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in variable_width_cols), fixed_bytes
    )
    total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(df) if total_bytes <= max_bytes else df


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep ``left`` rows whose keys occur in ``right``, broadcasting the keys if small enough."""
    return left.join(
        broadcast_if_small(right.select(*keys).distinct()), list(keys), "left_semi"
    )


def get_column_bounds(df: DataFrame, column: str) -> tuple[Any, Any]:
    """Return the minimum and maximum of ``column``, or ``(None, None)`` if ``df`` is empty."""
    return tuple(df.agg(F.min(column), F.max(column)).first())
