"""Windowed counts that run unchanged on batches and on append-mode streams.

Inputs must have ``event_time`` and ``weight`` columns. Data rows have weight 1. Heartbeats and
filtered-out rows have weight 0, so they advance the watermark without being counted.
A plain ``where`` would not work, because Spark pushes the predicate below the watermark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, session_window, when

from millrace.functions.sketches import estimate_distinct_count, build_distinct_sketch
from millrace.functions.times import format_duration, from_instant, to_instant

EVENT_TIME = "event_time"
WEIGHT = "weight"


def with_event_time(
    rows: DataFrame, time_col: str, condition: Column | None = None
) -> DataFrame:
    """Add ``event_time`` from ``time_col`` and a ``weight``, dropping rows with a null timestamp.

    Rows that fail ``condition`` get weight 0 and nulls in their other columns, so that they form
    a single group per window.
    """
    rows = rows.filter(col(time_col).isNotNull())
    if condition is None:
        return rows.withColumns({EVENT_TIME: to_instant(time_col), WEIGHT: lit(1)})
    masked_cols = {
        name: when(condition, col(name)) for name in rows.columns if name != time_col
    }
    weight = when(condition, 1).otherwise(0)
    return rows.withColumns(
        {**masked_cols, EVENT_TIME: to_instant(time_col), WEIGHT: weight}
    )


def window_bounds() -> list[Column]:
    """Return the inclusive start and exclusive end of the ``window`` column as UTC timestamps."""
    return [
        from_instant(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def window_counts(
    rows: DataFrame, size: timedelta, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute ``record_count`` and any named aggregates per tumbling window and ``keys``."""
    aggregates = {"record_count": F.sum(WEIGHT), **aggregates}
    return (
        rows.groupBy(F.window(EVENT_TIME, format_duration(size)), *keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .filter(col("record_count") > 0)
        .select(*window_bounds(), *keys, *aggregates)
    )


def window_distinct_counts(
    rows: DataFrame,
    size: timedelta,
    distinct_col: str,
    output_col: str,
    *,
    slide: timedelta | None = None,
    keys: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``record_count`` and the exact distinct count of ``distinct_col`` per window.

    The distinct count is named ``output_col``, and each entry in ``counts`` adds a conditional
    row count. Streams do not support ``count_distinct``, so two aggregations are chained. The
    first keeps one state row per window and value, which distributes even a single window across
    the cluster.
    """
    counts = {"record_count": col(WEIGHT) > 0, **(counts or {})}
    window = F.window(EVENT_TIME, format_duration(size), format_duration(slide or size))
    return (
        rows.groupBy(window, *keys, distinct_col)
        .agg(
            *(
                count_if(condition).alias(count_col)
                for count_col, condition in counts.items()
            )
        )
        .groupBy("window", *keys)
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in counts),
            count(distinct_col).alias(output_col),
        )
        .filter(col("record_count") > 0)
        .select(*window_bounds(), *keys, *counts, output_col)
    )


def window_distinct_estimates(
    rows: DataFrame, size: timedelta, distinct_col: str, output_col: str
) -> DataFrame:
    """Approximate ``window_distinct_counts`` using one bounded-size sketch per window."""
    return window_counts(
        rows,
        size,
        **{output_col: estimate_distinct_count(build_distinct_sketch(distinct_col))},
    )


def sessionize(
    rows: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's rows into sessions that close after inactivity longer than ``gap``."""
    return (
        rows.groupBy(session_window(EVENT_TIME, format_duration(gap)), key_col)
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("last_seen_at"),
            F.sum(WEIGHT).alias("record_count"),
        )
        .filter(col("record_count") > 0)
        .drop("session_window")
    )
