"""Analyze late data by simulating a per-row watermark over a recorded event stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from millrace.functions.times import MINUTE, SECOND, floor_time, interval
from millrace.operators.behavior import WATERMARK_DELAY, WINDOW_SIZE
from millrace.operators.timeline import Timeline
from millrace.workspace import materialize


def _with_max_event_time(events: DataFrame, size: timedelta) -> DataFrame:
    """Add ``window_end`` and ``latest_ts``, the maximum ``ts`` that arrived strictly earlier.

    The running maximum is computed over distinct arrival times rather than individual events.
    """
    events = events.dropna(subset="ts")
    max_ts_by_arrival = events.groupBy("arrived_at").agg(F.max("ts").alias("newest"))
    timeline = Timeline.by_time([], ["arrived_at"], slice_length=MINUTE)
    running_max = timeline.with_earlier_maximum(
        max_ts_by_arrival, col("newest"), "latest_ts"
    )
    window_end = (floor_time("ts", size) + interval(size)).alias("window_end")
    joined = events.join(
        materialize(running_max.drop("newest"), "progress"), "arrived_at"
    )
    return joined.select(*events.columns, window_end, "latest_ts")


def find_late_events(
    events: DataFrame, size: timedelta = WINDOW_SIZE, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the events that arrived after their window closed, with the watermark at arrival."""
    return (
        _with_max_event_time(events, size)
        .withColumn("watermark_at", col("latest_ts") - interval(delay))
        .filter(col("window_end") <= col("watermark_at"))
        .drop("latest_ts")
    )


def evaluate_watermark_delays(
    events: DataFrame, delays_in_seconds: Sequence[int], size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Count the dropped events and affected windows for each watermark delay in a single query."""
    lateness = col("latest_ts") - col("window_end")
    dropped_cols = {delay: f"dropped_{delay}" for delay in delays_in_seconds}
    dropped_counts = [
        count_if(lateness >= interval(d * SECOND)).alias(name)
        for d, name in dropped_cols.items()
    ]
    grouped = _with_max_event_time(events, size).groupBy("window_end")
    window_totals = grouped.agg(count("*").alias("events"), *dropped_counts)
    delay_metrics = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("events")).alias("total_rows"),
            zeroifnull(F.sum(name)).alias("dropped_rows"),
            count_if(col(name) > 0).alias("affected_windows"),
        )
        for delay, name in dropped_cols.items()
    ]
    drop_rate = coalesce(try_divide("dropped_rows", "total_rows"), lit(0.0))
    return (
        window_totals.agg(array(*delay_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("dropped_share", drop_rate)
    )
