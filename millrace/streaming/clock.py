"""Watermarks that keep advancing while a stream is idle.

Spark only advances a watermark when rows arrive, so an idle stream would never emit its last
window. These functions add zero-weight heartbeat rows to a stream; see ``operators.windows``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import EPOCH, at, format_duration, to_instant
from millrace.operators.windows import EVENT_TIME, WEIGHT, with_event_time
from millrace.streaming.run import Run, running

_POLL_SECONDS = 0.5


def with_heartbeats(df: DataFrame, time_col: str, run: Run) -> DataFrame:
    """Union the heartbeats of ``run`` into a stream whose event time is in ``time_col``."""
    heartbeats = run.ticks().select(
        col("tick").alias(time_col),
        to_instant("tick").alias(EVENT_TIME),
        lit(0).alias(WEIGHT),
    )
    return df.unionByName(heartbeats, allowMissingColumns=True)


def with_event_time_watermark(
    df: DataFrame, time_col: str, delay: timedelta, run: Run, keep: Column | None = None
) -> DataFrame:
    """Use ``time_col`` as event time, with a watermark ``delay`` behind the latest value.

    Spark's watermark starts at the Unix epoch, so earlier timestamps are clamped to the epoch
    rather than treated as late.
    """
    return (
        with_heartbeats(with_event_time(df, time_col, keep), time_col, run)
        .withColumn(EVENT_TIME, greatest(EVENT_TIME, to_instant(at(EPOCH))))
        .withWatermark(EVENT_TIME, format_duration(delay))
    )


def by_arrival(df: DataFrame, run: Run, keep: Column | None = None) -> DataFrame:
    """Use the broker's arrival time as event time, so a replay produces the same windows."""
    return with_event_time_watermark(df, "arrived_at", run.disorder, run, keep)


def with_processing_time(df: DataFrame) -> DataFrame:
    """Timestamp and watermark a stream by processing time. No row is ever late."""
    heartbeats = df.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    return (
        df.withColumn(WEIGHT, lit(1))
        .unionByName(heartbeats.select(lit(0).alias(WEIGHT)), allowMissingColumns=True)
        .withColumn(EVENT_TIME, current_timestamp())
        .withWatermark(EVENT_TIME, "0 seconds")
    )


def stop_when_idle(query: StreamingQuery, size: timedelta) -> None:
    """Stop a processing-time query once it has written the last window with rows from its topic."""

    def get_window_index(timestamp: str) -> int:
        return (datetime.fromisoformat(timestamp).replace(tzinfo=None) - EPOCH) // size

    last_active_at = None
    with running(query):
        while not query.awaitTermination(_POLL_SECONDS):
            recent_progress = query.recentProgress
            for progress in recent_progress:
                if last_active_at is None or progress.sources[0].numInputRows:
                    last_active_at = progress.eventTime.get("max", progress.timestamp)
            watermark = recent_progress and recent_progress[-1].eventTime.get(
                "watermark"
            )
            if watermark and get_window_index(watermark) > get_window_index(
                last_active_at
            ):
                return
