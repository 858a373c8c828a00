"""Append-only Parquet tables that ``foreachBatch`` jobs write once per batch label."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import MICROSECOND, at, interval
from millrace.schemas import Schema, to_struct_type
from millrace.sinks.commits import CommitFolder, parquet_writer, read_parquet


class BatchLog:
    """A results table with idempotent appends: a batch replayed after a restart is skipped."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.schema = to_struct_type(schema)
        self._folder = CommitFolder(spark, path)

    def append(self, df: DataFrame, label: str) -> None:
        if not self._folder.committed(label):
            self._folder.commit(label, parquet_writer(df.select(*self.schema.names)))

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark, list(self._folder.committed().values()), self.schema
        )


class RecentRowStore:
    """Job state holding rows whose ``time_column`` is at most ``retention`` behind the watermark.

    Each batch writes only its own rows, and its files are deleted once they fall outside the
    retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_column: str,
        retention: timedelta,
    ) -> None:
        self.spark = spark
        self.schema = to_struct_type(schema)
        self._time = time_column
        self._span = retention
        self._folder = CommitFolder(spark, path)

    def has(self, label: str) -> bool:
        return bool(self._folder.committed(f"*-{label}"))

    def frontier(self) -> datetime | None:
        """Return the store's watermark: the latest time reported by any batch."""
        return max(map(_parse_frontier, self._folder.committed()), default=None)

    def read(self) -> DataFrame:
        batches = self._folder.committed()
        watermark = max(map(_parse_frontier, batches), default=datetime.max)
        paths = [
            path
            for name, path in batches.items()
            if not self._is_stale(name, watermark)
        ]
        return self._within_span(
            read_parquet(self.spark, paths, self.schema), watermark
        )

    def add(self, df: DataFrame, watermark: datetime, label: str) -> None:
        """Store ``df``, advance the watermark, and evict batches past the retention period."""
        batch_names = list(self._folder.committed())
        watermark = max([watermark, *map(_parse_frontier, batch_names)])
        recent_df = self._within_span(df, watermark).select(*self.schema.names)
        name = f"{(watermark - datetime.min) // MICROSECOND}-{label}"
        self._folder.commit(name, parquet_writer(recent_df))
        for name in batch_names:
            if self._is_stale(name, watermark):
                self._folder.discard(name)

    def _within_span(self, df: DataFrame, watermark: datetime) -> DataFrame:
        return df.filter(col(self._time) >= at(watermark) - interval(self._span))

    def _is_stale(self, name: str, watermark: datetime) -> bool:
        return watermark - _parse_frontier(name) > self._span


def _parse_frontier(name: str) -> datetime:
    return datetime.min + int(name.partition("-")[0]) * MICROSECOND
