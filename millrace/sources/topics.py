"""Raw message topics, backed by Kafka or Parquet.

Both return the ``schemas.MESSAGE_SCHEMA`` columns plus ``topic``, so every job runs on either.
"""

from __future__ import annotations

import json
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace import filesystem
from millrace.functions.times import at, from_instant
from millrace.operators.groups import broadcast_if_small
from millrace.operators.offsets import get_end_offsets
from millrace.schemas import ARCHIVED_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from millrace.sinks.snapshots import SnapshotTable
from millrace.sources.files import (
    get_max_batch_bytes,
    read_parquet_stream,
    read_parquet_table,
)

BEFORE_FIRST_MESSAGE = datetime.min
# Roughly what one core decodes per minute, so a job checkpoints that often even on a backlog.
MESSAGES_PER_CORE = 2_000_000

# The Kafka connector's sentinel value for the earliest offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class Topic(ABC):
    """A partitioned log of messages.

    A stream's starting offsets apply only to its first run. They are persisted in the directory
    ``offsets_path``, so that a restart resumes where the job stopped.

    A ``bounded`` topic streams a backlog in size-limited micro-batches. These are split by file or
    offset, so they may be out of arrival order unless ``keeps_order`` is set.
    """

    spark: SparkSession
    name: str
    bounded: bool = field(default=True, kw_only=True)
    keeps_order: bool = field(default=False, kw_only=True)

    def in_order(self) -> Topic:
        """Return a copy for order-sensitive jobs, with no batch limit if it could make rows late."""
        return replace(self, bounded=self.bounded and self.keeps_order)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def stream(self, group: str | None = None) -> DataFrame:
        """Stream the topic from its earliest offsets, optionally under a consumer group."""

    @abstractmethod
    def stream_from_tail(self, offsets_path: str) -> DataFrame:
        """Stream only the messages that arrive after the job first starts."""

    def stream_from(self, offsets_df: DataFrame, offsets_path: str) -> DataFrame:
        """Stream each ``partition_no`` from its ``next_offset``, and unlisted partitions in full."""
        offsets_table = SnapshotTable(
            self.spark, offsets_path, "partition_no bigint, next_offset bigint"
        )
        if offsets_table.is_new():
            offsets_table.replace(offsets_df, "start")
        start_offset = col("next_offset")
        return (
            self.stream()
            .join(broadcast_if_small(offsets_table.read()), "partition_no", "left")
            .filter(start_offset.isNull() | (col("msg_offset") >= start_offset))
            .drop("next_offset")
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic read with Spark's Kafka connector. ``options`` are passed to the connector."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_count: int | None = None

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.reader_options("earliest"))
        )

    def stream(self, group: str | None = None) -> DataFrame:
        return self._subscribe(self.reader_options("earliest", group))

    def stream_from_tail(self, offsets_path: str) -> DataFrame:
        """Stream from the latest offsets, which the connector stores in the query checkpoint."""
        return self._subscribe(self.reader_options("latest"))

    def stream_from(self, offsets_df: DataFrame, offsets_path: str) -> DataFrame:
        """Seek to the given offsets if ``partition_count`` is set; otherwise read all and filter."""
        if self.partition_count is None:
            return super().stream_from(offsets_df, offsets_path)
        return self._subscribe(self.reader_options(self.starting_offsets(offsets_df)))

    def starting_offsets(self, offsets_df: DataFrame) -> str:
        """Build the connector's ``startingOffsets`` JSON, which must list every partition."""
        known_offsets = dict(offsets_df.select("partition_no", "next_offset").collect())
        offsets = {
            partition: known_offsets.get(partition, _EARLIEST_OFFSET)
            for partition in range(self.partition_count)
        }
        return json.dumps({self.name: offsets})

    def reader_options(
        self, starting_offsets: str, group: str | None = None
    ) -> dict[str, str]:
        max_offsets = MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **({"kafka.group.id": group} if group else {}),
            **({"maxOffsetsPerTrigger": str(max_offsets)} if self.bounded else {}),
            **self.options,
        }

    def _subscribe(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka(self.spark.readStream.load(format="kafka", **options))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        from_instant("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
    )


@dataclass(frozen=True)
class ParquetTopic(Topic):
    """A topic stored in a Parquet file or directory. New files are read as new messages.

    For historical replays, ``subscribed_at`` makes ``stream_from_tail`` start at the end offsets as
    of that time instead of the current ones, and ``since`` and ``until`` filter messages by arrival
    time. ``options`` are passed to the file source. Set ``keeps_order`` if the files were written
    in arrival order.
    """

    path: str
    subscribed_at: datetime | None = None
    since: datetime | None = None
    until: datetime | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._messages(self._read_files())

    def stream(self, group: str | None = None) -> DataFrame:
        options = dict(self.options)
        if self.bounded and "maxfilespertrigger" not in map(str.lower, options):
            options = {
                "maxBytesPerTrigger": str(get_max_batch_bytes(self.spark)),
                **options,
            }
        return self._messages(self._stream_files(options))

    def stream_from_tail(self, offsets_path: str) -> DataFrame:
        if self.subscribed_at == BEFORE_FIRST_MESSAGE:
            return self.stream()
        skipped_df = _filter_arrived_before(self.read(), self.subscribed_at)
        return self.stream_from(get_end_offsets(skipped_df), offsets_path)

    def _read_files(self) -> DataFrame:
        return read_parquet_table(self.spark, self._checked_path(), MESSAGE_SCHEMA)

    def _stream_files(self, options: Mapping[str, str]) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._checked_path(), MESSAGE_SCHEMA, **options
        )

    def _checked_path(self) -> str:
        parent = posixpath.dirname(self.path.rstrip("/"))
        if filesystem.exists(self.spark, f"{parent}/_spark_metadata"):
            raise ValueError(
                f"{self.path} may hold unfinished files; read the archive {parent}"
            )
        return self.path

    def _messages(self, df: DataFrame) -> DataFrame:
        if self.since:
            df = df.filter(col("arrived_at") >= at(self.since))
        return _filter_arrived_before(df, self.until).withColumn(
            "topic", lit(self.name)
        )


class ArchivedTopic(ParquetTopic):
    """A single topic in the raw archive rooted at ``path``.

    Only files in the archive's commit log are read, so output from failed attempts is ignored.
    """

    def _read_files(self) -> DataFrame:
        return self._own(
            self.spark.read.schema(ARCHIVED_MESSAGE_SCHEMA).parquet(self.path)
        )

    def _stream_files(self, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.schema(ARCHIVED_MESSAGE_SCHEMA).options(
            **options
        )
        return self._own(reader.parquet(self.path))

    def _own(self, archive_df: DataFrame) -> DataFrame:
        return archive_df.filter(col("topic") == self.name).drop("topic", "hour")


def _filter_arrived_before(messages: DataFrame, cutoff: datetime | None) -> DataFrame:
    return messages.filter(col("arrived_at") < at(cutoff)) if cutoff else messages


def read_all(topics: Sequence[Topic]) -> DataFrame:
    """Return the union of several topics as a batch DataFrame."""
    return reduce(DataFrame.unionByName, (topic.read() for topic in topics))


def stream_all(topics: Sequence[Topic]) -> DataFrame:
    """Stream the union of several topics from their earliest offsets."""
    return reduce(DataFrame.unionByName, (topic.stream() for topic in topics))
