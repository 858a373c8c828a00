"""Exactly-once sinks that write append-mode streams to Parquet or JSON Lines files."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import filesystem
from millrace.operators.encode import JSON_WRITE_OPTIONS
from millrace.operators.groups import get_column_bounds
from millrace.schemas import Schema, to_struct_type
from millrace.sinks.commits import COMPRESSION, CommitFolder
from millrace.streaming.run import CHECKPOINT_INTERVAL, Run

_FORMAT_OPTIONS = {"parquet": {"compression": COMPRESSION}, "json": JSON_WRITE_OPTIONS}


class AppendSink(Protocol):
    """A sink that writes each row of an append-mode stream exactly once."""

    def start(
        self, df: DataFrame, run: Run, interval: timedelta = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start writing ``df``, triggering one micro-batch per ``interval``."""

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""


@dataclass(frozen=True)
class FileSink:
    """Spark's file sink. Its commit log ties the directory to the checkpoint that first wrote it."""

    spark: SparkSession
    path: str
    schema: Schema
    format: Literal["parquet", "json"] = "parquet"
    partition_by: Sequence[str] = ()

    def start(
        self, df: DataFrame, run: Run, interval: timedelta = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        if run.is_first() and filesystem.glob(
            self.spark, f"{self.path}/_spark_metadata/*"
        ):
            # Spark would treat the new batch IDs as already committed and silently skip them.
            raise ValueError(
                f"{self.path} was written under another checkpoint; use a new folder"
            )
        writer = (
            df.select(*to_struct_type(self.schema).names)
            .writeStream.format(self.format)
            .options(path=self.path, **_FORMAT_OPTIONS[self.format])
            .partitionBy(*self.partition_by)
        )
        return run.start(writer, interval)

    def read(self) -> DataFrame:
        schema = to_struct_type(self.schema)
        options = _FORMAT_OPTIONS[self.format]
        return self.spark.read.load(self.path, self.format, schema, **options).select(
            *schema.names
        )


@dataclass(frozen=True)
class RollingJsonFolder:
    """A flat directory of completed JSON Lines files, with one line per ``window``.

    Only a batch that closes a window creates a file, so minute windows roll once a minute and an
    idle job writes nothing. Files are staged in a hidden subdirectory and moved here when complete.
    Readers need no commit log, and a job that has lost its checkpoint can reuse the directory.
    """

    spark: SparkSession
    path: str
    schema: Schema
    window: str = "window_start"

    def start(
        self, df: DataFrame, run: Run, interval: timedelta = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        if filesystem.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} has a commit log, which would hide the new files"
            )
        filesystem.make_directory(self.spark, self.path)
        staging = CommitFolder(self.spark, f"{self.path}/_drafts")
        published_labels = []
        _, max_written_window = (
            get_column_bounds(self.read(), self.window)
            if self.files()
            else (None, None)
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            # Keep a staged batch's _SUCCESS marker until a later batch confirms it was checkpointed.
            while published_labels:
                staging.discard(published_labels.pop())
            if not staging.committed(label):
                if (
                    max_written_window
                    and get_column_bounds(batch_df, self.window)[0]
                    <= max_written_window
                ):
                    batch_df = batch_df.join(
                        self.read(), self.window, "left_anti"
                    ).select(batch_df.columns)
                writer = (
                    batch_df.hint("rebalance")
                    .write.format("json")
                    .options(**JSON_WRITE_OPTIONS)
                )
                staging.commit(label, writer)
            self._publish(staging.committed(label)[label])
            published_labels.append(label)

        return run.each_batch(
            df.select(*to_struct_type(self.schema).names), write_batch, interval
        )

    def files(self) -> list[str]:
        """Return the names of the published files."""
        return list(
            map(posixpath.basename, filesystem.glob(self.spark, f"{self.path}/part-*"))
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, "json", to_struct_type(self.schema), **JSON_WRITE_OPTIONS
        )

    def _publish(self, staging_dir: str) -> None:
        for file in filesystem.glob(self.spark, f"{staging_dir}/part-*"):
            if filesystem.size_in_bytes(self.spark, file):
                filesystem.move(
                    self.spark, file, f"{self.path}/{posixpath.basename(file)}"
                )
