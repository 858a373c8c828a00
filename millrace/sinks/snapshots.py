"""A versioned Parquet table that is overwritten in full without affecting concurrent readers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from millrace.schemas import Schema, to_struct_type
from millrace.session import scoped_settings
from millrace.sinks.commits import (
    LARGE_FILE_SETTINGS,
    CommitFolder,
    parquet_writer,
    read_parquet,
)

SNAPSHOT = "snapshot"


class SnapshotVersion(NamedTuple):
    number: int
    kind: str
    label: str
    name: str
    path: str


class SnapshotTable:
    """A table where each write creates a numbered version and readers see the latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self._folder = CommitFolder(spark, path)

    def versions(self) -> list[SnapshotVersion]:
        """List the committed versions, oldest first."""
        versions = []
        for name, path in self._folder.committed().items():
            number, kind, label = name.split("-", 2)
            versions.append(SnapshotVersion(int(number), kind, label, name, path))
        return versions

    def live_versions(self) -> list[SnapshotVersion]:
        """List the versions needed to read the current table state."""
        return self.versions()[-1:]

    def is_new(self) -> bool:
        """Return whether the table has never been written, as opposed to just being empty."""
        return not self.versions()

    def has(self, label: str) -> bool:
        return any(version.label == label for version in self.versions())

    def read(self) -> DataFrame:
        return self._read(
            [version.path for version in self.live_versions()], self.schema
        )

    def replace(
        self, rows: DataFrame, label: str, *, large_files: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. ``large_files`` adds a shuffle to write fewer files."""
        self._add_version(SNAPSHOT, rows.select(*self.schema.names), label, large_files)

    def expire(self) -> list[str]:
        """Delete the superseded versions written by this instance.

        Superseded versions from earlier runs are kept and logged, and their paths are returned.
        """
        live = self.live_versions()
        superseded = [version for version in self.versions() if version not in live]
        return [
            version.path
            for version in superseded
            if not self._folder.discard(version.name)
        ]

    def _next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, paths, schema, partitioned=bool(self.partition_by)
        )

    def _add_version(
        self, kind: str, rows: DataFrame, label: str, large_files: bool
    ) -> None:
        writer = self._writer(kind, rows, large_files)
        with scoped_settings(
            rows.sparkSession, LARGE_FILE_SETTINGS if large_files else {}
        ):
            self._folder.commit(f"{self._next_number():010d}-{kind}-{label}", writer)

    def _writer(self, kind: str, rows: DataFrame, large_files: bool) -> DataFrameWriter:
        rows = rows.hint("rebalance", *self.partition_by) if large_files else rows
        return parquet_writer(rows, self.partition_by)
