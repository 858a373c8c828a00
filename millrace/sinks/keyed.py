"""Keyed tables: the interface for all replication targets and its plain Parquet implementation."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from millrace import filesystem
from millrace.functions.columns import null_safe_equal
from millrace.functions.times import MINUTE
from millrace.operators.changelog import REMOVED
from millrace.operators.groups import broadcast_if_small, latest_per_key
from millrace.schemas import PRIMARY_KEY, Schema, require_columns, append_fields
from millrace.sinks.commits import parquet_writer
from millrace.sinks.snapshots import SNAPSHOT, SnapshotTable, SnapshotVersion

DELTA = "delta"
COMBINED = "combined"
VERSION_COLUMN = "_version"

_DELTA_COLUMNS = f"{REMOVED} boolean, {VERSION_COLUMN} bigint"
_BUCKET_COLUMN = "_bucket"


class KeyedTarget(ABC):
    """A table that receives upserts and deletes by key, at least once per ``flush_interval``."""

    schema: StructType
    keys: Sequence[str]
    flush_interval: ClassVar[timedelta] = MINUTE

    @abstractmethod
    def prepare(self) -> None:
        """Create the table if the job is responsible for it, and fail fast if it is incompatible."""

    @abstractmethod
    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply one change per key: a delete if ``removed``, otherwise an upsert. Idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""


@dataclass(frozen=True)
class Upkeep:
    """Thresholds that control compaction of a keyed table.

    Once the table has ``max_deltas`` deltas, they are combined into one, or compacted into a new
    snapshot if they have reached ``fold_share`` of the snapshot size. This keeps full rewrites of
    large tables rare.
    """

    max_deltas: int = 16
    fold_share: float = 0.1


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``columns`` for lookups, with about ``rows`` rows per bucket directory.

    The bucket count grows with the table, so the data scanned per lookup stays roughly constant.
    """

    columns: Sequence[str] = PRIMARY_KEY
    rows: int = 250_000

    def name(self, count: int) -> Column:
        """Return each row's bucket name, given ``count`` buckets."""
        return format_string(
            f"%d-of-{count}", pmod(xxhash64(*self.columns), lit(count))
        )


class KeyedTable(SnapshotTable, KeyedTarget):
    """A merge-on-read table stored as a snapshot plus one delta per merged batch.

    Merge cost depends on the batch size, not the table size. Null is a valid key value. Set
    ``buckets`` on tables that serve lookups in every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = PRIMARY_KEY,
        partition_by: Sequence[str] = (),
        upkeep: Upkeep = Upkeep(),
        buckets: BucketSpec | None = None,
    ) -> None:
        if buckets and partition_by:
            raise ValueError("a table can have partitions or buckets, but not both")
        super().__init__(spark, path, schema, partition_by)
        self.keys = keys
        self.upkeep = upkeep
        self.buckets = buckets
        self._bucket_folders: dict[SnapshotVersion, dict[str, str]] = {}

    @classmethod
    def for_lookups(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = PRIMARY_KEY,
    ) -> KeyedTable:
        """Return a table bucketed by its key columns."""
        return cls(spark, path, schema, keys, buckets=BucketSpec(keys))

    def prepare(self) -> None:
        """Fail if the latest version's columns do not match the declared schema."""
        if self.is_new():
            return
        latest_version = self.versions()[-1]
        subdir_glob = "*/" * (
            len(self.partition_by) + self._is_bucketed(latest_version.kind)
        )
        if files := filesystem.glob(
            self.spark, f"{latest_version.path}/{subdir_glob}part-*"
        ):
            stored_schema = (
                self.spark.read.parquet(files[0]).drop(REMOVED, VERSION_COLUMN).schema
            )
            expected_schema = StructType(
                [f for f in self.schema if f.name not in self.partition_by]
            )
            require_columns(self.path, stored_schema, expected_schema)

    def live_versions(self) -> list[SnapshotVersion]:
        """List the latest snapshot, followed by the deltas that apply to it."""
        live: list[SnapshotVersion] = []
        for version in self.versions():
            if version.kind == SNAPSHOT:
                live.clear()
            elif version.kind == COMBINED:
                del live[1:]
            live.append(version)
        return live

    def read(self) -> DataFrame:
        live = self.live_versions()
        snapshot = self._read([version.path for version in live[:1]], self.schema)
        if len(live) < 2:
            return snapshot
        deltas = self._read_changes([version.path for version in live[1:]])
        unchanged_df = _null_safe_join(snapshot, deltas, self.keys, "left_anti")
        return unchanged_df.unionByName(self._rows_left_by(deltas))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row in ``lookup_df``, which should be cached.

        The join key is the bucket columns, or the table key if the table is not bucketed.
        """
        live = self.live_versions()
        join_keys = self.buckets.columns if self.buckets else self.keys
        if not live:
            return self.read()
        keys_df = broadcast_if_small(lookup_df.select(*join_keys).distinct())
        changes = self._read_changes(self._folders_with(keys_df, live))
        if set(join_keys) <= set(self.keys):
            return self._rows_left_by(
                _null_safe_join(changes, keys_df, join_keys, "left_semi")
            )
        return _null_safe_join(
            self._rows_left_by(changes), keys_df, join_keys, "left_semi"
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        if self.is_new():
            self.replace(changes.filter(~col(REMOVED)), label)
        elif not self.has(label):
            self._add_delta(changes, label)
            if len(self.live_versions()) > self.upkeep.max_deltas:
                self._tidy_up()

    def compact(self) -> None:
        """Compact all deltas, including their deletes, into a new snapshot of large files."""
        live = self.live_versions()
        if len(live) > 1:
            self.replace(self.read(), live[-1].label, large_files=True)

    def add_columns(self, columns: Schema) -> None:
        """Add columns without rewriting the table. Existing rows have null in the new columns."""
        self.schema = append_fields(self.schema, columns)
        if versions := self.versions():
            # Write an empty delta to persist the new schema.
            self._add_delta(self._read_changes([]), versions[-1].label)

    def _tidy_up(self) -> None:
        # Expire first, so the versions superseded below stay readable until the next compaction.
        self.expire()
        snapshot, *deltas = self.live_versions()
        delta_bytes = sum(
            filesystem.size_in_bytes(self.spark, delta.path) for delta in deltas
        )
        if delta_bytes >= self.upkeep.fold_share * filesystem.size_in_bytes(
            self.spark, snapshot.path
        ):
            self.compact()
        else:
            changes = self._read_changes([delta.path for delta in deltas])
            combined_df = latest_per_key(changes, self.keys, [VERSION_COLUMN])
            self._add_version(COMBINED, combined_df, deltas[-1].label, large_files=True)

    def _add_delta(self, changes: DataFrame, label: str) -> None:
        """Write ``changes`` as a delta. Tombstones keep only their key and partition values."""
        id_columns = (*self.keys, *self.partition_by)
        columns = [
            (
                col(name)
                if name in id_columns
                else when(~col(REMOVED), col(name)).alias(name)
            )
            for name in self.schema.names
        ]
        version_number = lit(self._next_number()).cast("long").alias(VERSION_COLUMN)
        delta = changes.select(*columns, REMOVED, version_number)
        self._add_version(DELTA, delta, label, large_files=False)

    def _is_bucketed(self, kind: str) -> bool:
        """Return whether versions of this kind are bucketed.

        Deltas are small, so they are left unbucketed and scanned in full. Combined deltas are
        also left unbucketed if an update can move a row to another bucket.
        """
        if not self.buckets or kind == DELTA:
            return False
        return kind == SNAPSHOT or set(self.buckets.columns) <= set(self.keys)

    def _writer(self, kind: str, rows: DataFrame, large_files: bool) -> DataFrameWriter:
        if not self._is_bucketed(kind):
            return super()._writer(kind, rows, large_files)
        bucket = self.buckets.name(max(1, math.ceil(rows.count() / self.buckets.rows)))
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, bucket).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return parquet_writer(bucketed_df, [_BUCKET_COLUMN])

    def _folders_with(
        self, keys_df: DataFrame, versions: Sequence[SnapshotVersion]
    ) -> list[str]:
        """Return the directories that may match ``keys_df``. Listings are cached per version."""
        self._bucket_folders = {
            version: self._bucket_folders.get(version) or self._list_buckets(version)
            for version in versions
            if self._is_bucketed(version.kind)
        }
        paths = [
            version.path for version in versions if not self._is_bucketed(version.kind)
        ]
        for bucket_paths in filter(None, self._bucket_folders.values()):
            num_buckets = int(next(iter(bucket_paths)).rpartition("-")[2])
            bucket_names = (
                keys_df.select(self.buckets.name(num_buckets)).distinct().collect()
            )
            paths += [
                bucket_paths[name] for (name,) in bucket_names if name in bucket_paths
            ]
        return paths

    def _list_buckets(self, version: SnapshotVersion) -> dict[str, str]:
        bucket_dirs = filesystem.glob(self.spark, f"{version.path}/{_BUCKET_COLUMN}=*")
        return {bucket_dir.rpartition("=")[2]: bucket_dir for bucket_dir in bucket_dirs}

    def _read_changes(self, paths: Sequence[str]) -> DataFrame:
        """Read versions in one scan, treating snapshot rows as upserts older than any delta."""
        df = self._read(paths, append_fields(self.schema, _DELTA_COLUMNS))
        return df.fillna({REMOVED: False, VERSION_COLUMN: 0})

    def _rows_left_by(self, changes: DataFrame) -> DataFrame:
        latest_df = latest_per_key(changes, self.keys, [VERSION_COLUMN])
        return latest_df.filter(~col(REMOVED)).select(*self.schema.names)


def _null_safe_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    return left.alias("own").join(
        right.alias("other"), null_safe_equal("own", "other", columns), how
    )
