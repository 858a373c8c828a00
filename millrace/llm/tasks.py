"""Helpers for running NumPy and Arrow code in Spark tasks and materializing intermediate tables."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import millrace
from millrace import filesystem
from millrace.llm.arrays import lengths_to_offsets, find_group_starts
from millrace.session import SKEW_JOIN_SETTINGS, scoped_settings, get_unset_defaults
from millrace.workspace import new_scratch_path

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 * 1024**2
SLICE_BYTES = 2 * 1024**2
_REUSED_BYTES = 30 * 1024**2

# Shuffle files are no longer needed once a step's output has been written.
_WRITE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def configure_python_tasks(spark: SparkSession) -> None:
    """Configure a session for Python tasks, defaulting the Arrow batch limit to ``BATCH_BYTES``.

    With documents, Spark's default of 10,000 rows produces large batches in both the JVM and the
    Python worker.
    """
    defaults = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so it does not have to be installed on them."""
    context = spark.sparkContext
    package = Path(millrace.__file__).parent
    if context in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = filesystem.qualify_path(
        spark, f"{new_scratch_path(spark, package.name)}.zip"
    )
    fs, hadoop_path = filesystem.resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path)
    _shipped_contexts.add(context)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker outlives the task and may sit idle, so release its unused memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    configure_python_tasks(rows.sparkSession)
    return rows.mapInArrow(
        process_partition,
        schema if isinstance(schema, str) else from_arrow_schema(schema),
    )


@cache
def reuse_freed_memory() -> None:
    """Avoid the page faults caused by requesting fresh memory from the OS for each large array.

    After glibc frees a block of a given size, it retains up to twice that much memory for reuse.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def split_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = [
            *find_group_starts(lengths_to_offsets(sizes)[:-1] // max_bytes),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def deduplicate_sorted(batches: Batches, keys: Sequence[str]) -> Batches:
    """Keep the first row of each run of equal ``keys``, which must be non-null integers."""
    last_key = None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy() for key in keys]
        starts = find_group_starts(*columns)
        if [column[0] for column in columns] == last_key:
            starts = starts[1:]
        last_key = [column[-1] for column in columns]
        yield batch if len(starts) == len(batch) else batch.take(starts)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group of equal ``keys`` spans two batches.

    Yield each batch with its group offsets. The keys must be non-null integers.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = find_group_starts(*(batch[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        remainder = batch.slice(starts[-1]) if len(starts) else None
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage, where they survive executor loss, and read them back."""
    return _write(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted when the context exits."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write(rows, path)
    finally:
        fs, hadoop_path = filesystem.resolve(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with scoped_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
