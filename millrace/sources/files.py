"""Batch and streaming readers for Parquet files and directories with an explicit schema."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace import filesystem
from millrace.schemas import Schema
from millrace.workspace import new_scratch_path

BATCH_BYTES_SETTING = "spark.millrace.bytesPerBatch"
# Roughly what one core decodes per minute, so a job checkpoints that often even on a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024**2


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A batch always reads at least one file."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def read_parquet_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a single file, or all files under a directory recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory."""
    if filesystem.is_file(spark, path):
        # The file source accepts a single file only as a glob pattern.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{filename}}}")
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def write_sorted_copy(
    spark: SparkSession, path: str, schema: Schema, order_by: Sequence[str]
) -> str:
    """Copy a table into files range-partitioned by ``order_by``, and return their directory.

    The file source reads files by modification time, so these times are set in range order. No
    micro-batch then has a row that sorts before a row of an earlier batch, whatever the size limit.
    """
    output_dir = new_scratch_path(spark, "backlog")
    num_batches = math.ceil(
        filesystem.size_in_bytes(spark, path) / get_max_batch_bytes(spark)
    )
    num_files = max(num_batches, 1) * spark.sparkContext.defaultParallelism
    read_parquet_table(spark, path, schema).repartitionByRange(
        num_files, *order_by
    ).write.parquet(output_dir)
    part_files = filesystem.glob(spark, f"{output_dir}/part-*")
    filesystem.set_increasing_mtimes(spark, sorted(part_files, key=_parse_task_number))
    return output_dir


def _parse_task_number(part_file: str) -> int:
    return int(posixpath.basename(part_file).split("-")[1])
