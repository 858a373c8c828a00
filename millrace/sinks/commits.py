"""Atomic commits for Spark output directories."""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from millrace import filesystem
from millrace.schemas import empty_frame

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
TARGET_FILE_BYTES = 512 * 1024 * 1024

# Make rebalanced writes produce files close to the target size.
LARGE_FILE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_FILE_BYTES),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


class CommitFolder:
    """Named writes, each stored in ``<path>/<name>/<attempt>`` and committed by ``_SUCCESS``.

    Nothing is overwritten and the marker is a single file, so commits are also atomic on object
    stores. Failed attempts are left in place but ignored. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._made_here: dict[str, str] = {}
        self._reported: set[str] = set()

    def committed(self, pattern: str = "*") -> dict[str, str]:
        """Map the name of each committed write to its directory, sorted by name."""
        markers = filesystem.glob(self._spark, f"{self._path}/{pattern}/*/_SUCCESS")
        return {marker.split("/")[-3]: posixpath.dirname(marker) for marker in markers}

    def commit(self, name: str, writer: DataFrameWriter) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII):
            raise ValueError(f"{name!r} must consist of letters, digits, '_' and '-'")
        commit_dir = f"{self._path}/{name}"
        attempt_dir = f"{commit_dir}/{uuid.uuid4().hex[:12]}"
        created_dir = (
            attempt_dir if filesystem.exists(self._spark, commit_dir) else commit_dir
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            attempt_dir
        )
        self._made_here[name] = created_dir

    def discard(self, name: str) -> bool:
        """Delete a write created by this instance and return whether it was deleted.

        Any other write is left in place, with a warning logged once per name.
        """
        if name not in self._made_here:
            if name not in self._reported:
                log.warning(
                    "%s/%s is from an earlier run and no longer needed",
                    self._path,
                    name,
                )
                self._reported.add(name)
            return False
        fs, hadoop_path = filesystem.resolve(self._spark, self._made_here.pop(name))
        return fs.delete(hadoop_path, True)


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    writer = df.write.format("parquet").option("compression", COMPRESSION)
    return writer.partitionBy(*partition_by)


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    partitioned: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` from ``paths``, returning no rows if there are no paths.

    If ``partitioned`` is true, partition column values are read from the subdirectory names.
    """
    if not paths:
        return empty_frame(spark, schema)
    # Without ignoreInvalidPartitionPaths, Spark rejects partition directories under multiple roots.
    option = "ignoreInvalidPartitionPaths" if partitioned else "recursiveFileLookup"
    return (
        spark.read.schema(schema)
        .option(option, "true")
        .parquet(*paths)
        .select(*schema.names)
    )
