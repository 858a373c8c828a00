"""Helpers for creating a Spark session and temporarily overriding its settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split join partitions skewed by a hot key, even if that requires an extra shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# For joins where every table grows with the input. Spark estimates size from compressed files,
# even if the rows are later exploded, so a table that looks small can be too large to broadcast.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with the web UI disabled. ``spark-submit`` usually sets other config."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Use a single class loader so that all queries share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_defaults(spark, single_machine_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Tell whether all executors share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return parallelism settings for a single machine, or an empty dict on a cluster."""
    if not is_single_machine(spark):
        return {}
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    # Restore only changed values, so contexts that overlap across threads do not leak settings.
    previous = {key: value for key, value in current.items() if value != settings[key]}
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
