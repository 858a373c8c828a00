"""Batch jobs that backfill, compact, repair or purge stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from millrace.functions.times import EPOCH, MINUTE, at, utc_now
from millrace.operators.audits import diff_tables
from millrace.operators.decode import decode_records
from millrace.operators.encode import encode_changes
from millrace.operators.groups import broadcast_if_small
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA, minute_traffic
from millrace.schemas import ACTIVITY_SCHEMA, MESSAGE_SCHEMA
from millrace.session import SKEW_JOIN_SETTINGS, scoped_settings
from millrace.sinks.keyed import KeyedTarget
from millrace.sinks.lake import WindowTable
from millrace.sinks.snapshots import SnapshotTable
from millrace.sources.topics import ParquetTopic
from millrace.streaming.replicas import start_replica
from millrace.streaming.run import Run
from millrace.workspace import materialize


def compute_audited_minute_traffic(messages: DataFrame) -> DataFrame:
    """Compute rows for the minute traffic table from a batch of activity messages."""
    return minute_traffic(decode_records(messages, ACTIVITY_SCHEMA)).withColumn(
        "created_at", utc_now()
    )


def backfill_traffic(
    messages: DataFrame, table: WindowTable, start: datetime, end: datetime
) -> None:
    """Recompute the minutes in ``[start, end)`` and overwrite only their partitions.

    An existing partition is kept if the topic no longer has any records for that minute.
    """
    if start >= end or (start - EPOCH) % MINUTE or (end - EPOCH) % MINUTE:
        raise ValueError("the range must consist of one or more whole minutes")
    table.prepare()
    in_range = (col("arrived_at") >= at(start)) & (col("arrived_at") < at(end))
    table.replace_windows(compute_audited_minute_traffic(messages.filter(in_range)))


def open_daily_traffic_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return a traffic table partitioned by day."""
    return SnapshotTable(
        spark, path, f"window_date date, {AUDITED_TRAFFIC_SCHEMA}", ["window_date"]
    )


def compact_traffic(minute_table: WindowTable, daily_table: SnapshotTable) -> None:
    """Compact the minute partitions into large daily files. Both tables stay readable throughout."""
    minute_table.prepare()
    df = minute_table.read().withColumn("window_date", col("window_start").cast("date"))
    daily_table.replace(df, "compaction", large_files=True)


def repair_replica(
    replica: KeyedTarget, dump: DataFrame, run: Run, source_db: str, source_table: str
) -> ParquetTopic:
    """Sync a replica to a source dump, and return the topic of the change events applied.

    The diff is first written as JSON envelopes and then applied by the regular replica job, so
    other replicas can consume the same events. A failed ``run`` resumes from the events it already
    wrote. Raises ``RuntimeError`` if any difference remains, e.g. because of a concurrent writer.
    """
    events_table = SnapshotTable(run.spark, run.path("events"), MESSAGE_SCHEMA)
    if events_table.is_new():
        message_metadata = {
            "partition_no": spark_partition_id().cast("long"),
            "msg_offset": monotonically_increasing_id(),
            "arrived_at": utc_now(),
        }
        diff = diff_tables(replica.read(), dump, replica.keys).withColumns(
            message_metadata
        )
        events_table.replace(
            encode_changes(diff, replica.keys, source_db, source_table), "repair"
        )
    topic = ParquetTopic(
        run.spark, f"{source_table}-repair", events_table.live_versions()[0].path
    )
    start_replica(topic, [replica], run, "replica-repair").awaitTermination()
    if remaining := diff_tables(replica.read(), dump, replica.keys).count():
        raise RuntimeError(
            f"{remaining} keys still differ from the export after the repair"
        )
    return topic


def erase_rows(table: SnapshotTable, keys: DataFrame) -> list[str]:
    """Atomically delete the rows that match a row of ``keys`` on all of its columns.

    Returns the directories of earlier runs that may still contain deleted rows and must be purged.
    """
    keys_to_delete = broadcast_if_small(materialize(keys, "erasure"))
    with scoped_settings(table.spark, SKEW_JOIN_SETTINGS):
        df = table.read()
        if not df.join(keys_to_delete, keys.columns, "left_semi").isEmpty():
            table.replace(df.join(keys_to_delete, keys.columns, "left_anti"), "erasure")
    return table.expire()
