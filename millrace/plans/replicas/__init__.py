"""Plans that replicate the CDC topic into tables and return the resulting table contents."""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions.columns import flatten
from millrace.functions.times import at
from millrace.maintenance import erase_rows, repair_replica
from millrace.operators.changelog import (
    is_committed_by,
    compute_final_state,
    extract_keyed_effects,
)
from millrace.operators.decode import decode_changes
from millrace.operators.groups import get_column_bounds
from millrace.operators.history import find_deleted_keys
from millrace.plans.scratch import (
    scratch_database_table,
    scratch_table_name,
    scratch_warehouse_table,
)
from millrace.schemas import MEMBER_SCHEMA, MEMBERS_TABLE
from millrace.sinks.journal import JournaledTable
from millrace.sinks.keyed import KeyedTable, KeyedTarget, Upkeep
from millrace.sinks.routed import RoutedReplicas
from millrace.sinks.snapshots import SnapshotTable
from millrace.sources.dataset import Dataset
from millrace.sources.topics import ParquetTopic, Topic
from millrace.streaming import replicas as jobs
from millrace.streaming.deliveries import BatchFeeder
from millrace.streaming.run import Pace, Run
from millrace.workspace import new_scratch_path

UPGRADED_AT = datetime(2024, 3, 1, 1)
ADDED_COLUMNS = "phone string, logins bigint"
CATCH_UP_BATCHES = 6


def _cdc_topic(spark: SparkSession, data_dir: str) -> Topic:
    return Dataset(spark, data_dir).topic("cdc_topic")


def _replicate(dataset: Dataset, group: str, *targets: KeyedTarget) -> None:
    topic = dataset.topic("cdc_topic")
    run = Run.scratch(dataset.spark, group)
    jobs.start_replica(topic, targets, run, group).awaitTermination()


def cdc_replica_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the CDC topic into a relational table."""
    table = scratch_database_table(spark, "members", MEMBER_SCHEMA)
    _replicate(Dataset(spark, data_dir), "replica-db", table)
    return table.read()


def cdc_replica_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the CDC topic into a unique-key warehouse table using labelled batch loads."""
    table = scratch_warehouse_table(spark, MEMBER_SCHEMA)
    _replicate(Dataset(spark, data_dir), "replica-warehouse", table)
    return table.read()


def cdc_bootstrap_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the members replica from a table dump, then catch up from the CDC topic."""
    dataset = Dataset(spark, data_dir)
    run = Run.scratch(spark, "replica")
    table = KeyedTable(spark, run.path("out"), MEMBER_SCHEMA)
    topic = dataset.topic("cdc_topic")
    dump_df = dataset.table("member_dump")
    jobs.start_replica_from_dump(
        topic, table, run, dump_df, MEMBERS_TABLE
    ).awaitTermination()
    return table.read()


def cdc_route_by_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a separate replica for each source table in the CDC topic."""
    run = Run.scratch(spark, "replica")
    replicas = RoutedReplicas(spark, run.path("out"), MEMBER_SCHEMA)
    jobs.start_routed_replicas(
        _cdc_topic(spark, data_dir), replicas, run
    ).awaitTermination()
    return replicas.read()


def cdc_soft_delete_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a soft-delete replica, where deleted rows are flagged and keep their last values."""
    run = Run.scratch(spark, "replica")
    table = KeyedTable(
        spark, run.path("out"), f"{MEMBER_SCHEMA}, {jobs.SOFT_DELETE_COLUMNS}"
    )
    jobs.start_soft_delete_replica(
        _cdc_topic(spark, data_dir), table, run
    ).awaitTermination()
    return table.read()


def cdc_replica_by_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate changes in commit-time order, so stale retries cannot overwrite newer rows."""
    run = Run.scratch(spark, "replica")
    table = KeyedTable(
        spark, run.path("out"), f"{MEMBER_SCHEMA}, {jobs.COMMIT_ORDER_COLUMNS}"
    )
    jobs.start_commit_ordered_replica(
        _cdc_topic(spark, data_dir), table, run
    ).awaitTermination()
    return jobs.read_live_rows(table)


def cdc_filtered_replica(
    spark: SparkSession, data_dir: str, email_suffix: str = ".example"
) -> DataFrame:
    """Replicate only the id and email of rows whose email ends with ``email_suffix``."""
    run = Run.scratch(spark, "replica")
    table = KeyedTable(spark, run.path("out"), "id bigint, email string")
    predicate = col("email").endswith(email_suffix)
    jobs.start_filtered_replica(
        _cdc_topic(spark, data_dir), table, run, predicate
    ).awaitTermination()
    return table.read()


def cdc_replica_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    upgraded_at: datetime = UPGRADED_AT,
    added_columns: str = ADDED_COLUMNS,
) -> DataFrame:
    """Stop replication at ``upgraded_at``, add table columns, and resume from the checkpoint."""
    run = Run.scratch(spark, "replica", Pace.CATCH_UP)
    is_after_upgrade = col("arrived_at") >= at(upgraded_at)
    feeder = BatchFeeder(
        _cdc_topic(spark, data_dir).read(), is_after_upgrade.cast("int")
    )
    topic = ParquetTopic(spark, "cdc_topic", feeder.inbox)
    table = KeyedTable(spark, run.path("out"), MEMBER_SCHEMA)

    feeder.release(0)
    jobs.start_replica(topic, [table], run, "replica-lake").awaitTermination()
    table.add_columns(added_columns)
    feeder.release(1)
    jobs.start_replica(topic, [table], run, "replica-lake").awaitTermination()
    return table.read()


def replica_lake_maintenance(
    spark: SparkSession, data_dir: str, upkeep: Upkeep = Upkeep(max_deltas=4)
) -> DataFrame:
    """Merge the topic in hourly batches into a replica with automatic compaction and expiration."""
    run = Run.scratch(spark, "replica")
    feeder = BatchFeeder.hourly(_cdc_topic(spark, data_dir).read())
    topic = ParquetTopic(spark, "cdc_topic", feeder.inbox)
    table = KeyedTable(spark, run.path("out"), MEMBER_SCHEMA, upkeep=upkeep)
    feeder.replay(
        partial(jobs.start_replica, topic, [table], group="replica-lake"), run
    )
    table.compact()
    table.expire()
    return table.read()


def cdc_backlog_catch_up(
    spark: SparkSession, data_dir: str, messages_per_partition: int | None = None
) -> DataFrame:
    """Process the CDC backlog in rate-limited batches and return each batch's replica changes.

    Each batch reads the next ``messages_per_partition`` messages from every partition (by default
    a sixth of the largest partition), so messages are processed out of order across partitions.
    The job is stopped and resumed once.
    """
    messages_df = _cdc_topic(spark, data_dir).read()
    run = Run.scratch(spark, "replica")
    if messages_per_partition is None:
        _, max_count = get_column_bounds(
            messages_df.groupBy("partition_no").count(), "count"
        )
        messages_per_partition = math.ceil((max_count or 1) / CATCH_UP_BATCHES)
    feeder = BatchFeeder.by_offset(messages_df, messages_per_partition)
    topic = ParquetTopic(spark, "cdc_topic", feeder.inbox, bounded=False)
    replica = KeyedTable.for_lookups(spark, run.path("out"), MEMBER_SCHEMA)
    table = JournaledTable(replica, run.path("journal"))
    start_job = partial(jobs.start_replica, topic, [table], group="replica-lake")
    feeder.replay(start_job, run, stop_after=CATCH_UP_BATCHES // 2)
    feeder.replay(start_job, run)
    return table.journal.read()


def cdc_replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the members replica from a dump; return each member's repair event and final row."""
    dump_df = Dataset(spark, data_dir).table("member_dump")
    run = Run.scratch(spark, "repair")
    changes_df = decode_changes(
        _cdc_topic(spark, data_dir).read(), MEMBER_SCHEMA
    ).filter(
        (col("source_table") == MEMBERS_TABLE)
        & is_committed_by(get_column_bounds(dump_df, "dumped_at")[1])
    )
    table = KeyedTable(spark, run.path("out"), MEMBER_SCHEMA)
    table.replace(compute_final_state(extract_keyed_effects(changes_df)), "replica")

    value_columns = table.schema.names[1:]
    repair_log = repair_replica(table, dump_df, run, "export", MEMBERS_TABLE)
    events_df = decode_changes(repair_log.read(), MEMBER_SCHEMA)
    key = coalesce("after.id", "before.id").alias("id")
    replica_df = table.read().select("id", lit(True).alias("is_live"), *value_columns)
    repairs_df = events_df.select(key, "op", *flatten("before", value_columns))
    return repairs_df.join(replica_df, "id", "full").fillna({"is_live": False})


def cdc_delete_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the events of deleted members from a stored copy of the behavior log."""
    dataset = Dataset(spark, data_dir)
    events_df = dataset.table("behavior_log")
    table = SnapshotTable(spark, new_scratch_path(spark, "events"), events_df.schema)
    table.replace(events_df, "copy")

    changes_df = decode_changes(dataset.topic("cdc_topic").read(), "id bigint")
    deleted_keys_df = find_deleted_keys(
        extract_keyed_effects(changes_df.filter(col("source_table") == MEMBERS_TABLE))
    )
    erase_rows(table, deleted_keys_df.toDF("user_id"))
    return table.read()
