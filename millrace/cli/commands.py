"""CLI subcommands, one per job. Each function's docstring is used as its help text."""

from __future__ import annotations

import pkgutil
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli import settings
from millrace.maintenance import (
    backfill_traffic,
    compact_traffic,
    open_daily_traffic_table,
    repair_replica,
)
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA
from millrace.schemas import USER_SCHEMA
from millrace.sinks.console import ConsoleSink, print_rows
from millrace.sinks.database import DatabaseTable
from millrace.sinks.files import AppendSink, RollingJsonFolder
from millrace.sinks.keyed import KeyedTable, KeyedTarget
from millrace.sinks.lake import IcebergKeyedTable, WindowTable, keyed_lake_table
from millrace.sinks.warehouse import LoadFolder
from millrace.streaming import topics
from millrace.streaming.behavior import start_event_counts
from millrace.streaming.replicas import start_replica
from millrace.streaming.traffic import start_minute_traffic
from millrace.streaming.transactions import (
    TransactionalReplica,
    start_transactional_replica,
)
from millrace.streaming.users import AUDIT_COLUMN, start_upserts
from millrace.streaming.wide_table import WIDE_KEY, WIDE_LINES_SCHEMA, start_wide_lines


def behavior_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count generated shop events in 10-second windows and print them."""
    events_df = settings.build_generator(args).live(spark)
    return start_event_counts(events_df, ConsoleSink(), settings.build_run(spark, args))


def traffic_to_lake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append records and distinct users per minute to a partitioned lake table."""
    return _start_traffic_stream(spark, args, _build_traffic_table(spark, args))


def traffic_to_json(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write records and distinct users per minute to rolling JSON-lines files."""
    return _start_traffic_stream(
        spark, args, RollingJsonFolder(spark, args.output, AUDITED_TRAFFIC_SCHEMA)
    )


def traffic_backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of minutes in the lake table from the topic."""
    messages_df = settings.build_topic(spark, args).read()
    backfill_traffic(
        messages_df, _build_traffic_table(spark, args), args.start, args.end
    )


def traffic_compaction(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the lake table's minute partitions as large daily files."""
    compact_traffic(
        _build_traffic_table(spark, args), open_daily_traffic_table(spark, args.output)
    )


def users_to_database(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert JSON records into an existing relational table, with an audit time."""
    table = _build_database_table(spark, args, f"{args.columns}, {AUDIT_COLUMN}")
    return start_upserts(
        settings.build_topic(spark, args), table, settings.build_run(spark, args)
    )


def replica_to_database(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Apply a change topic to an existing relational table."""
    return _start_replication_stream(
        spark, args, _build_database_table(spark, args, args.columns)
    )


def replica_to_lake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Apply a change topic to a keyed lake table, which is created if it is absent."""
    return _start_replication_stream(spark, args, _build_lake_table(spark, args))


def replica_to_warehouse(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Apply a change topic to an existing unique-key warehouse table."""
    return _start_replication_stream(spark, args, settings.build_warehouse(spark, args))


def replica_fanout(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Apply one read of a change topic to a relational, a lake and a warehouse table."""
    db_table = _build_database_table(spark, args, args.columns)
    lake_table = _build_lake_table(spark, args)
    return _start_replication_stream(
        spark, args, db_table, lake_table, settings.build_warehouse(spark, args)
    )


def replica_compaction(spark: SparkSession, args: Namespace) -> None:
    """Compact a lake replica between runs, and print the folders that it no longer needs."""
    table = _build_lake_table(spark, args)
    table.prepare()
    table.compact()
    if isinstance(table, KeyedTable):
        print(*table.expire(), sep="\n")


def replica_repair(spark: SparkSession, args: Namespace) -> None:
    """Make a lake replica equal to an export, and print the folder of the events that did it."""
    table = _build_lake_table(spark, args)
    run = settings.build_run(spark, args)
    table.prepare()
    export_df = spark.read.parquet(args.export)
    source = (args.lake_database, args.lake_table)
    print(repair_replica(table, export_df, run, *source).path)


def transactional_replica(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Replicate several tables of a change topic, each source transaction whole or not at all."""
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    replica = TransactionalReplica(spark, args.output, dict(args.table), args.key)
    return start_transactional_replica(topic, replica, run)


def wide_lines_to_lake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep order lines joined with their order and member in a keyed lake table."""
    sales_topic = settings.build_topic(spark, args)
    members_topic = settings.build_members_topic(spark, args)
    wide_table = keyed_lake_table(
        settings.build_lake_table_name(spark, args), WIDE_LINES_SCHEMA, WIDE_KEY
    )
    return start_wide_lines(
        sales_topic, members_topic, wide_table, settings.build_run(spark, args)
    )


def archive_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Copy a topic, byte for byte, into folders by topic and hour."""
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    return topics.start_archiving([topic], topics.archive_at(spark, args.output), run)


def quarantine_records(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the messages of a topic that are no JSON records, each with a reason."""
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    return topics.start_record_quarantine(
        [topic], topics.quarantine_at(spark, args.output), run
    )


def quarantine_changes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the messages of a change topic that a replica cannot apply, each with a reason."""
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    quarantine = topics.quarantine_at(spark, args.output)
    return topics.start_change_quarantine(
        topic, quarantine, run, args.columns, args.key
    )


def create_load_folder(spark: SparkSession, args: Namespace) -> None:
    """Define a warehouse table that is kept as a folder of loads."""
    LoadFolder(spark, args.output, args.columns, args.key).create()


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made plans on a folder of stored tables."""
    result_df = pkgutil.resolve_name(f"millrace.plans.{args.plan}")(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    elif args.preview:
        result_df.show(args.preview, truncate=False)
    else:
        print_rows(result_df)


def _build_traffic_table(spark: SparkSession, args: Namespace) -> WindowTable:
    return WindowTable(
        settings.build_lake_table_name(spark, args), AUDITED_TRAFFIC_SCHEMA
    )


def _build_database_table(
    spark: SparkSession, args: Namespace, columns: str
) -> DatabaseTable:
    return DatabaseTable(
        settings.build_database(spark, args), args.jdbc_table, columns, args.key
    )


def _build_lake_table(
    spark: SparkSession, args: Namespace
) -> IcebergKeyedTable | KeyedTable:
    return keyed_lake_table(
        settings.build_lake_table_name(spark, args), args.columns, args.key
    )


def _start_traffic_stream(
    spark: SparkSession, args: Namespace, sink: AppendSink
) -> StreamingQuery:
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    return start_minute_traffic(
        topic, sink, run, wall_clock=settings.uses_wall_clock(args)
    )


def _start_replication_stream(
    spark: SparkSession, args: Namespace, *targets: KeyedTarget
) -> StreamingQuery:
    topic = settings.build_topic(spark, args)
    run = settings.build_run(spark, args)
    return start_replica(topic, targets, run, args.group or args.job)


_STREAM_OPTIONS = settings.add_run, settings.add_topic
_TRAFFIC_OPTIONS = *_STREAM_OPTIONS, settings.add_clock
_USER_OPTIONS = *_STREAM_OPTIONS, partial(settings.add_row, columns=USER_SCHEMA)
_REPLICATION_OPTIONS = *_STREAM_OPTIONS, settings.add_replication, settings.add_row
_TOPIC_RANGE_OPTIONS = settings.add_topic, settings.add_range
_GENERATOR_OPTIONS = (
    partial(settings.add_run, needs_checkpoint=False),
    settings.add_generator,
)
_ALL_TARGET_OPTIONS = settings.add_database, settings.add_lake, settings.add_warehouse

# Maps each job name to its handler, followed by the option groups it accepts.
COMMANDS = {
    "behavior-counts": (behavior_counts, *_GENERATOR_OPTIONS),
    "traffic-to-lake": (traffic_to_lake, *_TRAFFIC_OPTIONS, settings.add_lake),
    "traffic-to-json": (traffic_to_json, *_TRAFFIC_OPTIONS, settings.add_output),
    "traffic-backfill": (traffic_backfill, *_TOPIC_RANGE_OPTIONS, settings.add_lake),
    "traffic-compaction": (traffic_compaction, settings.add_lake, settings.add_output),
    "users-to-database": (users_to_database, *_USER_OPTIONS, settings.add_database),
    "replica-to-database": (
        replica_to_database,
        *_REPLICATION_OPTIONS,
        settings.add_database,
    ),
    "replica-to-lake": (replica_to_lake, *_REPLICATION_OPTIONS, settings.add_lake),
    "replica-to-warehouse": (
        replica_to_warehouse,
        *_REPLICATION_OPTIONS,
        settings.add_warehouse,
    ),
    "replica-fanout": (replica_fanout, *_REPLICATION_OPTIONS, *_ALL_TARGET_OPTIONS),
    "replica-compaction": (replica_compaction, settings.add_lake, settings.add_row),
    "replica-repair": (
        replica_repair,
        settings.add_export,
        settings.add_lake,
        settings.add_row,
    ),
    "transactional-replica": (
        transactional_replica,
        *_STREAM_OPTIONS,
        settings.add_tables,
    ),
    "wide-lines-to-lake": (
        wide_lines_to_lake,
        *_STREAM_OPTIONS,
        settings.add_members,
        settings.add_lake,
    ),
    "archive-topic": (archive_topic, *_STREAM_OPTIONS, settings.add_output),
    "quarantine-records": (quarantine_records, *_STREAM_OPTIONS, settings.add_output),
    "quarantine-changes": (
        quarantine_changes,
        *_STREAM_OPTIONS,
        settings.add_row,
        settings.add_output,
    ),
    "create-load-folder": (create_load_folder, settings.add_row, settings.add_output),
    "run": (run_plan, settings.add_plan),
}
