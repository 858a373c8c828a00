"""Plans that decode, audit and summarize the CDC topic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators import audits, history
from millrace.operators.behavior import EVENT_COLUMNS
from millrace.operators.changelog import (
    to_changelog,
    is_committed_by,
    compute_final_state,
    extract_keyed_effects,
    get_row_columns,
)
from millrace.operators.decode import decode_changes, unwrap_payloads
from millrace.operators.groups import get_column_bounds
from millrace.operators.identity import key_change_lineage
from millrace.schemas import (
    MEMBER_SCHEMA,
    MEMBERS_TABLE,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SOURCE_COLUMNS,
    to_struct_type,
)
from millrace.sinks.files import FileSink
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.logs import BatchLog
from millrace.sinks.snapshots import SnapshotTable
from millrace.sources.dataset import Dataset
from millrace.sources.topics import Topic
from millrace.streaming import changes as jobs
from millrace.streaming.run import Run
from millrace.workspace import new_scratch_path

AUDIT_TIMESTAMPS = (
    datetime(2024, 2, 29, 20),
    datetime(2024, 3, 1, 0, 30),
    datetime(2024, 3, 1, 4),
)
NET_CHANGES_START = datetime(2024, 2, 29, 22)
NET_CHANGES_END = datetime(2024, 3, 1, 2)

# Widths of the warehouse table's text columns, in bytes.
WAREHOUSE_BYTE_LIMITS = {"name": 256, "email": 256, "created_at": 64}

_KEY_ONLY_SCHEMA = "id bigint"


def _cdc_topic(spark: SparkSession, data_dir: str) -> Topic:
    return Dataset(spark, data_dir).topic("cdc_topic")


def _ordered_cdc_topic(spark: SparkSession, data_dir: str) -> Topic:
    return Dataset(spark, data_dir).ordered_topic("cdc_topic")


def _read_changes(
    spark: SparkSession, data_dir: str, row_schema: str = MEMBER_SCHEMA
) -> DataFrame:
    return decode_changes(_cdc_topic(spark, data_dir).read(), row_schema)


def _read_member_changes(
    spark: SparkSession, data_dir: str, row_schema: str = MEMBER_SCHEMA
) -> DataFrame:
    return _read_changes(spark, data_dir, row_schema).filter(
        col("source_table") == MEMBERS_TABLE
    )


def _to_changelog_output(changes_df: DataFrame) -> DataFrame:
    changelog_df = to_changelog(changes_df)
    return changelog_df.select(
        *MESSAGE_ID_COLUMNS,
        "image_no",
        "row_kind",
        *get_row_columns(changelog_df),
        "arrived_at",
        "ts_ms",
        *SOURCE_COLUMNS,
    )


def cdc_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the CDC topic into insert, update-before, update-after and delete row images."""
    return _to_changelog_output(_read_changes(spark, data_dir))


def cdc_unwrapped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover row images from changes that the replicas skip because their payload is wrapped."""
    return _to_changelog_output(
        decode_changes(
            unwrap_payloads(_cdc_topic(spark, data_dir).read()), MEMBER_SCHEMA
        )
    )


def cdc_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the replica from the whole CDC topic in one batch."""
    return compute_final_state(extract_keyed_effects(_read_changes(spark, data_dir)))


def cdc_changelog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a normalized changelog, in which each retraction matches an earlier row exactly."""
    run = Run.scratch(spark, "changelog")
    sink = BatchLog(
        spark, run.path("out"), f"{jobs.CHANGELOG_COLUMNS}, {MEMBER_SCHEMA}"
    )
    jobs.start_normalized_changelog(
        _ordered_cdc_topic(spark, data_dir), sink, run
    ).awaitTermination()
    return sink.read()


def cdc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 table with every row version and its validity interval."""
    run = Run.scratch(spark, "history")
    keys = ["id", "version_no"]
    table = KeyedTable(
        spark, run.path("out"), f"{MEMBER_SCHEMA}, {jobs.HISTORY_COLUMNS}", keys
    )
    jobs.start_version_history(
        _ordered_cdc_topic(spark, data_dir), table, run
    ).awaitTermination()
    return table.read().select(
        *keys, *(name for name in table.schema.names if name not in keys)
    )


def cdc_live_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the number of live rows and distinct emails per email domain."""
    run = Run.scratch(spark, "domains")
    summary_table = KeyedTable.for_lookups(
        spark, run.path("out"), jobs.DOMAIN_COUNTS_SCHEMA, ["email_domain"]
    )
    jobs.start_domain_counts(
        _cdc_topic(spark, data_dir), summary_table, run
    ).awaitTermination()
    return summary_table.read()


def cdc_minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of operations and distinct changed ids per minute and source table."""
    run = Run.scratch(spark, "throughput")
    sink = FileSink(spark, run.path("out"), jobs.THROUGHPUT_SCHEMA)
    jobs.start_throughput(
        _ordered_cdc_topic(spark, data_dir), sink, run
    ).awaitTermination()
    return sink.read()


def cdc_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the CDC stream into hourly warehouse loads, with one row per changed id."""
    run = Run.scratch(spark, "loads")
    sink = jobs.hourly_loads_at(spark, run.path("out"))
    jobs.start_hourly_loads(
        _ordered_cdc_topic(spark, data_dir), sink, run
    ).awaitTermination()
    return sink.read()


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the topic without superseded messages, and list its contents."""
    messages_df = _cdc_topic(spark, data_dir).read()
    effects_df = extract_keyed_effects(decode_changes(messages_df, _KEY_ONLY_SCHEMA))
    compacted_table = SnapshotTable(
        spark, new_scratch_path(spark, "compacted"), MESSAGE_SCHEMA
    )
    compacted_table.replace(
        history.compact_messages(messages_df, effects_df), "compaction"
    )
    id_cols = col("before.id").alias("before_id"), col("after.id").alias("after_id")
    return decode_changes(compacted_table.read(), _KEY_ONLY_SCHEMA).select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "op", *id_cols
    )


def cdc_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = AUDIT_TIMESTAMPS,
) -> DataFrame:
    """Reconstruct point-in-time snapshots of the replica at the given timestamps."""
    return history.snapshots_as_of(
        extract_keyed_effects(_read_changes(spark, data_dir)), timestamps
    )


def cdc_net_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NET_CHANGES_START,
    until: datetime = NET_CHANGES_END,
) -> DataFrame:
    """Return the net changes to the replica between two timestamps."""
    return history.net_changes(
        extract_keyed_effects(_read_changes(spark, data_dir)), since, until
    )


def cdc_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each hourly merge and the replica's resulting row count."""
    return history.hourly_merge_outcomes(
        extract_keyed_effects(_read_changes(spark, data_dir))
    )


def behavior_with_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each behavior event with the member's name and email as of the event time."""
    effects_df = extract_keyed_effects(_read_member_changes(spark, data_dir)).drop(
        "created_at"
    )
    events_df = Dataset(spark, data_dir).table("behavior_log").select(*EVENT_COLUMNS)
    member_found = col("member").isNotNull().alias("member_found")
    enriched_df = history.join_as_of(events_df, effects_df, "user_id", "ts", "member")
    return enriched_df.select(
        *EVENT_COLUMNS, member_found, "member.name", "member.email"
    )


def cdc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields changed by each update, with their old and new values."""
    return audits.field_changes(_read_changes(spark, data_dir))


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row image mismatches that indicate missing, duplicate or out-of-order changes."""
    return audits.find_image_mismatches(_read_changes(spark, data_dir))


def cdc_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids written by more than one source table."""
    return audits.find_key_collisions(
        extract_keyed_effects(_read_changes(spark, data_dir, _KEY_ONLY_SCHEMA))
    )


def cdc_stale_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids left incorrect by a stale retry when changes are applied in arrival order."""
    return audits.find_stale_overwrites(
        extract_keyed_effects(_read_changes(spark, data_dir))
    )


def cdc_cross_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose changes span multiple partitions and so have no ordering guarantee."""
    return audits.find_cross_partition_keys(
        extract_keyed_effects(_read_changes(spark, data_dir, _KEY_ONLY_SCHEMA))
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed per source table, including undeclared fields."""
    return audits.schema_drift(
        _cdc_topic(spark, data_dir).read(), to_struct_type(MEMBER_SCHEMA).names
    )


def cdc_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-arrival lag percentiles per source database and hour."""
    return audits.lag_percentiles(_read_changes(spark, data_dir, _KEY_ONLY_SCHEMA))


def cdc_key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the row's final id."""
    return key_change_lineage(_read_changes(spark, data_dir, _KEY_ONLY_SCHEMA))


def warehouse_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that exceed the warehouse table's column byte limits."""
    return audits.oversized_values(
        extract_keyed_effects(_read_changes(spark, data_dir)), WAREHOUSE_BYTE_LIMITS
    )


def replica_reconcile_with_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the member dump with a replica built from changes committed by the dump time."""
    dump_df = Dataset(spark, data_dir).table("member_dump")
    is_committed_by_dump = is_committed_by(get_column_bounds(dump_df, "dumped_at")[1])
    replica_df = compute_final_state(
        extract_keyed_effects(
            _read_member_changes(spark, data_dir).filter(is_committed_by_dump)
        )
    )
    return audits.reconcile(dump_df, replica_df)
