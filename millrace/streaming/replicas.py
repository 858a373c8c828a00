"""Streaming jobs that replicate a CDC topic into keyed tables, starting at the earliest offsets.

The latest change per key, including deletes, is kept in Spark's state store. As a result,
micro-batches may arrive in any order, a stale change never overwrites a row or restores a deleted
one, and no job has to read its target.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from millrace import filesystem
from millrace.functions.columns import all_not_null
from millrace.functions.times import MILLISECOND, period_start
from millrace.operators.changelog import (
    REMOVED,
    as_upserts,
    commit_millis,
    is_committed_by,
    effect_array,
    extract_keyed_effects,
)
from millrace.operators.decode import decode_changes, parse_changes
from millrace.operators.groups import get_column_bounds
from millrace.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_POSITION_SCHEMA,
    SOURCE_COLUMNS,
    Schema,
    append_fields,
    drop_fields,
)
from millrace.sinks.keyed import KeyedTable, KeyedTarget
from millrace.sinks.logs import BatchLog
from millrace.sinks.routed import RoutedReplicas
from millrace.sources.topics import Topic
from millrace.streaming.newest import newest_per_key
from millrace.streaming.run import Run
from millrace.streaming.topics import commit_positions, group_offsets

log = logging.getLogger(__name__)

# Metadata columns that the soft-delete and commit-ordered replicas add to the row schema.
SOFT_DELETE_COLUMNS = (
    "is_deleted boolean, first_seen_at timestamp_ntz, last_changed_at timestamp_ntz"
)
COMMIT_ORDER_COLUMNS = "is_deleted boolean, commit_ms bigint"


def stream_keyed_changes(
    topic: Topic, row_schema: Schema, keys: Sequence[str]
) -> DataFrame:
    """Stream the changes in ``topic`` as per-key upserts and deletes."""
    return extract_keyed_effects(decode_changes(topic.stream(), row_schema), keys)


def get_quarantine_log(run: Run, row_schema: Schema) -> BatchLog:
    """Return the log of rows that a job quarantined because of a null key."""
    return BatchLog(
        run.spark,
        run.path("keyless"),
        append_fields(MESSAGE_POSITION_SCHEMA, row_schema),
    )


def quarantine_null_keys(
    df: DataFrame, keys: Sequence[str], quarantine_log: BatchLog, label: str
) -> DataFrame:
    """Quarantine rows with a null in any key column, log their count and return the valid rows."""
    null_key_rows = df.filter(~all_not_null(keys))
    if count := null_key_rows.count():
        log.info("batch %s: %d rows without a key were set aside", label, count)
        quarantine_log.append(null_key_rows, label)
    return df.filter(all_not_null(keys))


def deduplicate_by_key_or_position(
    df: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Stream the latest row per key, also grouping by ``position`` when a key column is null."""
    with_fallback_key = df.withColumn("_lane", when(~all_not_null(keys), position))
    return newest_per_key(with_fallback_key, [*keys, "_lane"]).drop("_lane")


def start_replica(
    topic: Topic, targets: Sequence[KeyedTarget], run: Run, group: str
) -> StreamingQuery:
    """Apply the inserts, updates and deletes in ``topic`` to targets that share a schema and key.

    The topic is read once for all targets. A batch is committed only after every target has merged
    it. After a failure it is retried on all targets, which is a no-op for those that already have it.
    """
    row_schema = targets[0].schema
    keys = targets[0].keys
    for target in targets:
        if (target.schema, tuple(target.keys)) != (row_schema, tuple(keys)):
            raise ValueError("all targets must have the same columns and key")
        target.prepare()
    quarantine_log = get_quarantine_log(run, row_schema)
    offsets = group_offsets(run)
    is_offset_marker = col(REMOVED).isNull()

    def process_batch(entries: DataFrame, label: str) -> None:
        changes = quarantine_null_keys(
            entries.filter(~is_offset_marker), keys, quarantine_log, label
        )
        for target in targets:
            target.merge(changes, label)
        positions = entries.filter(is_offset_marker).withColumn(
            "topic", lit(topic.name)
        )
        commit_positions(positions, group, offsets, label)

    # Besides its changes, every message emits an empty marker that advances its partition's offset.
    parsed = parse_changes(topic.stream(group), row_schema)
    effects = when(col("defect").isNull(), effect_array(parsed, keys)).otherwise(
        array()
    )
    entries = (
        parsed.select(*ARRIVAL_ORDER, inline(concat(effects, array(lit(None)))))
        .filter(is_offset_marker | col("row").isNotNull())
        .withColumn("arrived_at", when(~is_offset_marker, col("arrived_at")))
        .select(*ARRIVAL_ORDER, REMOVED, "row.*")
    )
    position = struct(
        "partition_no", when(~is_offset_marker, col("msg_offset")), REMOVED
    )
    interval = min(target.flush_interval for target in targets)
    latest_entries = deduplicate_by_key_or_position(entries, keys, position)
    return run.each_batch(latest_entries, process_batch, interval, output_mode="update")


def start_filtered_replica(
    topic: Topic,
    target: KeyedTarget,
    run: Run,
    condition: Column,
    row_schema: Schema | None = None,
) -> StreamingQuery:
    """Replicate the rows that match ``condition``, projected to the target's columns.

    A row that stops matching is deleted. Pass ``row_schema`` if the condition needs other columns.
    """
    target.prepare()
    latest_changes = newest_per_key(
        stream_keyed_changes(topic, row_schema or target.schema, target.keys),
        target.keys,
    )
    changes = latest_changes.withColumn(
        REMOVED, col(REMOVED) | ~condition.eqNullSafe(True)
    )
    return run.each_batch(
        changes, target.merge, target.flush_interval, output_mode="update"
    )


def start_routed_replicas(
    topic: Topic, replicas: RoutedReplicas, run: Run
) -> StreamingQuery:
    """Replicate each source table in a shared topic separately, so their keys never collide."""
    replicas.prepare()
    effects = stream_keyed_changes(topic, replicas.schema, replicas.keys)
    changes = newest_per_key(effects, [*SOURCE_COLUMNS, *replicas.keys])
    return run.each_batch(changes, replicas.merge, output_mode="update")


def start_replica_from_dump(
    topic: Topic, table: KeyedTable, run: Run, dump: DataFrame, source_table: str
) -> StreamingQuery:
    """Bootstrap a new table from a dump, then apply the changes committed after its ``dumped_at``.

    The dump is not read or loaded again on restart.
    """
    table.prepare()
    cutoff_path = run.path("dumped_at")
    if not filesystem.exists(run.spark, cutoff_path):
        dumped_at = get_column_bounds(dump, "dumped_at")[1]
        filesystem.write_text(
            run.spark, cutoff_path, dumped_at.isoformat() if dumped_at else ""
        )
    if table.is_new():
        table.replace(dump, "dump")

    effects = stream_keyed_changes(topic, table.schema, table.keys)
    effects = effects.filter(col("source_table") == source_table)
    if cutoff := filesystem.read_text(run.spark, cutoff_path):
        effects = effects.filter(~is_committed_by(datetime.fromisoformat(cutoff)))
    return run.each_batch(
        newest_per_key(effects, table.keys), table.merge, output_mode="update"
    )


def start_soft_delete_replica(
    topic: Topic, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Replicate with soft deletes, keeping the last written values of every key ever seen.

    The table has the row's columns and ``SOFT_DELETE_COLUMNS``.
    """
    table.prepare()
    row_schema = drop_fields(table.schema, SOFT_DELETE_COLUMNS)
    values = struct(*(name for name in row_schema.names if name not in table.keys))
    position = struct(*ARRIVAL_ORDER)
    latest_rows = (
        stream_keyed_changes(topic, row_schema, table.keys)
        .groupBy(*table.keys)
        .agg(
            max_by(values, when(~col(REMOVED), position)).alias("written"),
            max_by(REMOVED, position).alias("is_deleted"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_changed_at"),
        )
        .select("*", "written.*")
    )
    return run.each_batch(as_upserts(latest_rows), table.merge, output_mode="update")


def start_commit_ordered_replica(
    topic: Topic, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Replicate the latest change per key by commit time, regardless of arrival order.

    The table has the row's columns and ``COMMIT_ORDER_COLUMNS``. Deleted keys remain as tombstones
    with their deletion time; ``read_live_rows`` filters them out.
    """
    table.prepare()
    row_schema = drop_fields(table.schema, COMMIT_ORDER_COLUMNS)
    effects = (
        stream_keyed_changes(topic, row_schema, table.keys)
        .withColumns({"is_deleted": col(REMOVED), "commit_ms": commit_millis()})
        .select(*table.schema.names, *ARRIVAL_ORDER)
    )
    latest_changes = newest_per_key(effects, table.keys, ["commit_ms", *ARRIVAL_ORDER])
    return run.each_batch(as_upserts(latest_changes), table.merge, output_mode="update")


def read_live_rows(table: KeyedTable) -> DataFrame:
    """Return the live rows of a commit-ordered replica, each with its ``committed_at``."""
    return (
        table.read()
        .filter(~col("is_deleted"))
        .withColumn("committed_at", period_start(col("commit_ms"), MILLISECOND))
        .drop("is_deleted", "commit_ms")
    )
