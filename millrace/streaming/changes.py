"""Streaming jobs that build derived tables from a CDC topic.

Jobs that write several tables write each one before the tables it was computed from, so a
micro-batch that is retried after a failure sees unchanged inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.emails import email_domain
from millrace.functions.times import HOUR, MINUTE, format_hour
from millrace.operators.changelog import (
    REMOVED,
    as_upserts,
    to_changelog,
    get_latest_effects,
    compute_transitions,
)
from millrace.operators.decode import decode_changes
from millrace.operators.groups import latest_per_key
from millrace.operators.history import compute_scd2_changes
from millrace.operators.windows import window_counts, window_distinct_counts
from millrace.schemas import (
    ARRIVAL_ORDER,
    MEMBER_SCHEMA,
    PRIMARY_KEY,
    SOURCE_COLUMNS,
    Schema,
    to_struct_type,
    drop_fields,
)
from millrace.sinks.files import AppendSink, FileSink
from millrace.sinks.keyed import KeyedTable, KeyedTarget
from millrace.sinks.logs import BatchLog
from millrace.sinks.warehouse import DELETE_SIGN, LABEL_PREFIX, as_load
from millrace.sources.topics import Topic
from millrace.streaming.clock import by_arrival
from millrace.streaming.newest import newest_per_key
from millrace.streaming.replicas import stream_keyed_changes
from millrace.streaming.run import Run
from millrace.workspace import cached

# Metadata columns that the normalized changelog and the history table add to the row schema.
CHANGELOG_COLUMNS = "partition_no bigint, msg_offset bigint, row_kind string"
HISTORY_COLUMNS = "version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"

DOMAIN_COUNTS_SCHEMA = "email_domain string, live_rows bigint, unique_emails bigint"
THROUGHPUT_SCHEMA = (
    "window_start timestamp_ntz, source_db string, source_table string, snapshot_reads bigint, "
    "inserts bigint, updates bigint, deletes bigint, unique_keys bigint"
)

_EMAIL_COUNTS_SCHEMA = "email string, holders bigint"
_COUNTED_OPS = {"snapshot_reads": "r", "inserts": "c", "updates": "u", "deletes": "d"}


def start_normalized_changelog(
    topic: Topic, output: BatchLog, run: Run, keys: Sequence[str] = PRIMARY_KEY
) -> StreamingQuery:
    """Write a changelog in which every retraction exactly matches the previously emitted row.

    Old values come from the job's state table instead of the messages, so duplicates and stale
    before images cannot corrupt a downstream sum.
    """
    row_schema = drop_fields(output.schema, CHANGELOG_COLUMNS)
    state = KeyedTable.for_lookups(run.spark, run.path("rows"), row_schema, keys)

    def process_batch(effects: DataFrame, label: str) -> None:
        output.append(
            to_changelog(compute_transitions(effects, state.look_up(effects), keys)),
            label,
        )
        state.merge(get_latest_effects(effects, keys), label)

    return run.each_batch(
        stream_keyed_changes(topic.in_order(), row_schema, keys), process_batch
    )


def start_version_history(
    topic: Topic, history: KeyedTarget, run: Run
) -> StreamingQuery:
    """Maintain an SCD Type 2 table with one row per version and its validity interval.

    The table has the row's columns and ``HISTORY_COLUMNS``, and its key includes ``version_no``.
    The job never reads it, and looks up each key's latest version in a smaller state table instead.
    """
    history.prepare()
    row_schema = drop_fields(history.schema, HISTORY_COLUMNS)
    keys = [key for key in history.keys if key in row_schema.names]
    latest_versions = KeyedTable.for_lookups(
        run.spark, run.path("newest"), history.schema, keys
    )

    def process_batch(effects: DataFrame, label: str) -> None:
        with (
            cached(latest_versions.look_up(effects)) as stored,
            cached(
                compute_transitions(
                    effects, stored.filter(col("valid_to").isNull()), keys
                )
            ) as transitions,
            cached(compute_scd2_changes(transitions, stored, keys)) as versions,
        ):
            history.merge(as_upserts(versions), label)
            # Add the upsert flag after aggregating, so per-bucket row counts only need the keys.
            latest_versions.merge(
                as_upserts(latest_per_key(versions, keys, ["version_no"])), label
            )

    return run.each_batch(
        stream_keyed_changes(topic.in_order(), row_schema, keys), process_batch
    )


def start_domain_counts(topic: Topic, summary: KeyedTable, run: Run) -> StreamingQuery:
    """Maintain the counts of live rows and distinct emails per email domain.

    Counts are updated incrementally. Each batch adjusts the reference counts (``holders``) of the
    emails it affects, and an email counts toward its domain while its reference count is positive.
    """
    summary.prepare()
    row_state = KeyedTable.for_lookups(
        run.spark, run.path("rows"), "id bigint, email string"
    )
    email_counts = KeyedTable.for_lookups(
        run.spark, run.path("emails"), _EMAIL_COUNTS_SCHEMA, ["email"]
    )

    def process_batch(changes: DataFrame, label: str) -> None:
        with (
            cached(row_state.look_up(changes)) as previous_rows,
            cached(
                _compute_email_count_changes(changes, previous_rows, email_counts)
            ) as email_changes,
        ):
            summary.merge(_compute_domain_count_changes(email_changes, summary), label)
            email_counts.merge(email_changes, label)
            row_state.merge(changes, label)

    latest_changes = newest_per_key(
        stream_keyed_changes(topic, row_state.schema, row_state.keys), row_state.keys
    )
    return run.each_batch(latest_changes, process_batch, output_mode="update")


def _compute_email_count_changes(
    changes: DataFrame, previous_rows: DataFrame, email_counts: KeyedTable
) -> DataFrame:
    """Return the new count (``holders``) and delta (``gain``) of each email whose count changed."""
    increments = changes.filter(~col(REMOVED)).select("email", lit(1).alias("gain"))
    deltas = increments.unionByName(
        previous_rows.select("email", lit(-1).alias("gain"))
    )
    return (
        deltas.unionByName(email_counts.look_up(deltas), allowMissingColumns=True)
        .groupBy("email")
        .agg(
            F.sum("gain").alias("gain"),
            F.sum(coalesce("gain", "holders")).alias("holders"),
        )
        .filter(col("gain") != 0)
        .withColumn(REMOVED, col("holders") == 0)
    )


def _compute_domain_count_changes(
    email_changes: DataFrame, summary: KeyedTable
) -> DataFrame:
    """Return the updated summary row for each domain affected by ``email_changes``."""
    is_in_use = (col("holders") > 0).cast("long")
    was_in_use = (col("holders") > col("gain")).cast("long")
    deltas = email_changes.select(
        email_domain(col("email")).alias("email_domain"),
        col("gain").alias("live_rows"),
        when(col("email").isNull(), 0)
        .otherwise(is_in_use - was_in_use)
        .alias("unique_emails"),
    )
    return (
        deltas.unionByName(summary.look_up(deltas))
        .groupBy("email_domain")
        .agg(*(F.sum(name).alias(name) for name in ("live_rows", "unique_emails")))
        .withColumn(REMOVED, col("live_rows") == 0)
    )


def start_throughput(topic: Topic, sink: AppendSink, run: Run) -> StreamingQuery:
    """Write operation counts and exact distinct id counts per closed minute and source table."""
    old_id = col("before.id")
    new_id = col("after.id")
    key_change_ids = when(old_id != new_id, array(old_id, new_id))
    affected_ids = decode_changes(topic.in_order().stream(), "id bigint").select(
        "arrived_at",
        *SOURCE_COLUMNS,
        "op",
        posexplode(key_change_ids.otherwise(array(coalesce(old_id, new_id)))).alias(
            "touch", "id"
        ),
    )
    is_first = col("touch") == 0
    counts = {name: is_first & (col("op") == op) for name, op in _COUNTED_OPS.items()}
    minute_counts = window_distinct_counts(
        by_arrival(affected_ids, run),
        MINUTE,
        "id",
        "unique_keys",
        keys=SOURCE_COLUMNS,
        counts=counts,
    )
    return sink.start(minute_counts, run)


def hourly_loads_at(
    spark: SparkSession, path: str, row: str = MEMBER_SCHEMA
) -> FileSink:
    """Return a file sink for JSON Lines loads, partitioned by load label."""
    schema = f"hour_start timestamp_ntz, label string, {row}, {DELETE_SIGN} int"
    return FileSink(spark, path, schema, "json", partition_by=["label"])


def start_hourly_loads(
    topic: Topic,
    loads: AppendSink,
    run: Run,
    row: Schema = MEMBER_SCHEMA,
    keys: Sequence[str] = PRIMARY_KEY,
    label_prefix: str = LABEL_PREFIX,
) -> StreamingQuery:
    """Write one load per closed hourly window, with the latest upsert or delete for each key."""
    columns = to_struct_type(row).names
    # Heartbeats make the flag nullable, and the state schema must match in batches without them.
    removed_flag = when(col(REMOVED), True).alias(REMOVED)
    latest_change = max_by(struct(*columns, removed_flag), struct(*ARRIVAL_ORDER))
    effects = by_arrival(stream_keyed_changes(topic.in_order(), row, keys), run)
    hourly_changes = window_counts(effects, HOUR, keys, last=latest_change)
    labelled = hourly_changes.select(
        col("window_start").alias("hour_start"),
        concat(lit(f"{label_prefix}_"), format_hour(col("window_start"))).alias(
            "label"
        ),
        "last.*",
    ).fillna({REMOVED: False})
    return loads.start(as_load(labelled, ["hour_start", "label", *columns]), run)
