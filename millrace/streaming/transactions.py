"""A multi-table replica that applies each source transaction atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.changelog import REMOVED, as_upserts, extract_keyed_effects
from millrace.operators.decode import parse_changes
from millrace.operators.groups import latest_per_key
from millrace.operators.transactions import (
    LOG_ORDER,
    PART_KEYS,
    deduplicate_parts,
    extract_transaction_parts,
    summarize_transaction_progress,
    filter_parts_within_size,
)
from millrace.schemas import (
    MESSAGE_POSITION_SCHEMA,
    PRIMARY_KEY,
    Schema,
    merge_schemas,
    to_struct_type,
)
from millrace.sinks.keyed import BucketSpec, KeyedTable
from millrace.sources.topics import Topic
from millrace.streaming.run import Run
from millrace.workspace import cached

_TXN_METADATA_COLUMNS = "txn_id string, completed_at timestamp_ntz"
_PAYLOAD_COLUMNS = ("source_table", "log_pos", "before", "after")


class TransactionalReplica:
    """Replicas of several source ``tables``, stored in one table so that they commit atomically.

    Each row carries its log position, and deleted rows remain as tombstones, so a transaction that
    completes late cannot overwrite changes that follow it in the source log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Schema],
        keys: Sequence[str] = PRIMARY_KEY,
    ) -> None:
        self.tables, self.keys = tables, keys
        self.row = merge_schemas(tables.values())
        self._shown = merge_schemas(
            ["source_table string", self.row, _TXN_METADATA_COLUMNS]
        )
        storage_schema = merge_schemas(
            [
                self._shown,
                f"is_deleted boolean, log_pos bigint, {MESSAGE_POSITION_SCHEMA}",
            ]
        )
        self._table = KeyedTable.for_lookups(
            spark, path, storage_schema, ["source_table", *keys]
        )

    def prepare(self) -> None:
        self._table.prepare()

    def apply(self, changes: DataFrame, label: str) -> None:
        """Apply changes in one commit. They must have ``log_pos``, ``txn_id`` and ``completed_at``."""
        tracked_changes = changes.filter(col("source_table").isin(*self.tables))
        effects = (
            extract_keyed_effects(
                tracked_changes,
                self.keys,
                carry=["log_pos", *to_struct_type(_TXN_METADATA_COLUMNS).names],
            )
            .withColumns({name: self._if_declared(name) for name in self.row.names})
            .withColumn("is_deleted", col(REMOVED))
            .select(*self._table.schema.names, lit(True).alias("is_new"))
        )
        with cached(
            latest_per_key(effects, self._table.keys, LOG_ORDER)
        ) as latest_changes:
            candidates = latest_changes.unionByName(
                self._table.look_up(latest_changes), allowMissingColumns=True
            )
            updates = latest_per_key(candidates, self._table.keys, LOG_ORDER).filter(
                "is_new"
            )
            self._table.merge(as_upserts(updates), label)

    def read(self) -> DataFrame:
        """Return a consistent snapshot of the live rows of all tables, with transaction metadata."""
        return self._table.read().filter(~col("is_deleted")).select(*self._shown.names)

    def _if_declared(self, name: str) -> Column:
        tables_with_column = [
            table
            for table, schema in self.tables.items()
            if name in to_struct_type(schema).names
        ]
        return when(col("source_table").isin(tables_with_column), col(name))


def start_transactional_replica(
    topic: Topic, replica: TransactionalReplica, run: Run
) -> StreamingQuery:
    """Apply each transaction in the batch that completes it, and standalone changes immediately.

    The parts of an incomplete transaction are buffered indefinitely without blocking other changes.
    The ids of completed transactions are stored so that replays are ignored. A batch looks up only
    the transactions it references.
    """
    replica.prepare()
    parsed = parse_changes(topic.in_order().stream(), replica.row, transactions=True)
    part_schema = extract_transaction_parts(parsed, *_PAYLOAD_COLUMNS).schema
    pending_parts = KeyedTable(
        run.spark,
        run.path("held"),
        part_schema,
        PART_KEYS,
        buckets=BucketSpec(["txn_id"]),
    )
    applied_schema = "txn_id string, batch string"
    applied_txns = KeyedTable.for_lookups(
        run.spark, run.path("applied"), applied_schema, ["txn_id"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_parts = extract_transaction_parts(batch, *_PAYLOAD_COLUMNS)
        # A batch retried after a failure must not treat the transactions it recorded as replays.
        replayed_txns = applied_txns.look_up(new_parts).filter(col("batch") != label)
        all_parts = new_parts.join(replayed_txns, "txn_id", "left_anti").unionByName(
            pending_parts.look_up(new_parts)
        )
        with (
            cached(deduplicate_parts(all_parts)) as unique_parts,
            cached(filter_parts_within_size(unique_parts)) as valid_parts,
            cached(
                summarize_transaction_progress(valid_parts)
                .select("txn_id", "completed_at")
                .dropna()
            ) as completed_txns,
        ):
            non_txn_rows = batch.filter(col("defect").isNull() & col("txn_id").isNull())
            txn_changes = valid_parts.join(completed_txns, "txn_id").drop(
                "number", "size"
            )
            non_txn_changes = non_txn_rows.withColumn(
                "completed_at", col("arrived_at")
            ).select(txn_changes.columns)
            replica.apply(txn_changes.union(non_txn_changes), label)
            applied_txns.merge(
                as_upserts(completed_txns.withColumn("batch", lit(label))), label
            )
            is_complete = col("completed_at").isNotNull()
            pending_parts.merge(
                unique_parts.join(completed_txns, "txn_id", "left").withColumn(
                    REMOVED, is_complete
                ),
                label,
            )

    return run.each_batch(parsed.drop("msg_key", "msg_value"), process_batch)
