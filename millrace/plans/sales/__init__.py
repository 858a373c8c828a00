"""Plans for the sales database's CDC events, which carry transaction metadata and log positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.decode import parse_changes
from millrace.operators.transactions import audit_transactions
from millrace.schemas import SALES_TABLE_SCHEMAS
from millrace.sinks.keyed import KeyedTable
from millrace.sources.dataset import SALES_TOPIC, Dataset
from millrace.streaming.run import Run
from millrace.streaming.transactions import (
    TransactionalReplica,
    start_transactional_replica,
)
from millrace.streaming.wide_table import WIDE_KEY, WIDE_LINES_SCHEMA, start_wide_lines


def cdc_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each source transaction fully arrived, and what is missing."""
    messages_df = Dataset(spark, data_dir).topic(SALES_TOPIC).read()
    return audit_transactions(
        parse_changes(messages_df, "id bigint", transactions=True)
    )


def cdc_transactional_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate orders and order lines, applying each source transaction atomically."""
    topic = Dataset(spark, data_dir).ordered_topic(SALES_TOPIC)
    run = Run.scratch(spark, "sales")
    replica = TransactionalReplica(spark, run.path("out"), SALES_TABLE_SCHEMAS)
    start_transactional_replica(topic, replica, run).awaitTermination()
    value_columns = (
        "member_id",
        "status",
        "order_id",
        "item_id",
        "quantity",
        "amount_cents",
    )
    return replica.read().select(
        "source_table", "id", *value_columns, "txn_id", "completed_at"
    )


def cdc_joined_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a denormalized join of order lines, orders and members as all three change."""
    dataset = Dataset(spark, data_dir)
    run = Run.scratch(spark, "sales")
    wide_table = KeyedTable(spark, run.path("out"), WIDE_LINES_SCHEMA, WIDE_KEY)
    start_wide_lines(
        dataset.topic(SALES_TOPIC), dataset.topic("cdc_topic"), wide_table, run
    ).awaitTermination()
    return wide_table.read()
