"""Maintain a denormalized table of order lines, orders and members from their CDC streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.changelog import REMOVED, extract_keyed_effects
from millrace.operators.decode import (
    decode_changes,
    parse_changes,
    filter_valid_changes,
)
from millrace.operators.transactions import LOG_ORDER
from millrace.schemas import (
    LINES_TABLE,
    MEMBERS_TABLE,
    ORDER_LINE_SCHEMA,
    ORDERS_TABLE,
    merge_schemas,
)
from millrace.sinks.keyed import BucketSpec, KeyedTable, KeyedTarget
from millrace.sources.topics import Topic
from millrace.streaming.newest import newest_per_key
from millrace.streaming.run import Run
from millrace.workspace import cached

WIDE_LINES_SCHEMA = (
    "line_id bigint, order_id bigint, item_id bigint, quantity bigint, amount_cents bigint, "
    "member_id bigint, status string, member_found boolean, member_name string, member_email string"
)
WIDE_KEY = ("line_id",)

_ORDER_SCHEMA = "id bigint, member_id bigint, status string"
_MEMBER_SCHEMA = "id bigint, name string, email string"
_SOURCE_TABLES = (MEMBERS_TABLE, ORDERS_TABLE, LINES_TABLE)


def start_wide_lines(
    sales: Topic, accounts: Topic, target: KeyedTarget, run: Run
) -> StreamingQuery:
    """Start a query that maintains lines inner-joined to orders and left-joined to members.

    ``target`` holds one row per line; deleted source rows are excluded from the joins. The state
    store resolves the latest version of each source row, so batches and topics may arrive in any
    order. Each source table is replicated and bucketed by its join key, including unmatched rows.
    A micro-batch propagates its changes from members to orders to lines, and re-joins only the
    affected lines. Rows in the batch override stored rows, so replaying a batch is idempotent.
    """
    target.prepare()

    def create_replica(name: str, schema: str, join_key: str) -> KeyedTable:
        return KeyedTable(
            run.spark, run.path(name), schema, buckets=BucketSpec([join_key])
        )

    members = create_replica("members", _MEMBER_SCHEMA, "id")
    orders = create_replica("orders", _ORDER_SCHEMA, "id")
    orders_by_member = create_replica("orders_by_member", _ORDER_SCHEMA, "member_id")
    lines_by_order = create_replica("lines_by_order", ORDER_LINE_SCHEMA, "order_id")

    def process_batch(changes: DataFrame, batch_label: str) -> None:
        member_changes, order_changes, line_changes = (
            changes.filter(f"in_{name}") for name in _SOURCE_TABLES
        )
        members.merge(member_changes, batch_label)
        orders.merge(order_changes, batch_label)

        member_orders = orders_by_member.look_up(
            member_changes.select(col("id").alias("member_id"))
        )
        with cached(
            member_orders.select("id").union(order_changes.select("id"))
        ) as order_ids:
            stored_lines = lines_by_order.look_up(order_ids.toDF("order_id"))
            unchanged_lines = stored_lines.join(
                line_changes.select("id"), "id", "left_anti"
            )
            # Null the join key of deleted lines so they are removed like any other unmatched line.
            changed_lines = line_changes.withColumn(
                "order_id", when(~col(REMOVED), col("order_id"))
            )
            with (
                cached(
                    unchanged_lines.unionByName(
                        changed_lines.select(unchanged_lines.columns)
                    )
                ) as affected_lines,
                cached(
                    orders.look_up(affected_lines.select(col("order_id").alias("id")))
                ) as matched_orders,
            ):
                matched_members = members.look_up(
                    matched_orders.select(col("member_id").alias("id"))
                )
                target.merge(
                    _build_wide_changes(
                        affected_lines, matched_orders, matched_members
                    ),
                    batch_label,
                )

        # These replicas are only used to look up rows from earlier batches. Updating them last
        # avoids reading the current batch back.
        orders_by_member.merge(order_changes, batch_label)
        lines_by_order.merge(line_changes, batch_label)

    sales_schema = merge_schemas([_ORDER_SCHEMA, ORDER_LINE_SCHEMA])
    sales_changes = filter_valid_changes(
        parse_changes(sales.stream(), sales_schema, transactions=True)
    )
    sales_changes = sales_changes.filter(
        col("source_table").isin(ORDERS_TABLE, LINES_TABLE)
    )
    account_changes = decode_changes(accounts.stream(), _MEMBER_SCHEMA)
    account_changes = account_changes.filter(col("source_table") == MEMBERS_TABLE)
    effects = extract_keyed_effects(sales_changes, carry=["log_pos"]).unionByName(
        extract_keyed_effects(account_changes), allowMissingColumns=True
    )
    latest_changes = newest_per_key(effects, ["source_table", "id"], LOG_ORDER)
    return run.each_batch(
        _add_source_table_flags(latest_changes),
        process_batch,
        target.flush_interval,
        output_mode="update",
    )


def _add_source_table_flags(changes: DataFrame) -> DataFrame:
    """Select the columns the joins need, replacing ``source_table`` with one flag per table.

    Spark treats a batch that contains the full state key as partitioned by that key. A query plan
    then hits the cache only once for that batch, and re-executes the stateful operator for every
    other reference to it.
    """
    flags = (
        (col("source_table") == name).alias(f"in_{name}") for name in _SOURCE_TABLES
    )
    return changes.select(
        *flags,
        REMOVED,
        *merge_schemas([_MEMBER_SCHEMA, _ORDER_SCHEMA, ORDER_LINE_SCHEMA]).names,
    )


def _build_wide_changes(
    lines: DataFrame, orders: DataFrame, members: DataFrame
) -> DataFrame:
    """Return an upsert for each line with a matching order and a delete for each unmatched line."""
    order_lookup = orders.withColumnRenamed("id", "order_id").withColumn(
        REMOVED, lit(False)
    )
    member_lookup = members.toDF("member_id", "member_name", "member_email")
    return (
        lines.withColumnRenamed("id", "line_id")
        .join(order_lookup, "order_id", "left")
        .join(member_lookup.withColumn("member_found", lit(True)), "member_id", "left")
        .fillna({REMOVED: True, "member_found": False})
    )
