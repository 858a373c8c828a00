"""Putting source transactions together again from their changes and markers.

A transaction's *end* is its first END marker with a count of 0 or more, which is its *size*. Its
*entries* are the first change of each number from 1 to that size, or from 1 up while it has no end.
It is *complete* once its end and all entries have arrived, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, struct, when, zeroifnull

from millrace.schemas import ARRIVAL_ORDER
from millrace.workspace import materialize

LOG_ORDER = ("log_pos", *ARRIVAL_ORDER)
PART_KEYS = ("txn_id", "number")

_END_MARKER_NUMBER = 0


def extract_transaction_parts(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return possible entries by their ``number``, and possible ends as number 0 with a ``size``.

    ``parsed`` comes from ``parse_changes`` with transactions.
    """
    is_entry = col("defect").isNull() & (col("total_order") >= 1)
    is_end = (col("marker") == "END") & (col("event_count") >= 0)
    number = (
        when(is_entry, col("total_order"))
        .when(is_end, _END_MARKER_NUMBER)
        .alias("number")
    )
    size = when(is_end, col("event_count")).alias("size")
    return parsed.select("txn_id", number, *ARRIVAL_ORDER, size, *carry).dropna(
        subset=PART_KEYS
    )


def deduplicate_parts(parts: DataFrame) -> DataFrame:
    """Keep the first to arrive of each transaction and number, so that no retry counts."""
    rest = [name for name in parts.columns if name not in (*PART_KEYS, *ARRIVAL_ORDER)]
    first = F.min(struct(*ARRIVAL_ORDER, *rest)).alias("first")
    return parts.groupBy(*PART_KEYS).agg(first).select(*PART_KEYS, "first.*")


def filter_parts_within_size(firsts: DataFrame) -> DataFrame:
    """Give all first parts their transaction's ``size``, and drop those numbered beyond it.

    ``firsts`` should be stored or cached, so that the join can be split for a bulk transaction.
    """
    sizes = firsts.filter(col("number") == _END_MARKER_NUMBER).select("txn_id", "size")
    sized = firsts.drop("size").join(sizes, "txn_id", "left")
    return sized.filter(col("size").isNull() | (col("number") <= col("size")))


def summarize_transaction_progress(parts: DataFrame) -> DataFrame:
    """Return per transaction its ``size``, the entries ``received``, and any ``completed_at``."""
    size = F.max("size")
    received = count_if(col("number") != _END_MARKER_NUMBER)
    completed_at = when(received == size, F.max("arrived_at"))
    return parts.groupBy("txn_id").agg(
        size.alias("size"),
        received.alias("received"),
        completed_at.alias("completed_at"),
    )


def audit_transactions(parsed: DataFrame) -> DataFrame:
    """Report for every transaction whether and when it arrived whole, and what it lacks."""
    belongs = col("txn_id").isNotNull()
    facts = "txn_id", "marker", "defect", "total_order", "event_count", *ARRIVAL_ORDER
    messages = materialize(parsed.filter(belongs).select(*facts), "transactions")
    seen = messages.groupBy("txn_id").agg(
        bool_or(col("marker").eqNullSafe("BEGIN")).alias("has_begin"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    parts = filter_parts_within_size(
        materialize(deduplicate_parts(extract_transaction_parts(messages)), "entries")
    )
    number = col("number")
    successors = parts.filter(number < col("size")).withColumn("number", number + 1)
    gaps = (
        successors.join(parts.select(*PART_KEYS), list(PART_KEYS), "left_anti")
        .groupBy("txn_id")
        .agg(F.min("number").alias("first_missing"))
    )
    outcome = (
        when(col("size").isNull(), "no_end")
        .when(col("completed_at").isNotNull(), "complete")
        .otherwise("missing_changes")
    )
    return (
        seen.join(summarize_transaction_progress(parts), "txn_id", "left")
        .join(gaps, "txn_id", "left")
        .select(
            "txn_id",
            outcome.alias("outcome"),
            "has_begin",
            col("size").alias("expected_changes"),
            zeroifnull("received").alias("received_changes"),
            "first_missing",
            "first_arrived_at",
            "completed_at",
        )
    )
