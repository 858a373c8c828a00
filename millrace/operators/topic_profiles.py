"""Profiling of raw topics without decoding their messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    lower,
    octet_length,
    zeroifnull,
)

from millrace.functions.times import HOUR, floor_time
from millrace.operators.offsets import PARTITION_KEYS, offset_block

HOT_KEY_SHARE = 0.01


def _value_bytes() -> Column:
    return zeroifnull(octet_length("msg_value")).cast("bigint")


def _offset_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


def hourly_manifest(messages_df: DataFrame) -> DataFrame:
    """Summarize messages per partition and hour, for reconciling a copy with its source."""
    return messages_df.groupBy(
        *PARTITION_KEYS, floor_time("arrived_at", HOUR).alias("hour_start")
    ).agg(
        *_offset_aggregates(),
        count_if(col("msg_value").isNull()).alias("null_values"),
        F.sum(_value_bytes()).alias("value_bytes"),
    )


def partition_health(messages_df: DataFrame) -> DataFrame:
    """Report each partition's message count, offset gaps and skew relative to the topic mean.

    Gaps are detected within offset blocks and then between blocks, so that no task has to sort
    a whole partition.
    """
    block_window = Window.partitionBy(*PARTITION_KEYS, "block").orderBy("msg_offset")
    partition_window = Window.partitionBy(*PARTITION_KEYS).orderBy("block")
    block_stats_df = (
        messages_df.withColumns(
            {"block": offset_block("msg_offset"), "bytes": _value_bytes()}
        )
        .withColumn("gap", col("msg_offset") - lag("msg_offset").over(block_window) - 1)
        .groupBy(*PARTITION_KEYS, "block")
        .agg(
            *_offset_aggregates(),
            count_if(col("gap") > 0).alias("gaps"),
            F.max("gap").alias("largest_gap"),
            F.max("bytes").alias("largest_value_bytes"),
        )
        .withColumn(
            "gap_before",
            col("first_offset") - lag("last_offset").over(partition_window) - 1,
        )
    )
    return (
        block_stats_df.groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap_before") > 0)).alias("gaps"),
            F.max(greatest("largest_gap", "gap_before", lit(0))).alias("largest_gap"),
            F.max("largest_value_bytes").alias("largest_value_bytes"),
        )
        .withColumn(
            "skew", col("messages") / avg("messages").over(Window.partitionBy("topic"))
        )
    )


def find_hot_keys(
    messages_df: DataFrame, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of a single topic's messages.

    A Misra-Gries summary with ``2 / min_share`` counters selects candidates, and a second pass
    counts only those. Memory and shuffle size do not depend on key cardinality.
    """
    keys_df = messages_df.select("topic", F.hex("msg_key").alias("key_hex"))
    candidates_df = keys_df.dropna().freqItems(["key_hex"], min_share / 2)
    candidates_df = candidates_df.select(
        explode(candidates_df.columns[0]).alias("candidate")
    )
    return (
        keys_df.join(
            broadcast(candidates_df), col("key_hex") == col("candidate"), "left"
        )
        .groupBy("topic", lower("candidate").alias("key_hex"))
        .agg(count("*").alias("approx_messages"))
        .withColumn(
            "topic_messages", F.sum("approx_messages").over(Window.partitionBy("topic"))
        )
        .filter(col("key_hex").isNotNull())
        .filter(col("approx_messages") / col("topic_messages") >= min_share)
        .select("topic", "key_hex", "topic_messages", "approx_messages")
    )
