"""Consumer offsets and consumer lag per topic partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when, zeroifnull

from millrace.operators.groups import latest_per_key

PARTITION_KEYS = ("topic", "partition_no")
GROUP_PARTITION_KEYS = ("group_name", *PARTITION_KEYS)

_BLOCK_BITS = 16


def offset_block(offset_col: str) -> Column:
    """Return an offset's block index. Blocks span 65,536 offsets regardless of partition size."""
    return shiftright(offset_col, _BLOCK_BITS)


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (highest offset plus one) as ``next_offset``."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it is not the highest."""
    latest_commits = latest_per_key(
        commits, GROUP_PARTITION_KEYS, ["committed_at", "next_offset"]
    )
    return latest_commits.select(*GROUP_PARTITION_KEYS, "next_offset")


def consumer_lag(consumer_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each consumer group's unread messages in every partition of the topics it consumes.

    Offsets can have gaps, so lag requires counting messages. Only messages in the same block as
    the consumer offset are compared row by row; later blocks use pre-aggregated totals.
    """
    messages_with_block = messages.withColumn("block", offset_block("msg_offset"))
    aggregates = [count("*").alias("messages"), F.min("arrived_at").alias("oldest")]

    is_unread_block = col("next_offset").isNull() | (
        col("block") > offset_block("next_offset")
    )
    later_block_lag = (
        messages_with_block.groupBy(*PARTITION_KEYS, "block")
        .agg(*aggregates)
        .join(consumer_offsets.select("group_name", "topic").distinct(), "topic")
        .join(consumer_offsets, list(GROUP_PARTITION_KEYS), "left")
        .withColumns(
            {name: when(is_unread_block, col(name)) for name in ("messages", "oldest")}
        )
        .drop("block")
    )
    offsets_with_block = consumer_offsets.withColumn(
        "block", offset_block("next_offset")
    )
    current_block_lag = (
        messages_with_block.join(offsets_with_block, [*PARTITION_KEYS, "block"])
        .filter(col("msg_offset") >= col("next_offset"))
        .groupBy(*GROUP_PARTITION_KEYS, "next_offset")
        .agg(*aggregates)
    )
    return (
        later_block_lag.unionByName(current_block_lag)
        .groupBy(*GROUP_PARTITION_KEYS, "next_offset")
        .agg(
            zeroifnull(F.sum("messages")).alias("unread_messages"),
            F.min("oldest").alias("oldest_unread_at"),
        )
    )
