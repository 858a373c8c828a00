"""Plans that read, archive, quarantine and profile raw topics."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from millrace.operators.groups import broadcast_if_small
from millrace.operators.offsets import get_committed_offsets, consumer_lag
from millrace.operators.topic_profiles import (
    find_hot_keys,
    hourly_manifest,
    partition_health,
)
from millrace.schemas import MESSAGE_ID_COLUMNS, MESSAGE_POSITION_SCHEMA
from millrace.sinks.files import FileSink
from millrace.sinks.logs import BatchLog
from millrace.sources.dataset import Dataset
from millrace.sources.topics import read_all
from millrace.streaming.run import Run
from millrace.workspace import materialize

SUBSCRIBED_AT = datetime(2024, 3, 1)
STOPPED_GROUP = "replica-warehouse"


def _byte_length(column: str) -> Column:
    return octet_length(column).cast("bigint")


def topic_scan_from_tail(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Return the activity messages received by a consumer that subscribes at ``subscribed_at``."""
    run = Run.scratch(spark, "tail")
    topic = Dataset(spark, data_dir).topic("activity_topic", subscribed_at)
    size_columns = {
        "key_bytes": _byte_length("msg_key"),
        "value_bytes": _byte_length("msg_value"),
    }
    messages_df = topic.stream_from_tail(run.path("start")).withColumns(size_columns)
    sink = FileSink(
        spark,
        run.path("out"),
        f"{MESSAGE_POSITION_SCHEMA}, key_bytes bigint, value_bytes bigint",
    )
    sink.start(messages_df, run).awaitTermination()
    return sink.read()


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag (unread message count) per partition."""
    dataset = Dataset(spark, data_dir)
    offsets_df = materialize(
        get_committed_offsets(dataset.table("group_offsets")), "positions"
    )
    return consumer_lag(broadcast_if_small(offsets_df), read_all(dataset.topics()))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, skew and offset gaps of every topic partition."""
    return partition_health(read_all(Dataset(spark, data_dir).topics()))


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that account for at least 1% of their topic's messages."""
    hot_key_dfs = (
        find_hot_keys(topic.read()) for topic in Dataset(spark, data_dir).topics()
    )
    return reduce(DataFrame.unionByName, hot_key_dfs)
