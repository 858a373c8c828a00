"""A directory containing the standard tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.sources.files import (
    get_max_batch_bytes,
    read_parquet_stream,
    read_parquet_table,
    write_sorted_copy,
)
from millrace.sources.topics import BEFORE_FIRST_MESSAGE, ParquetTopic

TOPICS = ("activity_topic", "user_topic", "cdc_topic")
SALES_TOPIC = "txn_topic"
TABLE_SCHEMAS = {
    "behavior_log": f"{schemas.BEHAVIOR_SCHEMA}, arrived_at timestamp_ntz",
    "member_dump": f"{schemas.MEMBER_SCHEMA}, dumped_at timestamp_ntz",
    "user_target": schemas.AUDITED_USER_SCHEMA,
    "group_offsets": schemas.GROUP_OFFSET_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` with their declared schemas, as batches, streams or topics."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, time_column: str) -> DataFrame:
        """Stream a table in size-limited micro-batches ordered by ``time_column``."""
        path = write_sorted_copy(
            self.spark, self.path(name), TABLE_SCHEMAS[name], [time_column]
        )
        max_bytes = get_max_batch_bytes(self.spark)
        return read_parquet_stream(
            self.spark, path, TABLE_SCHEMAS[name], maxBytesPerTrigger=str(max_bytes)
        )

    def topic(
        self, name: str, subscribed_at: datetime = BEFORE_FIRST_MESSAGE
    ) -> ParquetTopic:
        """Return a stored topic, by default as if subscribed to before its first message."""
        return ParquetTopic(self.spark, name, self.path(name), subscribed_at)

    def ordered_topic(self, name: str) -> ParquetTopic:
        """Return a copy of a stored topic whose size-limited micro-batches follow arrival order."""
        path = write_sorted_copy(
            self.spark, self.path(name), schemas.MESSAGE_SCHEMA, schemas.ARRIVAL_ORDER
        )
        return replace(self.topic(name), path=path, keeps_order=True)

    def topics(self) -> list[ParquetTopic]:
        return [self.topic(name) for name in TOPICS]
