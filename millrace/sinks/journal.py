"""A keyed table that also logs the state of the changed rows after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.schemas import merge_schemas
from millrace.sinks.keyed import KeyedTable, KeyedTarget
from millrace.sinks.logs import BatchLog
from millrace.streaming.run import parse_batch_id


class JournaledTable(KeyedTarget):
    """Table wrapper that appends the current row of each changed key to ``journal`` after a merge.

    ``batch_no`` starts at 1. Keys missing from the table have ``is_live`` false and null values.
    """

    def __init__(self, table: KeyedTable, journal_path: str) -> None:
        self.schema = table.schema
        self.keys = table.keys
        self._table = table
        key_schema = StructType([table.schema[name] for name in table.keys])
        journal_schema = merge_schemas(
            ["batch_no bigint", key_schema, "is_live boolean", table.schema]
        )
        self.journal = BatchLog(table.spark, journal_path, journal_schema)

    def prepare(self) -> None:
        self._table.prepare()

    def merge(self, changes_df: DataFrame, label: str) -> None:
        self._table.merge(changes_df, label)
        current_df = self._table.look_up(changes_df).withColumn("is_live", lit(True))
        batch_no = lit(parse_batch_id(label) + 1).cast("long").alias("batch_no")
        entries_df = changes_df.select(batch_no, *self.keys).join(
            current_df, list(self.keys), "left"
        )
        self.journal.append(entries_df.fillna({"is_live": False}), label)

    def read(self) -> DataFrame:
        return self._table.read()
