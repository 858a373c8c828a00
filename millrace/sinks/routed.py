"""One keyed replica per source table, all written in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring,
    to_json,
)
from pyspark.sql.types import StructType

from millrace.schemas import PRIMARY_KEY, SOURCE_COLUMNS, Schema, to_struct_type
from millrace.sinks.keyed import KeyedTable

_MAX_ROUTE_PREFIX_LENGTH = 60


class RoutedReplicas:
    """Stores each (``source_db``, ``source_table``) pair in its own ``route=`` partition.

    A route is created on its first change, and reading it prunes all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = PRIMARY_KEY,
    ) -> None:
        self.schema = to_struct_type(schema)
        self.keys = keys
        routing_schema = to_struct_type(
            "route string, source_db string, source_table string"
        )
        table_schema = StructType([*routing_schema, *self.schema])
        self._table = KeyedTable(
            spark, path, table_schema, ["route", *keys], partition_by=["route"]
        )

    def prepare(self) -> None:
        self._table.prepare()

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply one upsert or delete per source and key."""
        self._table.merge(
            changes.withColumn("route", _route_name(*map(col, SOURCE_COLUMNS))), label
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("route")

    def replica(self, source_db: str | None, source_table: str | None) -> DataFrame:
        """Return the rows of a single source table."""
        route = _route_name(
            lit(source_db).cast("string"), lit(source_table).cast("string")
        )
        return (
            self._table.read().filter(col("route") == route).select(*self.schema.names)
        )


def _route_name(db: Column, table: Column) -> Column:
    """Build a route's partition value. The hash disambiguates null, empty and path-unsafe names."""
    sanitized_name = regexp_replace(concat_ws(".", db, table), r"[^\w.]", "_")
    digest = sha2(to_json(array(db, table)), 256)
    return concat_ws(
        "-", substring(sanitized_name, 1, _MAX_ROUTE_PREFIX_LENGTH), digest
    )
