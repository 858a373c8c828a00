"""Shared test helpers."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import MESSAGE_SCHEMA, to_struct_type
from millrace.sources.dataset import SALES_TOPIC, TABLE_SCHEMAS, TOPICS
from millrace.sources.files import read_parquet_stream
from millrace.sources.topics import BEFORE_FIRST_MESSAGE, ParquetTopic

START = datetime(2024, 1, 1)


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    schema = to_arrow_schema(to_struct_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_struct_type(schema))


def make_message(offset, value, at=None, partition=0):
    """Build a topic row. Dicts are serialized as JSON; by default messages arrive one per second."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    return (
        offset,
        partition,
        timestamp_at(offset if at is None else at),
        None,
        payload_bytes,
    )


def make_messages_df(spark, values):
    return make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )


def change(op, before=None, after=None, **envelope):
    """Build a CDC envelope. Each row image is an (id, name, email) tuple or any JSON value."""

    def to_row_image(row):
        return (
            dict(zip(("id", "name", "email"), row)) if isinstance(row, tuple) else row
        )

    return {
        "op": op,
        "before": to_row_image(before),
        "after": to_row_image(after),
        **envelope,
    }


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in (*TOPICS, SALES_TOPIC, *TABLE_SCHEMAS):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(df, relation):
    """Assert that a DataFrame matches a DuckDB relation in column names, types and unordered rows."""
    actual = df.toArrow()
    expected = relation.to_arrow_table()
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def _to_multiset(table):
    def normalize(value):
        return f"{value:.12g}" if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


class ParquetTestSource:
    """A directory-backed streaming source. Each `deliver` call adds one Parquet file."""

    def __init__(self, spark, folder, schema=MESSAGE_SCHEMA):
        self.spark = spark
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.schema = schema

    def deliver(self, rows):
        staging_path = self.folder.with_name("draft")
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        file_number = len(list(self.folder.iterdir())) + 1
        # Spark's file source processes files in modification-time order.
        os.utime(staging_path, (file_number, file_number))
        staging_path.rename(self.folder / f"{file_number}.parquet")

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), self.schema)

    def topic(self, name="topic", subscribed_at=BEFORE_FIRST_MESSAGE):
        return ParquetTopic(self.spark, name, str(self.folder), subscribed_at)


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(run.path("checkpoint/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    tracker = spark_env.mapOutputTracker()
    shuffle_statuses = tracker.shuffleStatuses().values().toList().iterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(spark_env.executorId())
    tracker.incrementEpoch()
