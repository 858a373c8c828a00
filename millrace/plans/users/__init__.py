"""Plans for the topic of user save events and the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from millrace.functions.columns import flatten
from millrace.operators.audits import field_quality
from millrace.operators.decode import decode_changes, decode_records
from millrace.operators.groups import latest_per_key
from millrace.operators.identity import identity_clusters
from millrace.plans.scratch import scratch_database_table, scratch_table_name
from millrace.schemas import (
    AUDITED_USER_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    PRIMARY_KEY,
    USER_SCHEMA,
)
from millrace.sinks.logs import BatchLog
from millrace.sources.dataset import Dataset
from millrace.streaming.run import Run

_VALUE_COLUMNS = ("username", "email", "created_at")


def _read_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(
        Dataset(spark, data_dir).topic("user_topic").read(), USER_SCHEMA
    )


def user_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the user messages."""
    return _read_user_records(spark, data_dir).drop("arrived_at")


def latest_user_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest record, its partition and offset, and the user's record count."""
    records_df = _read_user_records(spark, data_dir).dropna(subset="id")
    latest_df = latest_per_key(records_df, PRIMARY_KEY, record_count=count("*"))
    return latest_df.select(
        "id", *_VALUE_COLUMNS, *MESSAGE_ID_COLUMNS, "arrived_at", "record_count"
    )


def user_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient decoding turned into nulls, by hour, field and cause."""
    return field_quality(
        Dataset(spark, data_dir).topic("user_topic").read(), USER_SCHEMA
    )


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked by shared email addresses."""
    return identity_clusters(_read_user_records(spark, data_dir))
