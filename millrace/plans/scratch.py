"""Helpers that create empty scratch targets for plans to write to."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.schemas import PRIMARY_KEY, Schema
from millrace.session import is_single_jvm
from millrace.sinks.catalog import Catalog, TableName
from millrace.sinks.database import Database, DatabaseTable
from millrace.sinks.warehouse import LoadFolder
from millrace.workspace import new_scratch_path

URL_SETTING = "spark.millrace.jdbc.url"
USER_SETTING = "spark.millrace.jdbc.user"
PASSWORD_SETTING = "spark.millrace.jdbc.password"

_EMBEDDED_URL = "jdbc:derby:memory:millrace;create=true"


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_table_name(spark: SparkSession, name: str) -> TableName:
    """Return a table name in a new session catalog database under the shared scratch directory."""
    return Catalog(spark, new_scratch_path(spark, "lake")).table(
        _unique_name("millrace"), name
    )


def scratch_warehouse_table(spark: SparkSession, schema: Schema) -> LoadFolder:
    table = LoadFolder(spark, new_scratch_path(spark, "warehouse"), schema)
    table.create()
    return table


def scratch_database(spark: SparkSession) -> Database:
    """Return the JDBC database from the session config, falling back to Spark's embedded Derby.

    Derby runs in-process, so it only works for sessions whose tasks all run in the driver JVM.
    """
    url, user, password = (
        spark.conf.get(setting, None)
        for setting in (URL_SETTING, USER_SETTING, PASSWORD_SETTING)
    )
    if url:
        return Database(spark, url, user, password)
    if not is_single_jvm(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, _EMBEDDED_URL)


def scratch_database_table(
    spark: SparkSession, name: str, schema: Schema, keys: Sequence[str] = PRIMARY_KEY
) -> DatabaseTable:
    table = DatabaseTable(scratch_database(spark), _unique_name(name), schema, keys)
    table.database.create_table(table.name, schema, keys)
    return table
