import os

import pytest
from pyspark.sql import DataFrameWriter

from millrace.plans.expected import load_expected_sql
from millrace.session import build_session, scoped_settings
from millrace.streaming.run import Pace, Run
from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb

# The tests run thousands of tiny jobs, so compilation, allocation and file creation dominate their
# runtime. Without native libraries, Hadoop spawns a process for each local file and checksum file.
TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with a half-hour offset and DST, to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        **TEST_SPARK_CONF,
    }
    session = build_session("millrace tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def expected():
    """A function that runs a named reference query in DuckDB against a directory of tables."""
    connections = {}

    def run_query(query_name, tables_dir):
        if tables_dir not in connections:
            connections[tables_dir] = connect_duckdb(tables_dir)
        return connections[tables_dir].sql(load_expected_sql(query_name))

    return run_query


@pytest.fixture
def run(spark):
    """A streaming run that stops once caught up. Two state partitions suffice for the test data."""
    run = Run.scratch(spark, "test", Pace.CATCH_UP)
    return run.with_settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def unadapted(spark):
    """Disable AQE and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that the test writes as Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
