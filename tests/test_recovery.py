"""Test that job results are independent of batching, restarts and failures.

Each job receives the edge-case tables in three batches, split between tied rows, and is restarted
for each batch. In the second batch, a failure is injected after every committed write. In the
third, all cached and shuffle data is dropped before every write. For jobs where Spark or a database
handles the commit, the second batch is replayed instead.
"""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from millrace.functions.columns import flatten
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA, WINDOW_TRAFFIC_SCHEMA
from millrace.plans import scratch
from millrace.schemas import (
    AUDITED_USER_SCHEMA,
    MEMBER_SCHEMA,
    MESSAGE_SCHEMA,
    SALES_TABLE_SCHEMAS,
)
from millrace.sinks.commits import CommitFolder
from millrace.sinks.console import ConsoleSink
from millrace.sinks.files import FileSink
from millrace.sinks.keyed import KeyedTable, Upkeep
from millrace.sinks.logs import BatchLog
from millrace.sinks.routed import RoutedReplicas
from millrace.sources.dataset import TABLE_SCHEMAS, Dataset
from millrace.streaming import behavior, changes, replicas, traffic
from millrace.streaming.run import Pace
from millrace.streaming.transactions import (
    TransactionalReplica,
    start_transactional_replica,
)
from millrace.streaming.wide_table import WIDE_KEY, WIDE_LINES_SCHEMA, start_wide_lines
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    ParquetTestSource,
    assert_same_rows,
    simulate_executor_loss,
    delete_last_commit,
)

ROWS = generate_edge_case_tables()
ROWS["behavior_log"].sort(key=lambda event: event[4] or event[5])


@pytest.fixture
def ordeal(spark, run, tmp_path, monkeypatch):
    """Return a helper that runs ``job(source, run)`` over three batches with fault injection."""
    original_commit = CommitFolder.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("failure made up for the test")

    def commit_after_executor_loss(*args):
        simulate_executor_loss(spark)
        original_commit(*args)

    def query_succeeds(query):
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "failure made up for the test" in str(error)
            return False
        return True

    def run_with_faults(table, job, shuffled=False):
        parquet_source = ParquetTestSource(
            spark, tmp_path, TABLE_SCHEMAS.get(table, MESSAGE_SCHEMA)
        )
        source = (
            parquet_source.stream()
            if table in TABLE_SCHEMAS
            else parquet_source.topic(table)
        )
        rows = (
            random.Random(1).sample(ROWS[table], len(ROWS[table]))
            if shuffled
            else ROWS[table]
        )
        parquet_source.deliver(rows[: len(rows) // 3])
        job(source, run).awaitTermination()

        parquet_source.deliver(rows[len(rows) // 3 : -12])
        failures = 0
        with monkeypatch.context() as patch:
            patch.setattr(CommitFolder, "commit", commit_and_fail)
            while not query_succeeds(job(source, run)):
                failures += 1
                assert failures < 10, "a write is being repeated"
        if not failures:
            delete_last_commit(run)

        parquet_source.deliver(rows[-12:])
        monkeypatch.setattr(CommitFolder, "commit", commit_after_executor_loss)
        job(source, replace(run, pace=Pace.DRAIN)).awaitTermination()

    return run_with_faults


def keyed_table_factory(*keys):
    return lambda spark, path, schema: KeyedTable(spark, path, schema, keys)


def tidy_table(spark, path, schema):
    return KeyedTable(spark, path, schema, upkeep=Upkeep(max_deltas=1))


def start_example_replica(topic, table, run):
    return replicas.start_filtered_replica(
        topic, table, run, col("email").endswith(".example")
    )


JOBS = {
    "activity_topic": [
        (
            traffic.start_sliding_traffic,
            FileSink,
            WINDOW_TRAFFIC_SCHEMA,
            "traffic/sliding_traffic",
        ),
        (traffic.start_sessions, FileSink, traffic.SESSIONS_SCHEMA, "traffic/sessions"),
        (
            traffic.start_top_users,
            BatchLog,
            traffic.TOP_USERS_SCHEMA,
            "traffic/top_users",
        ),
        (
            traffic.start_day_totals,
            BatchLog,
            traffic.DAY_TOTALS_SCHEMA,
            "traffic/day_totals",
        ),
        (traffic.start_spike_alerts, BatchLog, traffic.SPIKES_SCHEMA, "traffic/spikes"),
        (
            traffic.start_retry_filter,
            BatchLog,
            traffic.ACTIVITY_RECORDS_SCHEMA,
            "traffic/activity_without_retries",
        ),
    ],
    "behavior_log": [
        (
            behavior.start_trending_items,
            BatchLog,
            behavior.TRENDING_ITEMS_SCHEMA,
            "behavior/trending_items",
        ),
        (
            behavior.start_cart_alerts,
            BatchLog,
            behavior.ABANDONED_CARTS_SCHEMA,
            "behavior/abandoned_carts",
        ),
        (
            behavior.start_purchase_attribution,
            BatchLog,
            behavior.ATTRIBUTED_PURCHASES_SCHEMA,
            "behavior/attributed_purchases",
        ),
    ],
    "cdc_topic": [
        (
            changes.start_throughput,
            FileSink,
            changes.THROUGHPUT_SCHEMA,
            "changes/minute_throughput",
        ),
        (
            changes.start_hourly_loads,
            changes.hourly_loads_at,
            MEMBER_SCHEMA,
            "changes/hourly_loads",
        ),
        (
            replicas.start_routed_replicas,
            RoutedReplicas,
            MEMBER_SCHEMA,
            "replicas/state_per_source",
        ),
        (
            start_example_replica,
            tidy_table,
            "id bigint, email string",
            "replicas/filtered_state",
        ),
        (
            changes.start_normalized_changelog,
            BatchLog,
            f"{changes.CHANGELOG_COLUMNS}, {MEMBER_SCHEMA}",
            "changes/normalized_changelog",
        ),
        (
            changes.start_version_history,
            keyed_table_factory("id", "version_no"),
            f"{MEMBER_SCHEMA}, {changes.HISTORY_COLUMNS}",
            "changes/version_history",
        ),
        (
            changes.start_domain_counts,
            keyed_table_factory("email_domain"),
            changes.DOMAIN_COUNTS_SCHEMA,
            "changes/domain_counts",
        ),
        (
            replicas.start_soft_delete_replica,
            KeyedTable,
            f"{MEMBER_SCHEMA}, {replicas.SOFT_DELETE_COLUMNS}",
            "replicas/soft_deleted_state",
        ),
    ],
}


@pytest.mark.parametrize(
    ("table", "start", "make_target", "schema", "statement"),
    [
        pytest.param(table, *job, id=job[0].__name__)
        for table in JOBS
        for job in JOBS[table]
    ],
)
def test_job_recovers_from_failures(
    spark,
    ordeal,
    tmp_path,
    odd_dir,
    expected,
    table,
    start,
    make_target,
    schema,
    statement,
):
    def open_target():
        return make_target(spark, str(tmp_path / "out"), schema)

    ordeal(table, lambda source, run: start(source, open_target(), run))
    expected_rows = expected(statement, odd_dir)
    assert len(expected_rows) > 0
    assert_same_rows(open_target().read().select(*expected_rows.columns), expected_rows)


def test_event_counts_recover_from_failures(spark, ordeal, tmp_path, odd_dir, expected):
    console = ConsoleSink(
        BatchLog(spark, str(tmp_path / "out"), behavior.EVENT_COUNTS_SCHEMA)
    )
    ordeal(
        "behavior_log",
        lambda events, run: behavior.start_event_counts(events, console, run),
    )
    assert_same_rows(console.copy.read(), expected("behavior/event_counts", odd_dir))


def test_corrected_counts_recover_from_failures(
    spark, ordeal, tmp_path, odd_dir, expected
):
    path = str(tmp_path / "out")
    table = KeyedTable(
        spark, path, behavior.CATEGORY_COUNTS_SCHEMA, behavior.CATEGORY_MINUTE_KEYS
    )
    ordeal(
        "behavior_log",
        lambda events, run: behavior.start_corrected_counts(events, table, run),
    )
    assert_same_rows(table.read(), expected("behavior/category_counts", odd_dir))


def test_replica_handles_out_of_order_messages(spark, ordeal, odd_dir, expected):
    table = scratch.scratch_warehouse_table(spark, MEMBER_SCHEMA)

    def start_job(topic, run):
        return replicas.start_replica(topic, [table], run, "group")

    ordeal("cdc_topic", start_job, shuffled=True)
    assert_same_rows(table.read(), expected("replicas/final_state", odd_dir))


def test_commit_ordered_replica_recovers_from_failures(
    spark, ordeal, tmp_path, odd_dir, expected
):
    table = KeyedTable(
        spark,
        str(tmp_path / "out"),
        f"{MEMBER_SCHEMA}, {replicas.COMMIT_ORDER_COLUMNS}",
    )
    ordeal(
        "cdc_topic",
        lambda topic, run: replicas.start_commit_ordered_replica(topic, table, run),
    )
    expected_rows = expected("replicas/state_by_commit_time", odd_dir)
    assert_same_rows(replicas.read_live_rows(table), expected_rows)


def test_replica_from_dump_recovers_from_failures(
    spark, ordeal, tmp_path, odd_dir, expected
):
    table = KeyedTable(spark, str(tmp_path / "out"), MEMBER_SCHEMA)
    dump_df = Dataset(spark, odd_dir).table("member_dump")

    def start_job(topic, run):
        return replicas.start_replica_from_dump(topic, table, run, dump_df, "members")

    ordeal("cdc_topic", start_job)
    assert_same_rows(table.read(), expected("replicas/state_from_dump", odd_dir))
    assert [version.label for version in table.versions()].count("dump") == 1


def test_transactional_replica_recovers_from_failures(
    spark, ordeal, tmp_path, odd_dir, expected
):
    replica = TransactionalReplica(spark, str(tmp_path / "out"), SALES_TABLE_SCHEMAS)
    ordeal(
        "txn_topic", lambda topic, run: start_transactional_replica(topic, replica, run)
    )
    expected_rows = expected("sales/committed_sales", odd_dir)
    assert_same_rows(replica.read().select(*expected_rows.columns), expected_rows)


@pytest.mark.parametrize("delivered", ["txn_topic", "cdc_topic"])
def test_wide_table_recovers_from_failures(
    spark, ordeal, tmp_path, odd_dir, expected, delivered
):
    wide_table = KeyedTable(spark, str(tmp_path / "out"), WIDE_LINES_SCHEMA, WIDE_KEY)
    full_topics = {
        name: Dataset(spark, odd_dir).topic(name) for name in ("txn_topic", "cdc_topic")
    }

    def start_job(topic, run):
        return start_wide_lines(
            *{**full_topics, delivered: topic}.values(), wide_table, run
        )

    ordeal(delivered, start_job, shuffled=True)
    assert_same_rows(wide_table.read(), expected("sales/wide_lines", odd_dir))
