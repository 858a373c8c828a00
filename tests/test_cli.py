"""CLI tests, run in-process on the shared test Spark session."""

import pyarrow.parquet as pq
import pytest

from millrace.cli import build_parser, main
from millrace.cli.commands import COMMANDS
from millrace.maintenance import open_daily_traffic_table
from millrace.plans import scratch
from millrace.schemas import AUDITED_USER_SCHEMA, MEMBER_SCHEMA
from millrace.sources.topics import ParquetTopic
from millrace.streaming.transactions import TransactionalReplica
from tests.support import (
    ParquetTestSource,
    make_arrow_table,
    change,
    make_message,
    collect_sorted,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetTestSource(spark, tmp_path)


@pytest.fixture
def job(inbox, tmp_path):
    """Return a function that runs a CLI job on the test source and returns its exit code."""

    def run_job(command, mode="catch-up"):
        common_args = f"--topic t --topic-path {inbox.folder} --checkpoint {tmp_path}/run --pace {mode}"
        return main(f"{command} {common_args}".split())

    return run_job


@pytest.fixture
def lake(tmp_path):
    return (
        f"--lake-path {tmp_path}/lake --lake-database {tmp_path.name} --lake-table rows"
    )


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name != "behavior-counts"]
)
def test_missing_required_args_return_exit_code_1(name, capsys):
    assert main([name]) == 1
    assert "required" in capsys.readouterr().err
    assert main([name, "--help"]) == 0


def test_behavior_counts_has_no_required_args(spark):
    assert build_parser().parse_args(["behavior-counts"]).rows_per_second == 1
    assert main(["behavior-counts", "--pace", "catch-up"]) == 0


def test_job_failure_returns_exit_code_1(job, tmp_path, caplog):
    assert job(f"replica-to-warehouse --load-folder {tmp_path}/missing") == 1
    assert "does not exist" in caplog.text
    assert job(f"traffic-to-json --output {tmp_path}/out --clock wall") == 1
    assert "needs a continuous run" in caplog.text


def test_traffic_starts_at_latest_offset_and_backfill_adds_earlier_windows(
    spark, job, inbox, lake, tmp_path
):
    inbox.deliver([make_message(0, {"username": "early"})])
    assert job(f"traffic-to-lake {lake}") == 0
    inbox.deliver(
        [make_message(60, {"username": "a"}), make_message(61, {"username": "b"})]
    )
    assert job(f"traffic-to-lake {lake}", mode="drain") == 0
    assert collect_sorted(spark.table(f"{tmp_path.name}.rows"), "unique_users") == [
        (2,)
    ]

    source_args = f"--topic t --topic-path {inbox.folder}"
    time_range_args = "--start 2024-01-01T01:00+01:00 --end 2024-01-01T00:01"
    assert main(f"traffic-backfill {source_args} {lake} {time_range_args}".split()) == 0
    assert collect_sorted(spark.table(f"{tmp_path.name}.rows"), "unique_users") == [
        (1,),
        (2,),
    ]

    assert main(f"traffic-compaction {lake} --output {tmp_path}/daily".split()) == 0
    assert open_daily_traffic_table(spark, f"{tmp_path}/daily").read().count() == 2


def test_rate_limited_drain_emits_all_windows(spark, job, inbox, tmp_path):
    command = (
        f"traffic-to-json --output {tmp_path}/out --source-option maxFilesPerTrigger=1"
    )
    assert job(command) == 0
    for minute in range(3):
        inbox.deliver([make_message(minute, {}, at=60 * minute)])
    assert job(command, mode="drain") == 0
    assert (
        collect_sorted(spark.read.json(f"{tmp_path}/out"), "record_count") == [(1,)] * 3
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [("archive-topic", 3), ("quarantine-changes", 2), ("quarantine-records", 1)],
)
def test_archive_and_quarantine_output_is_readable_as_topic(
    spark, job, inbox, tmp_path, name, kept
):
    rows = [
        make_message(0, "junk"),
        make_message(1, {}),
        make_message(2, change("c", after=(1, "a"))),
    ]
    inbox.deliver(rows)
    assert job(f"{name} --output {tmp_path}/out") == 0
    assert (
        collect_sorted(ParquetTopic(spark, "t", f"{tmp_path}/out").read().drop("topic"))
        == rows[:kept]
    )


def test_users_to_database_reads_args_from_file(spark, job, inbox, tmp_path):
    table = scratch.scratch_database_table(spark, "users", AUDITED_USER_SCHEMA)
    jdbc_args = [f"--jdbc-url={table.database.url}", f"--jdbc-table={table.name}"]
    (tmp_path / "target").write_text("\n".join(jdbc_args))
    for key in (1, 2):
        inbox.deliver([make_message(key, {"id": key, "username": "a"})])
        assert job(f"users-to-database @{tmp_path}/target") == 0
    assert collect_sorted(table.read(), "id", "username") == [(2, "a")]


def test_compaction_prints_directories_from_previous_runs(
    spark, job, inbox, lake, tmp_path, capsys
):
    for offset, name in ((1, "first"), (2, "newer"), (0, "overtaken")):
        inbox.deliver([make_message(offset, change("c", after=(1, name)))])
        assert job(f"replica-to-lake {lake}") == 0
    assert main(f"replica-compaction {lake}".split()) == 0
    assert len(capsys.readouterr().out.split()) == 2
    assert collect_sorted(spark.table(f"{tmp_path.name}.rows"), "id", "name") == [
        (1, "newer")
    ]


def test_repairs_lake_replica_from_export(spark, job, inbox, lake, tmp_path):
    inbox.deliver([make_message(0, change("c", after=(1, "surplus")))])
    assert job(f"replica-to-lake {lake}") == 0
    pq.write_table(
        make_arrow_table([(2, "missing", None, None)], MEMBER_SCHEMA),
        tmp_path / "export",
    )
    repair_command = f"replica-repair {lake} --export {tmp_path}/export --checkpoint {tmp_path}/repair"
    assert main(repair_command.split()) == 0
    assert collect_sorted(spark.table(f"{tmp_path.name}.rows"), "id", "name") == [
        (2, "missing")
    ]


def test_sales_jobs_write_wide_table_and_transactional_replica(
    spark, job, inbox, lake, tmp_path
):
    row = {"id": 1, "order_id": 1, "member_id": 1, "name": "a"}
    sources = [{"table": name} for name in ("order_lines", "orders", "members")]
    inbox.deliver(
        [
            make_message(n, change("c", after=row, source=s))
            for n, s in enumerate(sources)
        ]
    )
    assert job(f"wide-lines-to-lake {lake} --members-topic {inbox.folder}") == 0
    assert collect_sorted(
        spark.table(f"{tmp_path.name}.rows"), "line_id", "member_name"
    ) == [(1, "a")]

    run_args = f"--topic t --topic-path {inbox.folder} --checkpoint {tmp_path}/second --pace catch-up"
    command = (
        f"transactional-replica {run_args} --output {tmp_path}/out --table".split()
    )
    assert main([*command, "orders=id bigint"]) == 0
    replica = TransactionalReplica(spark, f"{tmp_path}/out", {"orders": "id bigint"})
    assert collect_sorted(replica.read(), "source_table", "id") == [("orders", 1)]


def test_runs_plan_by_name(spark, data_dir, capsys):
    assert (
        main(["run", "behavior.behavior_funnel", "--data", data_dir, "--preview", "5"])
        == 0
    )
    assert "|viewed|carted|bought|" in capsys.readouterr().out
