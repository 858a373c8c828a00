"""Tests for file-backed sinks: what they write to storage and what is visible to readers."""

import json
import random
import re
import shutil
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from millrace import maintenance
from millrace.cli import settings
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA
from millrace.schemas import MESSAGE_SCHEMA
from millrace.sinks.files import FileSink, RollingJsonFolder
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.logs import RecentRowStore
from millrace.sinks.routed import RoutedReplicas
from millrace.sinks.snapshots import SnapshotTable
from millrace.streaming.replicas import start_replica
from millrace.streaming.run import Pace, running
from millrace.streaming.traffic import start_minute_traffic
from tests.support import (
    ParquetTestSource,
    make_df,
    make_message,
    collect_sorted,
    timestamp_at,
)

ROW_SCHEMA = "id bigint, name string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, removed boolean"


def list_part_files(directory):
    return set(directory.rglob("part-*"))


def make_minute_messages(spark, *minutes):
    rows = [
        make_message(n, {"username": "a"}, at=60 * minute)
        for n, minute in enumerate(minutes)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def test_merge_writes_only_changed_rows_and_omits_deleted_values(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA)
    table.merge(
        make_df(spark, [(key, "old", False) for key in range(50)], CHANGE_SCHEMA),
        "first",
    )
    existing_files = list_part_files(tmp_path)
    table.merge(
        make_df(spark, [(1, "new", False), (2, "private", True)], CHANGE_SCHEMA),
        "second",
    )
    added_df = spark.read.parquet(*map(str, list_part_files(tmp_path) - existing_files))
    assert collect_sorted(added_df, "id", "name") == [(1, "new"), (2, None)]
    assert collect_sorted(table.look_up(spark.range(3))) == [(0, "old"), (1, "new")]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2), "good")
    failing_col = when(col("id") == 99, raise_error("made up")).otherwise(col("id"))
    with pytest.raises(Exception, match="made up"):
        table.replace(spark.range(100).select(failing_col.alias("id")), "bad")
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_expires_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(
        spark.range(1), "inherited"
    )
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for label in ("own", "newest"):
        table.replace(spark.range(1), label)
    assert table.expire() == [table.versions()[0].path]
    assert [version.label for version in table.versions()] == ["inherited", "newest"]


def test_reading_a_route_does_not_scan_other_partitions(spark, tmp_path):
    replicas = RoutedReplicas(spark, str(tmp_path), ROW_SCHEMA)
    routes = [
        ("shop", "members"),
        ("shop", None),
        ("shop", ""),
        (None, "shop"),
        ("x/" * 300, "é"),
    ]
    schema = f"source_db string, source_table string, {CHANGE_SCHEMA}"
    replicas.merge(
        make_df(spark, [(*route, 1, str(route), False) for route in routes], schema),
        "a",
    )
    for file in tmp_path.glob("*/*/route=shop.members-*/part-*"):
        file.write_text("corrupted on purpose: no other route may open this file")
    for route in routes[1:]:
        assert collect_sorted(replicas.replica(*route)) == [(1, str(route))]


def test_recent_row_store_evicts_expired_rows_and_files(spark, tmp_path):
    store = RecentRowStore(
        spark, str(tmp_path), "at timestamp_ntz", "at", timedelta(seconds=10)
    )
    for at in (0, 10, 20):
        df = make_df(
            spark, [(timestamp_at(at - 1),), (timestamp_at(at),)], store.schema
        )
        store.add(df, timestamp_at(at), f"b{at}")
    assert collect_sorted(store.read()) == [
        (timestamp_at(10),),
        (timestamp_at(19),),
        (timestamp_at(20),),
    ]
    assert len(list(tmp_path.iterdir())) == 2


def test_erase_rows_purges_data_files_and_is_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    table.replace(
        make_df(
            spark, [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (1, "d")], ROW_SCHEMA
        ),
        "copy",
    )
    for _ in range(2):
        assert maintenance.erase_rows(table, spark.range(1)) == []
        stored_df = spark.read.parquet(*map(str, list_part_files(tmp_path)))
        assert collect_sorted(stored_df) == [(None, "c"), (1, "d"), (1, "d")]
        assert [version.number for version in table.versions()] == [2]


def test_json_sink_writes_sql_timestamps_and_rejects_different_checkpoint(
    spark, run, tmp_path
):
    source = ParquetTestSource(spark, tmp_path)
    source.deliver([make_message(0, {})])
    sink = FileSink(spark, str(tmp_path / "out"), AUDITED_TRAFFIC_SCHEMA, "json")
    start_minute_traffic(
        source.topic(), sink, replace(run, pace=Pace.DRAIN)
    ).awaitTermination()
    record = json.loads(
        "".join(file.read_text() for file in (tmp_path / "out").glob("part-*"))
    )
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", record.pop("created_at")
    )
    assert record == {
        "window_start": "2024-01-01 00:00:00.000",
        "window_end": "2024-01-01 00:01:00.000",
        "record_count": 1,
        "unique_users": 0,
    }
    with pytest.raises(ValueError, match="another checkpoint"):
        start_minute_traffic(
            source.topic(), sink, replace(run, folder=run.path("fresh"))
        )


def test_json_files_roll_on_window_close_and_new_run_appends(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path)
    output_dir = tmp_path / "out"
    sink = RollingJsonFolder(spark, str(output_dir), AUDITED_TRAFFIC_SCHEMA)
    continuous = Pace.CONTINUOUS
    with running(
        start_minute_traffic(source.topic(), sink, replace(run, pace=continuous))
    ) as query:
        for at, expected_file_count in [(0, 0), (30, 0), (60, 1), (61, 1), (120, 2)]:
            source.deliver([make_message(at, {})])
            query.processAllAvailable()
            assert len(sink.files()) == expected_file_count
    first_run_files = {file: file.read_bytes() for file in output_dir.glob("part-*")}
    assert any(
        b'"window_start":"2024-01-01 00:00:00.000"' in content
        for content in first_run_files.values()
    )
    shutil.copy(
        next(iter(first_run_files)), output_dir / "_drafts" / "part-unfinished.json"
    )

    replay_run = replace(run, folder=run.path("fresh"), pace=Pace.DRAIN)
    start_minute_traffic(source.topic(), sink, replay_run).awaitTermination()
    assert collect_sorted(spark.read.json(str(output_dir)), "record_count") == [
        (1,),
        (2,),
        (2,),
    ]
    assert (
        first_run_files == {file: file.read_bytes() for file in first_run_files}
        and len(sink.files()) == 3
    )


def test_leftover_snapshot_from_previous_run_is_logged_once(spark, tmp_path, caplog):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(2), "earlier")
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert maintenance.erase_rows(table, spark.range(1)) == table.expire() != []
    assert caplog.text.count("snapshot-earlier is from an earlier run") == 1
