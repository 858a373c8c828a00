"""Test that backlogs run in bounded micro-batches with unchanged results and bounded per-batch work."""

import json
import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    spark_partition_id,
)

from millrace.operators.timeline import Timeline
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA
from millrace.operators.windows import with_event_time
from millrace.plans import behavior, replicas
from millrace.schemas import ARRIVAL_ORDER, BEHAVIOR_SCHEMA, MESSAGE_SCHEMA
from millrace.sinks.console import print_rows
from millrace.sinks.files import RollingJsonFolder
from millrace.sinks.keyed import BucketSpec, KeyedTable, Upkeep
from millrace.sinks.logs import BatchLog
from millrace.sources.dataset import TABLE_SCHEMAS
from millrace.streaming.lookback import LookbackAnalysis
from millrace.streaming.run import Pace
from millrace.streaming.traffic import start_minute_traffic
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    ParquetTestSource,
    make_arrow_table,
    make_df,
    make_message,
    collect_sorted,
    timestamp_at,
)

# These plans set their own micro-batch boundaries, regardless of the configured limit.
RATE_LIMITED_PLANS = (
    behavior.behavior_counts_late_dropped,
    behavior.category_counts_with_corrections,
    replicas.cdc_backlog_catch_up,
    replicas.cdc_replica_schema_upgrade,
    replicas.replica_lake_maintenance,
)


@pytest.fixture(scope="module")
def shuffled_dir(spark, tmp_path_factory):
    """Return a directory of edge-case tables, each split randomly across five files."""
    output_dir = tmp_path_factory.mktemp("shuffled")
    for name, rows in generate_edge_case_tables().items():
        random.Random(0).shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(5):
            table = make_arrow_table(
                rows[part::5], TABLE_SCHEMAS.get(name, MESSAGE_SCHEMA)
            )
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def test_drain_resumes_from_failed_batch(spark, run, tmp_path, monkeypatch):
    source = ParquetTestSource(spark, tmp_path)
    drain_run = replace(run, pace=Pace.DRAIN)
    for minute in range(5):
        source.deliver([make_message(minute, {}, at=60 * minute)])
    topic = replace(source.topic(), options={"maxFilesPerTrigger": "1"})
    sink = RollingJsonFolder(spark, run.path("out"), AUDITED_TRAFFIC_SCHEMA)
    original_publish = RollingJsonFolder._publish
    publish_attempts = []

    def publish_or_fail(self, staging_path):
        publish_attempts.append(staging_path)
        if len(publish_attempts) == 2:
            raise OSError("failure made up for the test")
        original_publish(self, staging_path)

    monkeypatch.setattr(RollingJsonFolder, "_publish", publish_or_fail)
    with pytest.raises(StreamingQueryException, match="made up"):
        start_minute_traffic(topic, sink, drain_run).awaitTermination()
    assert sink.read().count() == 1
    start_minute_traffic(topic, sink, drain_run).awaitTermination()
    assert collect_sorted(sink.read(), "window_start") == [
        (timestamp_at(60 * n),) for n in range(5)
    ]
    assert (
        publish_attempts[1] == publish_attempts[2]
        and publish_attempts.count(publish_attempts[0]) == 1
    )


def test_prints_every_row_of_a_large_batch(spark, tmp_path):
    print_rows(
        spark.range(1000).withColumn("text", lit("two\nlines")),
        str(tmp_path / "screen"),
    )
    records = map(json.loads, (tmp_path / "screen").read_text().splitlines())
    assert sorted(record["id"] for record in records) == list(range(1000))


@pytest.mark.parametrize("size", [1000, 20_000])
def test_lookup_scan_is_bounded_regardless_of_table_size(spark, tmp_path, size):
    compaction = Upkeep(max_deltas=2, fold_share=100)
    buckets = BucketSpec(rows=500)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n int", upkeep=compaction, buckets=buckets
    )
    for n in range(3):
        changes_df = spark.range(0, size, n + 1).selectExpr(
            "id", f"{n} n", f"id = 4 AND {n} = 1 removed"
        )
        table.merge(changes_df, f"batch{n}")
    table.prepare()
    assert collect_sorted(table.look_up(spark.range(1, 5))) == [(1, 0), (2, 1), (3, 2)]
    assert (
        spark.read.parquet(*table.look_up(spark.range(1)).inputFiles()).count() < 1200
    )


def test_lookup_by_non_key_column_reflects_upserts_and_deletes(spark, tmp_path):
    compaction = Upkeep(max_deltas=2, fold_share=100)
    buckets = BucketSpec(["owner"], rows=5)
    schema = "id bigint, owner bigint"
    table = KeyedTable(spark, str(tmp_path), schema, upkeep=compaction, buckets=buckets)
    table.replace(spark.range(40).selectExpr("id", "id div 4 owner"), "start")
    for label, *values in [
        ("move", 0, 9, False),
        ("delete", 1, 0, True),
        ("add", 50, 0, False),
    ]:
        table.merge(make_df(spark, [values], f"{schema}, removed boolean"), label)
    assert collect_sorted(table.look_up(spark.range(1).toDF("owner")), "id") == [
        (2,),
        (3,),
        (50,),
    ]


def test_lookback_analyzes_only_due_keys(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path, BEHAVIOR_SCHEMA)
    sink = BatchLog(spark, run.path("out"), BEHAVIOR_SCHEMA)
    analyzed_batches = []
    due_at = col("ts") + timedelta(seconds=10)

    def analyze(df):
        analyzed_batches.append(collect_sorted(df, "user_id"))
        return df

    lookback = LookbackAnalysis(
        analyze, timedelta(seconds=10), due_at, array(due_at), ["user_id"]
    )
    for user_id, seconds in [(1, 0), (2, 10), (3, 11)]:
        source.deliver([(user_id, 1, 1, "view", timestamp_at(seconds))])
        lookback.start(
            with_event_time(source.stream(), "ts"), "ts", sink, run
        ).awaitTermination()
    assert analyzed_batches == [[(1,)]] == [collect_sorted(sink.read(), "user_id")]


def test_hot_key_is_distributed_across_partitions(spark, unadapted):
    arrival_expr = "timestampadd(MILLISECOND, id div 3, TIMESTAMP_NTZ '2024-01-01 00:00') arrived_at"
    hot_key_df = spark.range(3000).selectExpr(
        "7 key", arrival_expr, "id % 3 partition_no", "id msg_offset"
    )
    timeline = Timeline.by_arrival(["key"], ARRIVAL_ORDER)
    totals_df = timeline.with_running_total(hot_key_df, lit(1), "total")
    assert totals_df.filter("total != msg_offset + 1").isEmpty()
    assert (
        totals_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )

    constant_arrival_expr = arrival_expr.replace("id div 3", "0")
    same_timestamp_df = spark.range(2**19).selectExpr(
        "7 key", constant_arrival_expr, "0 partition_no", "id msg_offset"
    )
    lagged_df = timeline.with_previous(same_timestamp_df, "msg_offset", "previous")
    is_correct = coalesce("previous", lit(-1)) == col("msg_offset") - 1
    per_partition_df = lagged_df.groupBy(spark_partition_id()).agg(count_if(is_correct))
    partition_counts = [count for _, count in per_partition_df.collect()]
    assert sum(partition_counts) == 2**19 and max(partition_counts) < 0.6 * 2**19
