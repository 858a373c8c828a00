"""Tests for topic readers, their starting offsets and the synthetic data generator."""

import json
from dataclasses import replace
from datetime import UTC

import pytest
from pyspark.sql.functions import length, lit
from millrace.plans.behavior import GENERATOR_START, synthetic_behavior_source
from millrace.schemas import (
    BEHAVIOR_SCHEMA,
    GROUP_OFFSET_SCHEMA,
    MESSAGE_ID_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
)
from millrace.sinks.files import FileSink
from millrace.sources.dataset import Dataset
from millrace.sources.generator import BehaviorGenerator
from millrace.sources.topics import KafkaTopic, from_kafka
from tests.support import (
    START,
    ParquetTestSource,
    make_df,
    make_message,
    collect_sorted,
    timestamp_at,
)


def test_tail_offsets_are_pinned_on_first_start(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path)
    sink = FileSink(spark, run.path("out"), MESSAGE_POSITION_SCHEMA)
    topic = source.topic(subscribed_at=None)
    for batch in (
        [make_message(5, "old")],
        [make_message(9, "new"), make_message(0, "new", partition=1)],
    ):
        source.deliver(batch)
        sink.start(topic.stream_from_tail(run.path("start")), run).awaitTermination()
    assert collect_sorted(sink.read(), *MESSAGE_ID_COLUMNS) == [(0, 9), (1, 0)]


def test_kafka_reader_options(spark):
    topic = KafkaTopic(spark, "changes", "broker.example:9092", {"minPartitions": "64"})
    assert topic.reader_options("earliest", "replica") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "changes",
        "startingOffsets": "earliest",
        "kafka.group.id": "replica",
        "maxOffsetsPerTrigger": str(2_000_000 * spark.sparkContext.defaultParallelism),
        "minPartitions": "64",
    }
    assert "maxOffsetsPerTrigger" not in topic.in_order().reader_options("latest")
    assert replace(topic, keeps_order=True).in_order().bounded
    assert "kafka.group.id" not in topic.reader_options("latest")


def test_kafka_starts_from_committed_offsets_or_earliest(spark):
    topic = KafkaTopic(spark, "changes", "broker.example:9092", partition_count=2)
    offsets_df = make_df(spark, [(1, 2**40)], "partition_no bigint, next_offset bigint")
    assert json.loads(topic.starting_offsets(offsets_df)) == {
        "changes": {"0": -2, "1": 2**40}
    }


def test_from_kafka_matches_stored_message_format(spark, tmp_path):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = make_df(spark, [(None, b"{}", "topic", 2, 5)], schema)
    kafka_df = kafka_df.withColumn(
        "timestamp", lit(timestamp_at(5).replace(tzinfo=UTC))
    )
    source = ParquetTestSource(spark, tmp_path)
    source.deliver([make_message(5, {}, partition=2)])
    assert from_kafka(kafka_df).dtypes == source.topic().read().dtypes
    assert collect_sorted(from_kafka(kafka_df)) == collect_sorted(source.topic().read())


def test_generated_fields_are_uniform_and_independent(spark, larger_data_dir):
    pdf = (
        synthetic_behavior_source(spark, larger_data_dir)
        .toPandas()
        .sort_values("row_no")
    )
    row_count = Dataset(spark, larger_data_dir).table("behavior_log").count()
    assert list(pdf.row_no) == list(range(row_count))
    assert list((pdf.ts - GENERATOR_START).dt.total_seconds()) == list(range(row_count))
    assert set(pdf.item_id) == set(range(1, 1001))
    expected_pairs = {
        (user, category) for user in range(1, 101) for category in range(1, 11)
    }
    assert set(zip(pdf.user_id, pdf.category_id, strict=True)) == expected_pairs
    assert pdf.category_id.value_counts(normalize=True).between(0.08, 0.12).all()
    assert set(pdf.behavior.str.len()) == {10}


def test_generator_respects_config_regardless_of_batching(spark, run):
    generator = BehaviorGenerator(4, {"user_id": (-1, 0)}, behavior_length=70, seed=5)

    def generate(num_batches):
        isolated_run = replace(run, folder=run.path(str(num_batches)))
        sink = FileSink(
            spark, isolated_run.path("out"), f"row_no bigint, {BEHAVIOR_SCHEMA}"
        )
        for _ in range(num_batches):
            sink.start(
                generator.unpaced(spark, START, 12 // num_batches), isolated_run
            ).awaitTermination()
        return sink.read()

    df = generate(1)
    assert collect_sorted(df) == collect_sorted(generate(3))
    assert set(collect_sorted(df, "user_id", length("behavior"))) == {(-1, 70), (0, 70)}
    assert collect_sorted(df, "ts") == [(timestamp_at(n / 4),) for n in range(12)]


def test_generator_rejects_empty_range():
    with pytest.raises(ValueError, match="empty"):
        BehaviorGenerator(ranges={"item_id": (2, 1)})
