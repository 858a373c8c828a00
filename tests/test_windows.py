"""Tests for window finalization, watermarks and late data handling."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from millrace import filesystem
from millrace.operators.traffic import AUDITED_TRAFFIC_SCHEMA
from millrace.plans.behavior import behavior_counts_late_dropped
from millrace.schemas import BEHAVIOR_SCHEMA
from millrace.sinks.console import ConsoleSink
from millrace.sinks.files import FileSink
from millrace.sinks.logs import BatchLog
from millrace.sources.dataset import TABLE_SCHEMAS
from millrace.streaming.behavior import EVENT_COUNTS_SCHEMA, start_event_counts
from millrace.streaming.clock import stop_when_idle
from millrace.streaming.run import Pace, running
from millrace.streaming.traffic import (
    SESSIONS_SCHEMA,
    start_minute_traffic,
    start_sessions,
)
from tests.support import (
    ParquetTestSource,
    make_arrow_table,
    make_message,
    collect_sorted,
    timestamp_at,
)


def event(user_id, seconds, category=1):
    return user_id, 1, category, "view", timestamp_at(seconds)


def test_late_rows_are_dropped_only_after_window_closes(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path, BEHAVIOR_SCHEMA)
    console_path = tmp_path / "screen"
    console = ConsoleSink(
        BatchLog(spark, run.path("out"), EVENT_COUNTS_SCHEMA), str(console_path)
    )
    first_window = [
        (1, timestamp_at(0), 2),
        (2, timestamp_at(0), 1),
        (4, timestamp_at(0), 1),
    ]
    batches = [
        (
            [event(1, 1), event(1, 1), event(2, 9.999), event(3, 10), event(9, 13, 6)],
            [],
        ),
        ([event(4, 2)], []),
        ([event(9, 15, category=6)], first_window),
        ([event(5, 3)], first_window),
        (
            [event(9, 100, category=None)],
            sorted([*first_window, (3, timestamp_at(10), 1)]),
        ),
    ]
    continuous_run = replace(run, pace=Pace.CONTINUOUS)
    with running(start_event_counts(source.stream(), console, continuous_run)) as query:
        for events, expected_rows in batches:
            source.deliver(events)
            query.processAllAvailable()
            assert (
                collect_sorted(console.copy.read(), "user_id", "window_start", "cnt")
                == expected_rows
            )
    assert console_path.read_text().count('"behavior":"view"') == 4


@pytest.mark.parametrize("atomic_moves", [True, False])
def test_watermark_persists_across_batches(spark, tmp_path, monkeypatch, atomic_moves):
    monkeypatch.setattr(filesystem, "moves_atomically", lambda *_: atomic_moves)
    arrivals = [
        (event(9, 25, category=6), 0),
        (event(1, 19), 3600),
        (event(2, 20), 7199),
    ]
    behavior_log = make_arrow_table(
        [(*row, timestamp_at(seconds)) for row, seconds in arrivals],
        TABLE_SCHEMAS["behavior_log"],
    )
    pq.write_table(behavior_log, tmp_path / "behavior_log.parquet")
    assert collect_sorted(
        behavior_counts_late_dropped(spark, str(tmp_path)), "user_id"
    ) == [(2,)]


def test_backlog_rows_with_extreme_timestamps_are_not_dropped(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path, BEHAVIOR_SCHEMA)
    sink = FileSink(spark, run.path("out"), EVENT_COUNTS_SCHEMA)
    window_starts = [
        datetime(1969, 12, 31, 23, 59, 40),
        datetime(1970, 1, 1),
        datetime(9999, 12, 31),
    ]
    source.deliver(
        [(1, 1, 1, "view", start + timedelta(seconds=3)) for start in window_starts]
    )
    start_event_counts(
        source.stream(), sink, replace(run, pace=Pace.DRAIN)
    ).awaitTermination()
    assert collect_sorted(sink.read(), "window_start") == [
        (start,) for start in window_starts
    ]


def test_record_at_watermark_extends_session(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path)
    sink = FileSink(spark, run.path("out"), SESSIONS_SCHEMA)
    source.deliver(
        [
            make_message(0, {"username": "a"}, at=0),
            make_message(1, {"username": "b"}, at=1800),
        ]
    )
    start_sessions(source.topic(), sink, run).awaitTermination()
    source.deliver(
        [
            make_message(2, {"username": "a"}, 1800),
            make_message(3, {"username": "a"}, 3600.001),
        ]
    )
    start_sessions(
        source.topic(), sink, replace(run, pace=Pace.DRAIN)
    ).awaitTermination()
    assert collect_sorted(sink.read(), "username", "record_count") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_processing_time_window_closes_while_topic_is_idle(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path)
    sink = FileSink(spark, run.path("out"), AUDITED_TRAFFIC_SCHEMA)
    payloads = [{"username": "a"}, {"username": "a"}, {"username": "b"}, {}, "junk"]
    source.deliver(
        [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    )
    window_size = timedelta(seconds=2)
    continuous_run = replace(run, pace=Pace.CONTINUOUS)
    query = start_minute_traffic(
        source.topic(), sink, continuous_run, wall_clock=True, size=window_size
    )
    stop_when_idle(query, window_size)
    [row] = sink.read().collect()
    assert (row.record_count, row.unique_users) == (4, 2)
    assert row.window_start + window_size == row.window_end <= row.created_at


def test_drained_job_cannot_be_resumed(spark, run, tmp_path):
    topic = ParquetTestSource(spark, tmp_path).topic()
    sink = FileSink(spark, run.path("out"), AUDITED_TRAFFIC_SCHEMA)
    start_minute_traffic(topic, sink, replace(run, pace=Pace.DRAIN)).awaitTermination()
    assert sink.read().isEmpty()
    with pytest.raises(ValueError, match="drained"):
        start_minute_traffic(topic, sink, run)
