"""Streaming jobs on the activity topic. A job's first run starts at the latest offsets."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    at,
    floor_time,
    utc_now,
)
from millrace.operators import traffic
from millrace.operators.changelog import as_upserts
from millrace.operators.decode import decode_records
from millrace.operators.groups import get_column_bounds, latest_per_key, semi_join
from millrace.operators.windows import (
    sessionize,
    window_counts,
    window_distinct_estimates,
)
from millrace.schemas import ACTIVITY_SCHEMA, MESSAGE_POSITION_SCHEMA
from millrace.sinks.files import AppendSink
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.logs import BatchLog, RecentRowStore
from millrace.sources.topics import Topic
from millrace.streaming.clock import by_arrival, with_processing_time
from millrace.streaming.run import CHECKPOINT_INTERVAL, Run
from millrace.workspace import cached

ESTIMATED_TRAFFIC_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, record_count bigint, approx_users bigint"
SESSIONS_SCHEMA = "username string, session_start timestamp_ntz, last_seen_at timestamp_ntz, record_count bigint"
TOP_USERS_SCHEMA = (
    "window_start timestamp_ntz, rank_no int, username string, record_count bigint, "
    "traffic_share double"
)
DAY_TOTALS_SCHEMA = (
    "window_start timestamp_ntz, day_records bigint, day_users bigint, new_users bigint"
)
SPIKES_SCHEMA = "window_start timestamp_ntz, record_count bigint, unique_users bigint, baseline double"
ACTIVITY_RECORDS_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, {ACTIVITY_SCHEMA}"

# Processing time is read once per micro-batch, so the interval must be much shorter than a window.
WALL_CLOCK_INTERVAL = timedelta(seconds=2)


def _stream_records(topic: Topic, run: Run) -> DataFrame:
    return decode_records(topic.stream_from_tail(run.path("start")), ACTIVITY_SCHEMA)


def _stream_records_by_arrival(
    topic: Topic, run: Run, keep: Column | None = None
) -> DataFrame:
    return by_arrival(_stream_records(topic.in_order(), run), run, keep)


def _stream_user_minute_counts(topic: Topic, run: Run) -> DataFrame:
    """Stream the record count per minute and user. Each minute is emitted in a single batch."""
    return window_counts(_stream_records_by_arrival(topic, run), MINUTE, ["username"])


def start_minute_traffic(
    topic: Topic,
    sink: AppendSink,
    run: Run,
    *,
    wall_clock: bool = False,
    size: timedelta = MINUTE,
) -> StreamingQuery:
    """Write record and exact distinct user counts per closed minute, with an audit timestamp.

    Windows use message arrival time, or processing time if ``wall_clock`` is set. Processing-time
    windows also close while the topic is idle.
    """
    timed_records = (
        with_processing_time(_stream_records(topic, run))
        if wall_clock
        else _stream_records_by_arrival(topic, run)
    )
    minute_counts = traffic.window_traffic(timed_records, size).withColumn(
        "created_at", utc_now()
    )
    return sink.start(
        minute_counts, run, WALL_CLOCK_INTERVAL if wall_clock else CHECKPOINT_INTERVAL
    )


def start_sliding_traffic(
    topic: Topic,
    sink: AppendSink,
    run: Run,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Write record and exact distinct user counts per sliding window."""
    windows = traffic.window_traffic(
        _stream_records_by_arrival(topic, run), size, slide
    )
    return sink.start(windows, run)


def start_estimated_traffic(topic: Topic, sink: AppendSink, run: Run) -> StreamingQuery:
    """Write record and approximate distinct user counts, keeping one small sketch per minute."""
    records = _stream_records_by_arrival(topic, run)
    return sink.start(
        window_distinct_estimates(records, MINUTE, "username", "approx_users"), run
    )


def start_sessions(
    topic: Topic, sink: AppendSink, run: Run, gap: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Write each user's sessions as they close. Inactivity of exactly ``gap`` continues a session."""
    # A record exactly at the watermark may still arrive and extend a session that ends there.
    delayed_run = replace(run, disorder=run.disorder + MILLISECOND)
    records = _stream_records_by_arrival(
        topic, delayed_run, keep=col("username").isNotNull()
    )
    return sink.start(sessionize(records, "username", "arrived_at", gap), run)


def start_top_users(
    topic: Topic, output: BatchLog, run: Run, count: int = 3
) -> StreamingQuery:
    """Write the top ``count`` users by record count for each closed minute."""

    def process_batch(user_minute_counts: DataFrame, label: str) -> None:
        output.append(traffic.rank_top_users(user_minute_counts, count), label)

    return run.each_batch(_stream_user_minute_counts(topic, run), process_batch)


def start_day_totals(topic: Topic, output: BatchLog, run: Run) -> StreamingQuery:
    """Write the UTC day's running record and exact distinct user counts for each closed minute.

    The job stores each user's last active day and each day's totals, and a batch looks up only the
    users and days it contains.
    """
    visit_schema = "username string, day timestamp_ntz"
    totals_schema = f"day timestamp_ntz, {DAY_TOTALS_SCHEMA}"
    user_state = KeyedTable.for_lookups(
        run.spark, run.path("users"), visit_schema, ["username"]
    )
    day_state = KeyedTable(run.spark, run.path("days"), totals_schema, ["day"])

    def process_batch(user_minute_counts: DataFrame, label: str) -> None:
        with (
            cached(
                traffic.find_first_visits(
                    user_minute_counts, user_state.look_up(user_minute_counts)
                )
            ) as visits,
            cached(
                traffic.running_day_totals(user_minute_counts, visits, day_state.read())
            ) as totals,
        ):
            output.append(totals, label)
            day_state.merge(
                as_upserts(latest_per_key(totals, ["day"], ["window_start"])), label
            )
            user_state.merge(
                as_upserts(latest_per_key(visits, ["username"], ["day"])), label
            )

    day = floor_time("window_start", DAY)
    return run.each_batch(
        _stream_user_minute_counts(topic, run).withColumn("day", day), process_batch
    )


def start_spike_alerts(
    topic: Topic,
    output: BatchLog,
    run: Run,
    baseline_minutes: int = 30,
    factor: float = 3,
) -> StreamingQuery:
    """Write an alert for each closed minute whose traffic exceeds ``factor`` times the rolling mean.

    Alerts are suppressed until a full baseline period has elapsed since the first record.
    """
    baseline_span = baseline_minutes * MINUTE
    state_schema = f"{traffic.WINDOW_TRAFFIC_SCHEMA}, watched_since timestamp_ntz"
    recent_store = RecentRowStore(
        run.spark, run.path("recent"), state_schema, "window_start", baseline_span
    )

    def process_batch(closed_windows: DataFrame, label: str) -> None:
        if recent_store.has(label):
            return
        min_start, max_start = get_column_bounds(closed_windows, "window_start")
        previous_windows = recent_store.read()
        watched_since = (
            get_column_bounds(previous_windows, "watched_since")[0] or min_start
        )
        closed_windows = closed_windows.withColumn("watched_since", at(watched_since))
        is_eligible = col("window_start") >= at(
            max(min_start, watched_since + baseline_span)
        )
        alerts = traffic.detect_spikes(
            previous_windows.unionByName(closed_windows), baseline_minutes, factor
        )
        output.append(alerts.filter(is_eligible), label)
        recent_store.add(closed_windows, max_start, label)

    return run.each_batch(
        traffic.window_traffic(_stream_records_by_arrival(topic, run)), process_batch
    )


def start_retry_filter(
    topic: Topic, output: BatchLog, run: Run, horizon: timedelta = HOUR
) -> StreamingQuery:
    """Deduplicate records, dropping those whose id was already seen within ``horizon``.

    ``dropDuplicatesWithinWatermark`` would keep an arbitrary duplicate and would not extend an
    id's expiry on each retry, so the job tracks recent ids itself.
    """
    state_schema = "id bigint, arrived_at timestamp_ntz"
    seen_ids = RecentRowStore(
        run.spark, run.path("seen"), state_schema, "arrived_at", horizon
    )

    def process_batch(records: DataFrame, label: str) -> None:
        if seen_ids.has(label):
            return
        previous_arrivals = semi_join(seen_ids.read(), records, ["id"])
        output.append(
            traffic.deduplicate_retries(records, previous_arrivals, horizon), label
        )
        _, latest_arrival = get_column_bounds(records, "arrived_at")
        seen_ids.add(records.dropna(subset="id"), latest_arrival, label)

    return run.each_batch(_stream_records(topic.in_order(), run), process_batch)
