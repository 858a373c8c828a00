"""Plans that compute traffic metrics from the activity topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import MINUTE
from millrace.models.forecast import forecast_minutes
from millrace.operators import traffic
from millrace.operators.decode import decode_records
from millrace.plans.scratch import scratch_table_name
from millrace.schemas import ACTIVITY_SCHEMA, MESSAGE_ID_COLUMNS
from millrace.sinks.files import AppendSink, FileSink, RollingJsonFolder
from millrace.sinks.logs import BatchLog
from millrace.sinks.snapshots import SnapshotTable
from millrace.sources.dataset import Dataset
from millrace.sources.topics import ParquetTopic, Topic
from millrace.streaming import traffic as jobs
from millrace.streaming.clock import stop_when_idle
from millrace.streaming.run import Pace, Run
from millrace.workspace import new_scratch_path

STOPPED_AT = datetime(2024, 2, 29, 21, 10, 30)
RESTARTED_AT = datetime(2024, 2, 29, 21, 25, 30)
JSON_STOPPED_AT = datetime(2024, 3, 1, 0, 0, 20)
JSON_RESTARTED_AT = datetime(2024, 3, 1, 0, 0, 40)
FORECAST_CUTOFF = datetime(2024, 3, 1, 3)


def _ordered_activity_topic(spark: SparkSession, data_dir: str) -> ParquetTopic:
    return Dataset(spark, data_dir).ordered_topic("activity_topic")


def _read_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(
        Dataset(spark, data_dir).topic("activity_topic").read(), ACTIVITY_SCHEMA
    )


def _run_to_completion(
    topic: Topic,
    start_job: Callable[..., StreamingQuery],
    sink_cls: type[FileSink | BatchLog],
    schema: str,
) -> DataFrame:
    """Run a job over all of ``topic`` into a new sink and return the sink's contents."""
    run = Run.scratch(topic.spark, "traffic")
    sink = sink_cls(topic.spark, run.path("out"), schema)
    start_job(topic, sink, run).awaitTermination()
    return sink.read()


def _run_minute_job_until(
    topic: ParquetTopic, sink: AppendSink, stopped_at: datetime
) -> None:
    """Run the per-minute job until ``stopped_at``. The window still open at that time is lost."""
    run = replace(
        Run.scratch(topic.spark, "traffic", Pace.CATCH_UP), complete_until=stopped_at
    )
    jobs.start_minute_traffic(
        replace(topic, until=stopped_at), sink, run
    ).awaitTermination()


def _run_minute_job_from(
    topic: ParquetTopic, sink: AppendSink, started_at: datetime
) -> None:
    """Run the per-minute job with fresh state on arrivals from ``started_at`` on, at any offset."""
    run = Run.scratch(topic.spark, "traffic")
    jobs.start_minute_traffic(
        replace(topic, since=started_at), sink, run
    ).awaitTermination()


def activity_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the activity messages, using arrival time as processing time."""
    proc_time = col("arrived_at").alias("proc_time")
    return _read_activity_records(spark, data_dir).select(
        *MESSAGE_ID_COLUMNS, "id", "username", proc_time
    )


def minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and exact distinct users per minute, in one batch over the whole topic."""
    return traffic.minute_traffic(_read_activity_records(spark, data_dir))


def minute_traffic_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute counts into rolling JSON Lines files."""
    run = Run.scratch(spark, "traffic")
    sink = RollingJsonFolder(spark, run.path("out"), traffic.AUDITED_TRAFFIC_SCHEMA)
    jobs.start_minute_traffic(
        _ordered_activity_topic(spark, data_dir), sink, run
    ).awaitTermination()
    return sink.read()


def minute_traffic_live_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the backlog by wall-clock time, relying on the clock alone to close the last window."""
    run = replace(Run.scratch(spark, "traffic", Pace.CONTINUOUS), interval=None)
    sink = RollingJsonFolder(spark, run.path("out"), traffic.AUDITED_TRAFFIC_SCHEMA)
    topic = Dataset(spark, data_dir).topic("activity_topic")
    query = jobs.start_minute_traffic(topic, sink, run, wall_clock=True)
    stop_when_idle(query, MINUTE)
    return sink.read()


def minute_traffic_json_redeploy(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = JSON_STOPPED_AT,
    restarted_at: datetime = JSON_RESTARTED_AT,
) -> DataFrame:
    """Redeploy the JSON job without its checkpoint, reusing the existing output directory.

    ``run_no`` identifies which of the two runs wrote each minute. The first run's files are not
    modified.
    """
    topic = _ordered_activity_topic(spark, data_dir)
    sink = RollingJsonFolder(
        spark, new_scratch_path(spark, "minutes"), traffic.AUDITED_TRAFFIC_SCHEMA
    )
    _run_minute_job_until(topic, sink, stopped_at)
    is_from_first_run = col("_metadata.file_name").isin(sink.files())
    _run_minute_job_from(topic, sink, restarted_at)
    return sink.read().withColumn("run_no", when(is_from_first_run, 1).otherwise(2))


def minute_traffic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute counts with approximate distinct users, using bounded memory per window."""
    topic = _ordered_activity_topic(spark, data_dir)
    return _run_to_completion(
        topic, jobs.start_estimated_traffic, FileSink, jobs.ESTIMATED_TRAFFIC_SCHEMA
    )


def traffic_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream record and exact distinct user counts over 5-minute windows sliding every minute."""
    topic = _ordered_activity_topic(spark, data_dir)
    return _run_to_completion(
        topic, jobs.start_sliding_traffic, FileSink, traffic.WINDOW_TRAFFIC_SCHEMA
    )


def traffic_day_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each day's running totals of records and exact distinct users."""
    return _run_to_completion(
        _ordered_activity_topic(spark, data_dir),
        jobs.start_day_totals,
        BatchLog,
        jobs.DAY_TOTALS_SCHEMA,
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for minutes that exceed three times the mean of the preceding 30 minutes."""
    return _run_to_completion(
        _ordered_activity_topic(spark, data_dir),
        jobs.start_spike_alerts,
        BatchLog,
        jobs.SPIKES_SCHEMA,
    )


def top_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three most active users per minute."""
    return _run_to_completion(
        _ordered_activity_topic(spark, data_dir),
        jobs.start_top_users,
        BatchLog,
        jobs.TOP_USERS_SCHEMA,
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each user's sessions, using a 30-minute inactivity gap."""
    return _run_to_completion(
        _ordered_activity_topic(spark, data_dir),
        jobs.start_sessions,
        FileSink,
        jobs.SESSIONS_SCHEMA,
    )


def activity_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity records, dropping duplicates caused by producer retries."""
    topic = _ordered_activity_topic(spark, data_dir)
    return _run_to_completion(
        topic, jobs.start_retry_filter, BatchLog, jobs.ACTIVITY_RECORDS_SCHEMA
    )


def traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive minutes in which no records arrived."""
    return traffic.find_outages(
        traffic.minute_counts(_read_activity_records(spark, data_dir))
    )


def traffic_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and exact distinct users per hour, per day and overall."""
    return traffic.rollup_levels(_read_activity_records(spark, data_dir))


def unique_user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute distinct-user sketches and roll them up to estimate longer periods."""
    summaries_df = traffic.minute_summaries(_read_activity_records(spark, data_dir))
    table = SnapshotTable(
        spark, new_scratch_path(spark, "summaries"), summaries_df.schema
    )
    table.replace(summaries_df, "minutes")
    return traffic.rollup_summaries(table.read())


def minute_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual record counts for each minute from ``cutoff`` onward."""
    return forecast_minutes(
        traffic.minute_counts(_read_activity_records(spark, data_dir)), cutoff
    )
