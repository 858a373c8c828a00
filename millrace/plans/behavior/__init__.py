"""Plans for the e-commerce user behavior log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import at
from millrace.models.propensity import purchase_scores
from millrace.models.recommend import recommend_items
from millrace.operators.behavior import (
    event_counts,
    funnel,
    in_counted_category,
    truncate_events_to_millis,
)
from millrace.operators.lateness import evaluate_watermark_delays, find_late_events
from millrace.operators.windows import with_event_time
from millrace.schemas import BEHAVIOR_SCHEMA
from millrace.sinks.console import ConsoleSink
from millrace.sinks.files import FileSink
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.logs import BatchLog
from millrace.sources.dataset import Dataset
from millrace.sources.generator import BehaviorGenerator
from millrace.streaming import behavior as jobs
from millrace.streaming.deliveries import BatchFeeder
from millrace.streaming.run import NO_IDLE_BATCHES, Run

GENERATOR_START = datetime(2024, 2, 29, 18)
HISTORY_END = datetime(2024, 3, 1, 3)
CANDIDATE_DELAYS = (0, 5, 30, 60, 300, 3600)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("behavior_log")


def _run_to_completion(
    dataset: Dataset, start_job: Callable[..., StreamingQuery], schema: str
) -> DataFrame:
    """Run a streaming job over the whole log into a new table and return the table's contents."""
    run = Run.scratch(dataset.spark, "behavior")
    sink = BatchLog(dataset.spark, run.path("out"), schema)
    start_job(dataset.stream("behavior_log", "ts"), sink, run).awaitTermination()
    return sink.read()


def synthetic_behavior_source(
    spark: SparkSession,
    data_dir: str,
    generator: BehaviorGenerator = BehaviorGenerator(),
) -> DataFrame:
    """Stream as many synthetic events as the log has rows, for load testing."""
    run = Run.scratch(spark, "generator")
    target_count = _events(spark, data_dir).count()
    generated_df = generator.unpaced(
        spark, GENERATOR_START, rows_per_batch=max(target_count, 1)
    )
    sink = FileSink(spark, run.path("out"), f"row_no bigint, {BEHAVIOR_SCHEMA}")
    sink.start(
        generated_df.filter(col("row_no") < target_count), run
    ).awaitTermination()
    return sink.read()


def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical events per 10-second window in batch mode, including late events."""
    events_df = truncate_events_to_millis(
        _events(spark, data_dir).filter(in_counted_category())
    )
    return event_counts(with_event_time(events_df, "ts"))


def behavior_counts_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print counts of identical events per 10-second window, reading the log as one backlog."""

    def start_job(
        events_df: DataFrame, output_log: BatchLog, run: Run
    ) -> StreamingQuery:
        return jobs.start_event_counts(events_df, ConsoleSink(output_log), run)

    return _run_to_completion(
        Dataset(spark, data_dir), start_job, jobs.EVENT_COUNTS_SCHEMA
    )


def behavior_counts_late_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical events per window from hourly arrival batches, dropping late events."""
    run = Run.scratch(spark, "behavior")
    feeder = BatchFeeder.hourly(_events(spark, data_dir))
    sink = FileSink(spark, run.path("out"), jobs.EVENT_COUNTS_SCHEMA)
    start_job = partial(jobs.start_event_counts, feeder.stream(), sink)
    feeder.replay(start_job, run.with_settings(NO_IDLE_BATCHES))
    start_job(run).awaitTermination()
    return sink.read()


def category_counts_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute category counts in arrival order, updating them for late events."""
    run = Run.scratch(spark, "behavior")
    feeder = BatchFeeder.hourly(_events(spark, data_dir).drop("item_id", "behavior"))
    schema_and_keys = jobs.CATEGORY_COUNTS_SCHEMA, jobs.CATEGORY_MINUTE_KEYS
    table = KeyedTable.for_lookups(spark, run.path("out"), *schema_and_keys)
    feeder.replay(partial(jobs.start_corrected_counts, feeder.stream(), table), run)
    return table.read()


def behavior_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that a 5-second watermark, advancing row by row, would drop."""
    return find_late_events(_events(spark, data_dir))


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    delays_in_seconds: Sequence[int] = CANDIDATE_DELAYS,
) -> DataFrame:
    """Compare watermark delays by the events dropped and the windows affected."""
    return evaluate_watermark_delays(_events(spark, data_dir), delays_in_seconds)


def behavior_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-purchase conversion funnel for each category."""
    return funnel(_events(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five most viewed items of the past hour, every ten minutes."""
    return _run_to_completion(
        Dataset(spark, data_dir), jobs.start_trending_items, jobs.TRENDING_ITEMS_SCHEMA
    )


def buy_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases with their attributed views from the preceding 30 minutes."""
    dataset = Dataset(spark, data_dir)
    return _run_to_completion(
        dataset, jobs.start_purchase_attribution, jobs.ATTRIBUTED_PURCHASES_SCHEMA
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for carts with no purchase within 30 minutes."""
    return _run_to_completion(
        Dataset(spark, data_dir), jobs.start_cart_alerts, jobs.ABANDONED_CARTS_SCHEMA
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_END
) -> DataFrame:
    """Score each user on events before ``cutoff`` and label whether they purchased later."""
    events_df = _events(spark, data_dir)
    purchases_df = events_df.filter(
        (col("behavior") == "buy") & (col("ts") >= at(cutoff))
    )
    buyers_df = purchases_df.select(col("user_id").alias("buyer")).distinct()
    return (
        purchase_scores(events_df, cutoff)
        .join(buyers_df, col("user_id") == col("buyer"), "left")
        .select(
            "user_id", "history_rows", col("buyer").isNotNull().alias("bought"), "score"
        )
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_END
) -> DataFrame:
    """Recommend ten new items to each user, based on events before ``cutoff``."""
    return recommend_items(_events(spark, data_dir), cutoff)
