"""Streaming jobs over user behavior events, using ``ts`` as the event time."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    current_timestamp,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    interval,
    period_index,
)
from millrace.operators import behavior
from millrace.operators.changelog import as_upserts
from millrace.operators.windows import with_event_time
from millrace.sinks.console import ConsoleSink
from millrace.sinks.files import AppendSink
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.logs import BatchLog
from millrace.streaming.clock import with_event_time_watermark, with_heartbeats
from millrace.streaming.lookback import LookbackAnalysis
from millrace.streaming.run import Run

EVENT_COUNTS_SCHEMA = (
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp_ntz, "
    "window_start timestamp_ntz, window_end timestamp_ntz, cnt bigint"
)
CATEGORY_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, category_id bigint, cnt bigint, unique_users bigint, "
    "corrections bigint"
)
CATEGORY_MINUTE_KEYS = ("window_start", "category_id")
TRENDING_ITEMS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, rank_no int, item_id bigint, "
    "views bigint, viewers bigint"
)
ATTRIBUTED_PURCHASES_SCHEMA = (
    "user_id bigint, item_id bigint, bought_at timestamp_ntz, views bigint, "
    "last_viewed_at timestamp_ntz"
)
ABANDONED_CARTS_SCHEMA = (
    "user_id bigint, item_id bigint, carted_at timestamp_ntz, expired_at timestamp_ntz"
)

# With a single stateful operator, Spark can filter late events using the current watermark rather
# than the previous batch's.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def start_event_counts(
    events: DataFrame,
    sink: AppendSink | ConsoleSink,
    run: Run,
    size: timedelta = behavior.WINDOW_SIZE,
    delay: timedelta = behavior.WATERMARK_DELAY,
    max_category: int = behavior.MAX_CATEGORY,
) -> StreamingQuery:
    """Count identical events per window, and write each window once, when the watermark closes it.

    Events from all categories advance the watermark. Late events for a closed window are dropped.
    """
    category_filter = behavior.in_counted_category(max_category)
    timed_events = with_event_time_watermark(
        behavior.truncate_events_to_millis(events), "ts", delay, run, category_filter
    )
    counts = behavior.event_counts(timed_events, size)
    return sink.start(counts, run.with_settings(_SINGLE_WATERMARK_SETTINGS), SECOND)


def start_corrected_counts(
    events: DataFrame,
    table: KeyedTable,
    run: Run,
    max_category: int = behavior.MAX_CATEGORY,
) -> StreamingQuery:
    """Maintain event and distinct user counts per minute and category, with unbounded lateness.

    ``corrections`` is the number of distinct ``arrived_at`` hours, beyond the first, that
    contributed events to a row. Windows are never finalized, so the state store retains the users
    of every minute.
    """
    table.prepare()
    valid_events = events.filter(
        behavior.in_counted_category(max_category) & col("ts").isNotNull()
    )

    def count_new(dimension: str) -> Column:
        return count_if(col("is_new") & (col("trait") == dimension))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updated_counts = (
            batch_df.unionByName(table.look_up(batch_df), allowMissingColumns=True)
            .groupBy(*CATEGORY_MINUTE_KEYS)
            .agg(
                F.max(when(col("trait") == "any", col("events"))).alias("cnt"),
                (zeroifnull(F.max("unique_users")) + count_new("user")).alias(
                    "unique_users"
                ),
                (coalesce(F.max("corrections"), lit(-1)) + count_new("hour")).alias(
                    "corrections"
                ),
            )
        )
        table.merge(as_upserts(updated_counts), label)

    return run.each_batch(
        _count_by_dimension(valid_events), process_batch, output_mode="update"
    )


def _count_by_dimension(events: DataFrame) -> DataFrame:
    """Count events for each minute and category: in total, per user and per arrival hour.

    ``is_new`` is true in the batch where a group first appears. ``dropDuplicates`` could detect
    this too, but on a stream it shuffles every row, whereas an aggregation combines rows map-side.
    """
    arrival_hour = period_index("arrived_at", HOUR)
    dimensions = create_map(
        lit("any"), lit(0), lit("user"), "user_id", lit("hour"), arrival_hour
    )
    return (
        events.select(
            floor_time("ts", MINUTE).alias("window_start"),
            "category_id",
            explode(dimensions).alias("trait", "value"),
            current_timestamp().alias("batch"),
        )
        .dropna(subset="value")
        .groupBy(*CATEGORY_MINUTE_KEYS, "trait", "value")
        .agg(
            F.count("*").alias("events"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )


def start_trending_items(
    events: DataFrame,
    output: BatchLog,
    run: Run,
    size: timedelta = HOUR,
    slide: timedelta = 10 * MINUTE,
    count: int = 5,
) -> StreamingQuery:
    """Write the most viewed items of each sliding window when it closes."""
    is_view = (col("behavior") == "view") & col("item_id").isNotNull()
    views = with_heartbeats(
        with_event_time(_select_action_columns(events), "ts", is_view).drop("behavior"),
        "ts",
        run,
    )
    rank_items = partial(
        behavior.most_viewed_items, size=size, slide=slide, count=count
    )
    window_max_ts = col("window_end") - interval(MICROSECOND)
    pane_start = floor_time("ts", slide)
    due_times = array(
        *(
            pane_start + interval((k + 1) * slide - MICROSECOND)
            for k in range(size // slide)
        )
    )
    return LookbackAnalysis(rank_items, size, window_max_ts, due_times).start(
        views, "ts", output, run
    )


def start_purchase_attribution(
    events: DataFrame, output: BatchLog, run: Run, lookback: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Write each purchase once, with the buyer's views of that item within ``lookback``."""
    is_view_or_buy = behavior.is_action("view", "buy")
    actions = with_heartbeats(
        with_event_time(_select_action_columns(events), "ts", is_view_or_buy), "ts", run
    )
    attribute_purchases = partial(behavior.attribute_purchases, lookback=lookback)
    due_times = array(when(col("behavior") == "buy", col("ts")))
    analysis = LookbackAnalysis(
        attribute_purchases,
        lookback,
        col("bought_at"),
        due_times,
        behavior.USER_ITEM_KEYS,
    )
    return analysis.start(actions, "ts", output, run)


def start_cart_alerts(
    events: DataFrame, output: BatchLog, run: Run, patience: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Write an alert for each abandoned cart: one with no purchase within the ``patience`` timeout.

    Carts expire only when later events advance event time. Draining the job does not emit alerts
    for carts that are still open.
    """
    actions = with_event_time(
        _select_action_columns(events), "ts", behavior.is_action("cart", "buy")
    )
    find_abandoned_carts = partial(behavior.unbought_carts, patience=patience)
    due_times = array(when(col("behavior") == "cart", col("ts") + interval(patience)))
    analysis = LookbackAnalysis(
        find_abandoned_carts,
        patience,
        col("expired_at"),
        due_times,
        behavior.USER_ITEM_KEYS,
    )
    return analysis.start(actions, "ts", output, run)


def _select_action_columns(events: DataFrame) -> DataFrame:
    return events.select("user_id", "item_id", "behavior", "ts")
