"""User behavior analytics on e-commerce events, based on event time ``ts``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from millrace.functions.columns import all_not_null
from millrace.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    epoch_micros,
    floor_time,
    interval,
    period_index,
    period_start,
)
from millrace.operators.groups import top_per_group
from millrace.operators.windows import window_counts

# Defaults for the behavior count: categories up to 5, 10-second windows, a 5-second watermark.
MAX_CATEGORY = 5
WINDOW_SIZE = timedelta(seconds=10)
WATERMARK_DELAY = timedelta(seconds=5)

EVENT_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "ts")
USER_ITEM_KEYS = ("user_id", "item_id")


def in_counted_category(max_category: int = MAX_CATEGORY) -> Column:
    return col("category_id") <= max_category


def is_action(*behaviors: str) -> Column:
    """Match events with one of ``behaviors`` and a non-null user, item and timestamp."""
    return col("behavior").isin(*behaviors) & all_not_null([*USER_ITEM_KEYS, "ts"])


def truncate_events_to_millis(events: DataFrame) -> DataFrame:
    """Select the event columns, with ``ts`` truncated to milliseconds."""
    return events.withColumn("ts", floor_time("ts", MILLISECOND)).select(*EVENT_COLUMNS)


def event_counts(events: DataFrame, size: timedelta = WINDOW_SIZE) -> DataFrame:
    """Count identical events per tumbling window."""
    window_start = floor_time("ts", size)
    return window_counts(events, size, EVENT_COLUMNS).select(
        *EVENT_COLUMNS,
        window_start.alias("window_start"),
        (window_start + interval(size)).alias("window_end"),
        col("record_count").alias("cnt"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count the (user, item) pairs per category that reach each funnel stage: view, cart, buy.

    Each pair's distinct cart timestamps are compared with its first view and last purchase. Both
    are pre-aggregated by hour, so a skewed pair's events stay spread across tasks.
    """
    funnel_keys = ["category_id", *USER_ITEM_KEYS]
    hourly_keys = [*funnel_keys, "hour"]
    actions = events.filter(
        is_action("view", "cart", "buy") & col("category_id").isNotNull()
    )
    actions = actions.withColumn("hour", period_index("ts", HOUR))

    def ts_for_behavior(behavior: str) -> Column:
        return when(col("behavior") == behavior, col("ts"))

    window = Window.partitionBy(*funnel_keys)
    bounds = (
        actions.groupBy(*hourly_keys)
        .agg(
            F.min(ts_for_behavior("view")).alias("view"),
            F.max(ts_for_behavior("buy")).alias("buy"),
        )
        .withColumns(
            {"view": F.min("view").over(window), "buy": F.max("buy").over(window)}
        )
        .filter(col("view").isNotNull())
    )
    carts = (
        actions.filter(col("behavior") == "cart").select(*hourly_keys, "ts").distinct()
    )
    return (
        bounds.join(carts, hourly_keys, "left")
        .groupBy(*funnel_keys)
        .agg(
            bool_or(col("ts") >= col("view")).alias("carted"),
            bool_or(col("ts").between(col("view"), col("buy"))).alias("bought"),
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("viewed"),
            count_if("carted").alias("carted"),
            count_if("bought").alias("bought"),
        )
    )


def _bucket_with_context(
    events: DataFrame,
    subject_behavior: str,
    context_behavior: str,
    bucket_size: timedelta,
    direction: int,
) -> DataFrame:
    """Deduplicate the events of two behaviors and assign them to time buckets of ``bucket_size``.

    Context events are also replicated to the next (``direction=1``) or previous (``-1``) bucket.
    Each (user, item) bucket then contains every context event in range of its subject events, and
    its row count is bounded by the number of distinct timestamps in it.
    """
    bucket = period_index("ts", bucket_size)
    is_subject = col("behavior") == subject_behavior
    buckets = when(is_subject, array(bucket)).otherwise(
        array(bucket, bucket + direction)
    )
    return (
        events.filter(is_action(subject_behavior, context_behavior))
        .select(*USER_ITEM_KEYS, "behavior", "ts")
        .distinct()
        .select(
            *USER_ITEM_KEYS,
            "ts",
            is_subject.alias("is_subject"),
            explode(buckets).alias("period"),
        )
    )


def attribute_purchases(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each distinct purchase with its view count and last view time within ``lookback``.

    The count is the difference of two running counts, which avoids joining purchases to views.
    """
    window = Window.partitionBy(*USER_ITEM_KEYS, "period").orderBy(epoch_micros("ts"))
    running_window = window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = window.rangeBetween(
        Window.unboundedPreceding, -(lookback // MICROSECOND) - 1
    )
    viewed_at = when(~col("is_subject"), col("ts"))
    view_count = F.count(viewed_at).over(running_window) - F.count(viewed_at).over(
        expired_window
    )
    return (
        _bucket_with_context(events, "buy", "view", lookback, direction=1)
        .withColumns(
            {"views": view_count, "last_view": F.max(viewed_at).over(running_window)}
        )
        .filter("is_subject")
        .select(
            *USER_ITEM_KEYS,
            col("ts").alias("bought_at"),
            "views",
            when(col("views") > 0, col("last_view")).alias("last_viewed_at"),
        )
    )


def unbought_carts(events: DataFrame, patience: timedelta) -> DataFrame:
    """Return distinct cart events with no purchase in ``events`` within the ``patience`` timeout."""
    lookahead_window = Window.partitionBy(*USER_ITEM_KEYS, "period").orderBy(desc("ts"))
    next_purchase = F.min(when(~col("is_subject"), col("ts"))).over(lookahead_window)
    return (
        _bucket_with_context(events, "cart", "buy", patience, direction=-1)
        .withColumns(
            {"bought_at": next_purchase, "expired_at": col("ts") + interval(patience)}
        )
        .filter("is_subject")
        .filter(col("bought_at").isNull() | (col("bought_at") > col("expired_at")))
        .select(*USER_ITEM_KEYS, col("ts").alias("carted_at"), "expired_at")
    )


def most_viewed_items(
    views: DataFrame, size: timedelta, slide: timedelta, count: int
) -> DataFrame:
    """Return the top ``count`` items by views per sliding window, with exact distinct viewer counts.

    Views are pre-aggregated into panes of length ``slide``. Window totals are incremental: a pane
    is added when it enters the window and subtracted when it leaves, so nothing is recomputed.
    """
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    num_panes = size // slide
    window_totals = _window_totals(_pane_totals(views, slide, num_panes), num_panes)
    top_items = top_per_group(
        window_totals, ["first_pane"], [desc("views"), asc("item_id")], count
    )
    window_start = period_start(col("first_pane"), slide)
    bounds = window_start.alias("window_start"), (window_start + interval(size)).alias(
        "window_end"
    )
    return top_items.select(*bounds, "rank_no", "item_id", "views", "viewers")


def _pane_totals(views: DataFrame, slide: timedelta, num_panes: int) -> DataFrame:
    """Count ``views`` and entering (``new``) and exiting (``gone``) viewers per item and pane.

    A viewer is ``new`` if no window contains both this pane and their previous one, and ``gone``
    if no window contains both this pane and their next one.
    """
    pane = col("pane")
    window = Window.partitionBy(*USER_ITEM_KEYS).orderBy("pane")
    gaps = {
        "since": pane - lag(pane).over(window),
        "until": lead(pane).over(window) - pane,
    }

    def count_viewers_with_gap(gap_col: str) -> Column:
        return F.count(
            when(col(gap_col).isNull() | (col(gap_col) >= num_panes), col("user_id"))
        )

    return (
        views.groupBy(*USER_ITEM_KEYS, period_index("ts", slide).alias("pane"))
        .count()
        .withColumns(gaps)
        .groupBy("item_id", "pane")
        .agg(
            F.sum("count").alias("views"),
            count_viewers_with_gap("since").alias("new"),
            count_viewers_with_gap("until").alias("gone"),
        )
    )


def _window_totals(pane_totals: DataFrame, num_panes: int) -> DataFrame:
    """Compute ``views`` and ``viewers`` per viewed item and window, identified by ``first_pane``.

    Each item has two delta rows per pane regardless of view count, so popular items cause no skew.
    """
    pane = col("pane")
    first_pane = col("first_pane")
    next_delta_pane = col("next_step")
    entry_delta = pane - num_panes + 1, col("views"), col("new")
    exit_delta = pane + 1, -col("views"), -col("gone")
    deltas = stack(lit(2), *entry_delta, *exit_delta).alias(
        "first_pane", "views", "viewers"
    )
    running_window = Window.partitionBy("item_id").orderBy(first_pane)
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("views", "viewers")
    }
    # Rows are exploded after this shuffle, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(
        pane_totals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pane_totals.repartition(num_partitions, "item_id")
        .select("item_id", deltas)
        .withColumns(
            {**running_totals, "next_step": lead(first_pane).over(running_window)}
        )
        .filter((col("views") > 0) & (next_delta_pane > first_pane))
        .withColumn("first_pane", explode(sequence(first_pane, next_delta_pane - 1)))
        .drop("next_step")
    )
