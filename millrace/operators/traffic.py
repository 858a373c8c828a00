"""Record and user counts for activity data, aggregated by arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    every,
    explode,
    hll_union_agg,
    inline,
    lag,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.sketches import estimate_distinct_count, build_distinct_sketch
from millrace.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    interval,
    period_index,
)
from millrace.operators.groups import top_per_group
from millrace.operators.timeline import Timeline
from millrace.operators.windows import (
    with_event_time,
    window_counts,
    window_distinct_counts,
)
from millrace.schemas import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS

WINDOW_TRAFFIC_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, record_count bigint, unique_users bigint"
AUDITED_TRAFFIC_SCHEMA = f"{WINDOW_TRAFFIC_SCHEMA}, created_at timestamp_ntz"


def window_traffic(
    timestamped_df: DataFrame, size: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Count records and exact distinct usernames per window."""
    return window_distinct_counts(
        timestamped_df, size, "username", "unique_users", slide=slide
    )


def minute_traffic(records_df: DataFrame) -> DataFrame:
    """Count records and exact distinct usernames per arrival minute, in batch mode."""
    return window_traffic(with_event_time(records_df, "arrived_at"))


def minute_counts(records_df: DataFrame) -> DataFrame:
    return window_counts(with_event_time(records_df, "arrived_at"), MINUTE)


def find_outages(minute_counts_df: DataFrame) -> DataFrame:
    """Return each gap of one or more missing minutes between consecutive per-minute counts."""
    minute_counts_df = minute_counts_df.withColumn(
        "minute", struct("window_end", "record_count")
    )
    timeline = Timeline.by_time([], ["window_start"], slice_length=DAY)
    gap_minutes = period_index("window_start", MINUTE) - period_index(
        "earlier.window_end", MINUTE
    )
    return (
        timeline.with_previous(minute_counts_df, "minute", "earlier")
        .filter(gap_minutes > 0)
        .select(
            col("earlier.window_end").alias("gap_start"),
            col("window_start").alias("gap_end"),
            gap_minutes.alias("silent_minutes"),
            col("earlier.record_count").alias("records_before"),
            col("record_count").alias("records_after"),
        )
    )


def _expand_grains(df: DataFrame, time_col: str) -> DataFrame:
    """Explode each row into hourly, daily and overall grains based on ``time_col``."""
    period_starts = {
        "hour": floor_time(time_col, HOUR),
        "day": floor_time(time_col, DAY),
        "all": lit(None),
    }
    periods = [
        struct(
            lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    return df.select("*", inline(array(*periods)))


def rollup_levels(records_df: DataFrame) -> DataFrame:
    """Count records, exact distinct users and peak records per minute by hour, day and overall.

    A single pass pre-aggregates the records into per-minute totals and per-hour users, and all
    three grains are computed from those.
    """
    minute_record_count = when(col("minute").isNotNull(), col("count"))
    period_cols = {
        "hour": floor_time("arrived_at", HOUR),
        "minute": floor_time("arrived_at", MINUTE),
    }
    preaggregated_df = (
        records_df.withColumns(period_cols)
        .groupingSets(
            [["hour", "minute"], ["hour", "username"]], "hour", "minute", "username"
        )
        .count()
    )
    return (
        _expand_grains(preaggregated_df, "hour")
        .groupBy("grain", "period_start")
        .agg(
            F.sum(minute_record_count).alias("record_count"),
            count_distinct("username").alias("unique_users"),
            F.max(minute_record_count).alias("peak_minute_records"),
        )
    )


def minute_summaries(records_df: DataFrame) -> DataFrame:
    """Return each minute's record count and ``users``, a mergeable HLL sketch of bounded size."""
    return window_counts(
        with_event_time(records_df, "arrived_at"),
        MINUTE,
        users=build_distinct_sketch("username"),
    )


def rollup_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge ``minute_summaries`` into estimates per hour, per day and overall."""
    return (
        _expand_grains(summaries_df, "window_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            estimate_distinct_count(hll_union_agg("users")).alias("approx_users"),
        )
    )


def rank_top_users(user_minutes_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` users per minute by ``record_count``, with their traffic share."""
    order = [desc("record_count"), asc("username")]
    top_users_df = top_per_group(
        user_minutes_df.dropna(subset="username"), ["window_start"], order, count
    )
    totals_df = user_minutes_df.groupBy("window_start").agg(
        F.sum("record_count").alias("total")
    )
    traffic_share = (col("record_count") / col("total")).alias("traffic_share")
    return top_users_df.join(totals_df, "window_start").select(
        "window_start", "rank_no", "username", "record_count", traffic_share
    )


def find_first_visits(
    user_minutes_df: DataFrame, known_visits_df: DataFrame
) -> DataFrame:
    """Return the first active minute per ``day`` and user not already in ``known_visits_df``."""
    return (
        user_minutes_df.dropna(subset="username")
        .groupBy("day", "username")
        .agg(F.min("window_start").alias("window_start"))
        .join(known_visits_df, ["day", "username"], "left_anti")
    )


def running_day_totals(
    user_minutes_df: DataFrame,
    first_visits_df: DataFrame,
    previous_totals_df: DataFrame,
) -> DataFrame:
    """Compute daily running totals of records and users, continuing from ``previous_totals_df``."""
    running_window = Window.partitionBy("day").orderBy("window_start")
    minute_keys = ["day", "window_start"]
    return (
        user_minutes_df.select(*minute_keys, "record_count")
        .unionByName(
            first_visits_df.select(*minute_keys, "username"), allowMissingColumns=True
        )
        .groupBy(*minute_keys)
        .agg(
            F.sum("record_count").alias("records"),
            F.count("username").alias("new_users"),
        )
        .join(
            previous_totals_df.select("day", "day_records", "day_users"), "day", "left"
        )
        .select(
            *minute_keys,
            (zeroifnull("day_records") + F.sum("records").over(running_window)).alias(
                "day_records"
            ),
            (zeroifnull("day_users") + F.sum("new_users").over(running_window)).alias(
                "day_users"
            ),
            "new_users",
        )
    )


def detect_spikes(
    minute_counts_df: DataFrame, baseline_minutes: int, factor: float
) -> DataFrame:
    """Return the minutes whose count exceeds ``factor`` times the trailing moving average."""
    minute_offset = explode(sequence(lit(1), lit(baseline_minutes)))
    target_minute = col("window_start") + col("distance") * interval(MINUTE)
    trailing_totals_df = (
        minute_counts_df.withColumn("distance", minute_offset)
        .groupBy(target_minute.alias("window_start"))
        .agg(F.sum("record_count").alias("recent_records"))
    )
    recent_records = zeroifnull("recent_records")
    return (
        minute_counts_df.join(trailing_totals_df, "window_start", "left")
        .filter(col("record_count") * baseline_minutes > recent_records * factor)
        .select(
            *minute_counts_df.columns,
            (recent_records / baseline_minutes).alias("baseline"),
        )
    )


def deduplicate_retries(
    records_df: DataFrame, seen_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Drop records whose ``id`` appeared up to ``horizon`` earlier in this input or ``seen_df``.

    Only an id's first record in each ``horizon``-length period can be new, so a hot id is
    pre-aggregated to one row per period before the shuffle.
    """
    # Records with a null id are never duplicates, so give each one a unique grouping key.
    null_id_key = when(col("id").isNull(), concat_ws(":", *MESSAGE_ID_COLUMNS))
    value_cols = [name for name in records_df.columns if name not in ARRIVAL_ORDER]
    record = struct(*ARRIVAL_ORDER, *value_cols)
    previous_arrival = lag("last_at").over(
        Window.partitionBy("id", "alone").orderBy("period")
    )
    return (
        records_df.select(
            "id", "arrived_at", null_id_key.alias("alone"), record.alias("record")
        )
        .unionByName(seen_df.select("id", "arrived_at"), allowMissingColumns=True)
        .groupBy("id", "alone", period_index("arrived_at", horizon).alias("period"))
        .agg(
            F.min("record").alias("first"),
            F.max("arrived_at").alias("last_at"),
            every(col("record").isNotNull()).alias("unseen"),
        )
        .withColumn("silence", col("first.arrived_at") - previous_arrival)
        .filter(col("unseen") & coalesce(col("silence") > interval(horizon), lit(True)))
        .select(*(f"first.{name}" for name in records_df.columns))
    )
