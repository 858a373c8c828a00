"""Reconstruct the history of a replicated table from the keyed effects of its changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.columns import flatten
from millrace.functions.times import HOUR, at, floor_time
from millrace.operators.changelog import row_after_image, get_row_columns
from millrace.operators.groups import latest_per_key
from millrace.operators.timeline import Timeline
from millrace.schemas import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS, PRIMARY_KEY
from millrace.workspace import materialize


def _row_as_of(effects: DataFrame, timestamp: datetime) -> Column:
    """Aggregate a key's effects to its row as of ``timestamp``, or null if it did not exist."""
    sort_key = when(col("arrived_at") <= at(timestamp), struct(*ARRIVAL_ORDER))
    return max_by(row_after_image(effects), sort_key)


def snapshots_as_of(
    effects: DataFrame,
    timestamps: Sequence[datetime],
    keys: Sequence[str] = PRIMARY_KEY,
) -> DataFrame:
    """Return a snapshot of the table as of each of ``timestamps``, using a single shuffle."""
    states = [
        struct(
            at(timestamp).alias("as_of"), _row_as_of(effects, timestamp).alias("row")
        )
        for timestamp in timestamps
    ]
    return (
        effects.filter(col("arrived_at") <= at(max(timestamps)))
        .groupBy(*keys)
        .agg(array(*states).alias("states"))
        .select(inline("states"))
        .filter(col("row").isNotNull())
        .select("as_of", "row.*")
    )


def net_changes(
    effects: DataFrame,
    since: datetime,
    until: datetime,
    keys: Sequence[str] = PRIMARY_KEY,
) -> DataFrame:
    """Return one insert, update or delete per key whose row differs between two timestamps."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    value_cols = [name for name in get_row_columns(effects) if name not in keys]
    return (
        effects.filter(col("arrived_at") <= at(max(since, until)))
        .groupBy(*keys)
        .agg(
            _row_as_of(effects, since).alias("old"),
            _row_as_of(effects, until).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            change_type.alias("change_type"),
            *flatten("old", value_cols),
            *flatten("new", value_cols),
        )
    )


def hourly_merge_outcomes(
    effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Count keys by merge outcome for each hour of effects, and the live rows after each merge."""
    before, after = col("before"), col("after")
    exists_in_both = before.isNotNull() & after.isNotNull()
    outcomes = {
        "inserted": before.isNull() & after.isNotNull(),
        "updated": exists_in_both & (before != after),
        "unchanged": exists_in_both & (before == after),
        "deleted": before.isNotNull() & after.isNull(),
        "still_absent": before.isNull() & after.isNull(),
    }
    # Both windows have at most one row per hour in each partition.
    live_row_count = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("hour_start")
    )
    return (
        effects.groupBy(*keys, floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(max_by(row_after_image(effects), struct(*ARRIVAL_ORDER)).alias("after"))
        .withColumn(
            "before", lag(after).over(Window.partitionBy(*keys).orderBy("hour_start"))
        )
        .groupBy("hour_start")
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
        .withColumn("live_rows", live_row_count)
    )


def compute_scd2_changes(
    transitions: DataFrame, latest_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the SCD Type 2 rows that ``transitions`` insert or close.

    ``latest_versions`` holds the latest stored version of each key, whether open or closed.
    """
    row_cols = transitions.schema["after"].dataType.names
    initial_rows = latest_versions.select(
        *keys,
        col("version_no").alias("started"),
        "valid_from",
        when(col("valid_to").isNull(), struct(*row_cols)).alias("after"),
    )
    start_cols = {
        "started": col("after").isNotNull().cast("long"),
        "valid_from": col("arrived_at"),
    }
    transition_rows = transitions.withColumns(
        {**start_cols, "ended": col("before").isNotNull()}
    ).drop("before")
    history = transition_rows.unionByName(initial_rows, allowMissingColumns=True)
    timeline = Timeline.by_arrival(keys)

    opens_version = col("opens")
    version_count = col("number")
    version_no = when(opens_version, version_count).otherwise(
        version_count - col("started")
    )
    return (
        timeline.with_running_total(history, col("started"), "number")
        .withColumn("opens", explode(array(lit(True), lit(False))))
        .filter(when(opens_version, col("after").isNotNull()).otherwise(col("ended")))
        .groupBy(*keys, version_no.alias("version_no"))
        .agg(
            F.max(when(opens_version, col("after"))).alias("row"),
            F.max(when(opens_version, col("valid_from"))).alias("valid_from"),
            F.max(when(~opens_version, col("arrived_at"))).alias("valid_to"),
        )
        .select("row.*", "version_no", "valid_from", "valid_to")
    )


def join_as_of(
    events: DataFrame,
    effects: DataFrame,
    foreign_key: str,
    time_col: str,
    output_col: str,
    key: str = "id",
) -> DataFrame:
    """Add struct ``output_col``: the row ``foreign_key`` references as of ``time_col``, or null.

    Both sides are reduced to one row per key and millisecond, which bounds each hourly time slice.
    """
    latest_row = max_by(row_after_image(effects), struct(*MESSAGE_ID_COLUMNS)).alias(
        "row"
    )
    grouped = effects.groupBy(
        col(key).alias(foreign_key), col("arrived_at").alias(time_col)
    )
    versions = materialize(grouped.agg(struct(latest_row).alias(output_col)), "rows")
    joined = Timeline.by_time([foreign_key], [time_col], HOUR).as_of_join(
        events, versions, output_col
    )
    return joined.withColumn(output_col, col(output_col)["row"])


def compact_messages(
    messages: DataFrame, effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Keep only the messages containing a key's latest effect, which preserves the final state."""
    latest_effects = latest_per_key(effects.select(*keys, *ARRIVAL_ORDER), keys)
    return messages.join(latest_effects, list(MESSAGE_ID_COLUMNS), "left_semi").select(
        *messages.columns
    )


def find_deleted_keys(
    effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the keys whose latest effect is a delete, excluding those removed by a key change."""
    latest_effects = latest_per_key(
        effects.select(*keys, "row_kind", *ARRIVAL_ORDER), keys
    )
    return latest_effects.filter(col("row_kind") == "-D").select(*keys)
