"""Checks on what a topic really carries, and on whether a replica can be trusted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    json_object_keys,
    lit,
    max_by,
    octet_length,
    percentile_approx,
    struct,
    substring,
    to_json,
    try_element_at,
    try_subtract,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from millrace.functions.columns import all_present, flatten
from millrace.functions.convert import from_text
from millrace.functions.times import HOUR, epoch_millis, floor_time
from millrace.operators.changelog import (
    IMAGE_ORDER,
    REMOVED,
    changelog,
    commit_millis,
    live_row,
    row_columns,
)
from millrace.operators.decode import decode_changes, with_json_fields
from millrace.operators.groups import latest_per_key
from millrace.operators.timeline import Timeline
from millrace.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    PRIMARY_KEY,
    SOURCE,
    Schema,
    struct_of,
)

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A quantile is off by at most one part in this many of its group's rows.
_QUANTILE_ACCURACY = 10_000
_JSON_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def field_quality(messages: DataFrame, schema: Schema) -> DataFrame:
    """Count the absent, null, unconvertible and valid values per hour and declared field."""
    written_names = json_object_keys(col("msg_value").cast("string"))
    verdicts = [
        struct(
            lit(field.name).alias("field_name"),
            when(
                from_text(col("fields")[field.name], field.dataType).isNotNull(),
                "valid",
            )
            .when(col("fields")[field.name].isNotNull(), "unconvertible")
            .when(array_contains(written_names, field.name), "null")
            .otherwise("absent")
            .alias("verdict"),
        )
        for field in struct_of(schema)
    ]
    counts = [
        count_if(col("verdict") == verdict).alias(f"{verdict}_count")
        for verdict in ("absent", "null", "unconvertible", "valid")
    ]
    return (
        with_json_fields(messages, schema)
        .filter(col("fields").isNotNull())
        .select(
            floor_time("arrived_at", HOUR).alias("hour_start"), inline(array(*verdicts))
        )
        .groupBy("hour_start", "field_name")
        .agg(*counts)
    )


def schema_drift(messages: DataFrame, declared: Sequence[str]) -> DataFrame:
    """List the fields and JSON types in the after images of each source table, as written."""
    text = coalesce(to_json("value"), lit("null"))
    pairs = [
        lit(part) for pair in _JSON_TYPE_BY_FIRST_CHARACTER.items() for part in pair
    ]
    known_type = try_element_at(create_map(*pairs), substring(text, 1, 1))
    json_type = coalesce(known_type, lit("number")).alias("json_type")
    return (
        decode_changes(messages, MapType(StringType(), VariantType()))
        .select(
            "source_table", "arrived_at", explode("after").alias("field_name", "value")
        )
        .groupBy("source_table", "field_name", json_type)
        .agg(
            count("*").alias("occurrences"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
        .withColumn("is_declared", col("field_name").isin(*declared))
    )


def field_changes(changes: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Return one row per update and field that differs between its own two images."""
    fields = [
        struct(
            lit(name).alias("field_name"),
            col("before")[name].cast("string").alias("old_value"),
            col("after")[name].cast("string").alias("new_value"),
        )
        for name in changes.schema["after"].dataType.names
    ]
    return (
        changes.filter(col("op") == "u")
        .select(
            *ARRIVAL_ORDER, *(f"after.{key}" for key in keys), inline(array(*fields))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *MESSAGE_ID, "field_name", *keys, "old_value", "new_value", "arrived_at"
        )
    )


def oversized_values(
    effects: DataFrame,
    byte_limits: Mapping[str, int],
    keys: Sequence[str] = PRIMARY_KEY,
) -> DataFrame:
    """Return one row per written value that has more UTF-8 bytes than its column allows."""
    sizes = [
        struct(
            lit(name).alias("field_name"),
            octet_length(name).cast("bigint").alias("actual_bytes"),
            lit(limit).cast("bigint").alias("limit_bytes"),
        )
        for name, limit in byte_limits.items()
    ]
    return (
        effects.filter(~col(REMOVED))
        .select(*MESSAGE_ID, *keys, inline(array(*sizes)))
        .filter(col("actual_bytes") > col("limit_bytes"))
        .select(*MESSAGE_ID, "field_name", *keys, "actual_bytes", "limit_bytes")
    )


def chain_breaks(changes: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Flag the images that do not fit the row which the previous image of their key left."""
    images = changelog(changes).filter(all_present(keys))
    image = struct(REMOVED, struct(*row_columns(images)).alias("row")).alias("image")
    chained = Timeline.by_arrival([*SOURCE, *keys], IMAGE_ORDER).with_previous(
        images.select(*SOURCE, *keys, *IMAGE_ORDER, "row_kind", image),
        "image",
        "previous",
    )
    removes = col("image")[REMOVED]
    present = col("previous")[REMOVED].eqNullSafe(False)
    finding = (
        when(~removes & present, "already_present")
        .when(removes & ~present, "not_present")
        .when(removes & (col("previous.row") != col("image.row")), "before_mismatch")
    )
    flagged = chained.select(
        *MESSAGE_ID, "row_kind", *SOURCE, *keys, finding.alias("finding")
    )
    return flagged.dropna(subset="finding")


def key_collisions(effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Return the keys that several source tables write, and which of them wrote last."""
    named = effects.filter(all_present(SOURCE)).select(
        *keys, *SOURCE, REMOVED, *ARRIVAL_ORDER
    )
    per_source = latest_per_key(named, [*keys, *SOURCE], messages=count("*"))
    return (
        latest_per_key(per_source, keys, sources=count("*"), changes=F.sum("messages"))
        .filter(col("sources") > 1)
        .select(
            *keys,
            "sources",
            "changes",
            *(col(name).alias(f"last_{name}") for name in SOURCE),
            (~col(REMOVED)).alias("is_live"),
        )
    )


def rolled_back_keys(
    effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the keys that end up different because an older commit arrived after a newer one.

    Only commits of the source table that wrote the key last are compared: equal keys of different
    sources are different rows, which ``key_collisions`` reports.
    """
    outcome = struct(commit_millis().alias("commit_ms"), live_row(effects).alias("row"))
    per_source = effects.groupBy(*keys, *SOURCE).agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("place"),
        max_by(outcome, struct(*ARRIVAL_ORDER)).alias("applied"),
        max_by(outcome, struct(commit_millis(), *ARRIVAL_ORDER)).alias("newest"),
    )
    return (
        latest_per_key(per_source, keys, ["place"])
        .filter(~col("applied.row").eqNullSafe(col("newest.row")))
        .select(
            *keys,
            when(col("applied.row").isNull(), "deleted")
            .when(col("newest.row").isNull(), "revived")
            .otherwise("overwritten")
            .alias("damage"),
            try_subtract("newest.commit_ms", "applied.commit_ms").alias("stale_by_ms"),
        )
    )


def scattered_keys(effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Return the keys whose changes come through several partitions.

    A broker orders messages only within a partition, so these are the keys that a reader which
    falls behind in one partition can apply in the wrong order.
    """
    return (
        effects.groupBy(*keys, "partition_no")
        .count()
        .groupBy(*keys)
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("changes"),
            (F.sum("count") - F.max("count")).alias("stray_changes"),
        )
        .filter(col("partitions") > 1)
    )


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the keys on which two tables differ in the columns of ``old``.

    ``before`` is the old row and ``after`` the new one, or null where a table lacks the key.
    """

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, struct(*old.columns).alias(name))

    both = packed(old, "before").join(packed(new, "after"), list(keys), "full")
    return both.filter(~col("before").eqNullSafe(col("after")))


def reconcile(
    dump: DataFrame, replica: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the keys that are missing from ``replica``, surplus in it, or different."""
    values = [name for name in replica.columns if name not in keys]
    finding = (
        when(col("replica").isNull(), "missing")
        .when(col("dump").isNull(), "surplus")
        .otherwise("different")
        .alias("finding")
    )
    return (
        differences(replica, dump, keys)
        .toDF(*keys, "replica", "dump")
        .select(*keys, finding, *flatten("dump", values), *flatten("replica", values))
    )


def lag_percentiles(changes: DataFrame) -> DataFrame:
    """Summarize the time from commit to arrival per source database and hour.

    Snapshot reads are left out, because their time says when the snapshot began.
    """
    lag = try_subtract(epoch_millis("arrived_at"), col("ts_ms"))
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        changes.filter((col("op") != "r") & col("ts_ms").isNotNull())
        .groupBy("source_db", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("changes"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max(lag).alias("max_lag_ms"),
        )
    )
