"""Convert CDC changes to row images and derive table state from them.

*Images* are the rows of a changelog: ``+I`` for an insert, ``-U`` and ``+U`` for the before and
after images of an update, ``-D`` for a delete. *Effects* are the images that determine state: one
upsert or delete per change and key, with deletes flagged ``removed``. *Transitions* are the effects
that are not no-ops.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from millrace.functions.columns import all_not_null, null_safe_equal
from millrace.functions.times import at, epoch_millis
from millrace.operators.groups import latest_per_key
from millrace.operators.timeline import Timeline
from millrace.schemas import ARRIVAL_ORDER, PRIMARY_KEY, SOURCE_COLUMNS

REMOVED = "removed"
IMAGE_ORDER = (*ARRIVAL_ORDER, "image_no")
CHANGE_COLUMNS = (*IMAGE_ORDER, "row_kind", REMOVED, "ts_ms", *SOURCE_COLUMNS)


def get_row_columns(images: DataFrame) -> list[str]:
    """Return the column names of the replicated row, excluding change metadata."""
    return [name for name in images.columns if name not in CHANGE_COLUMNS]


def row_after_image(images: DataFrame) -> Column:
    """Return the row as a struct after applying an image, or null if the image removes it."""
    return when(~col(REMOVED), struct(*get_row_columns(images)))


def commit_millis() -> Column:
    """Return the commit time in epoch milliseconds, falling back to the arrival time."""
    return coalesce("ts_ms", epoch_millis("arrived_at"))


def is_committed_by(cutoff: datetime | None) -> Column:
    """Match changes committed at or before ``cutoff``. Always false if ``cutoff`` is None."""
    return commit_millis() <= epoch_millis(at(cutoff)) if cutoff else lit(False)


def to_changelog(changes: DataFrame) -> DataFrame:
    """Explode rows with ``before`` and ``after`` structs into one row per image."""
    return _explode_images(changes, _build_image_array(changes, lit(True)))


def effect_array(changes: DataFrame, keys: Sequence[str]) -> Column:
    """Return an array of both images of each change, with ``row`` null unless it is an effect."""
    return _build_image_array(
        changes, col("after").isNull() | ~null_safe_equal("before", "after", keys)
    )


def extract_keyed_effects(
    changes: DataFrame, keys: Sequence[str] = PRIMARY_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the effects with no null key columns, passing through the ``carry`` columns."""
    return _explode_images(changes, effect_array(changes, keys), carry).filter(
        all_not_null(keys)
    )


def _build_image_array(changes: DataFrame, include_before: Column) -> Column:
    before, after = col("before"), col("after")
    conflicting_names = set(changes.schema["after"].dataType.names) & set(
        CHANGE_COLUMNS
    )
    if conflicting_names:
        raise ValueError(f"row fields must not be named {sorted(conflicting_names)}")
    is_update = before.isNotNull() & after.isNotNull()

    def build_image(
        row: Column, removed: bool, image_no: Column, row_kind: Column
    ) -> Column:
        return struct(
            image_no.alias("image_no"),
            row_kind.alias("row_kind"),
            lit(removed).alias(REMOVED),
            row.alias("row"),
        )

    before_kind = when(is_update, "-U").otherwise("-D")
    after_kind = when(is_update, "+U").otherwise("+I")
    return array(
        build_image(when(include_before, before), True, lit(0), before_kind),
        build_image(after, False, is_update.cast("int"), after_kind),
    )


def _explode_images(
    changes: DataFrame, images: Column, carry: Sequence[str] = ()
) -> DataFrame:
    passthrough_cols = [
        name for name in changes.columns if name in (*CHANGE_COLUMNS, *carry)
    ]
    return (
        changes.select(*passthrough_cols, inline(images))
        .filter(col("row").isNotNull())
        .select(*passthrough_cols, "image_no", "row_kind", REMOVED, "row.*")
    )


def get_latest_effects(
    effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the latest upsert or delete for each key, with its arrival order columns."""
    value_cols = [name for name in get_row_columns(effects) if name not in keys]
    return latest_per_key(
        effects.select(*keys, *value_cols, REMOVED, *ARRIVAL_ORDER), keys
    )


def compute_final_state(
    effects: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Return the result of applying ``effects`` to an empty table."""
    return (
        get_latest_effects(effects, keys)
        .filter(~col(REMOVED))
        .drop(REMOVED, *ARRIVAL_ORDER)
    )


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark every row as an upsert effect."""
    return df.withColumn(REMOVED, lit(False))


def compute_transitions(
    effects: DataFrame, initial_state: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the effects that change state, with their actual ``before`` and ``after`` rows.

    ``initial_state`` is the table before the first effect. Redundant upserts and deletes of missing
    keys are dropped as no-ops, regardless of the before images in their messages.
    """
    initial_rows = initial_state.select(
        *keys, struct(*get_row_columns(effects)).alias("after")
    )
    effect_rows = effects.select(
        *keys, *ARRIVAL_ORDER, row_after_image(effects).alias("after")
    )
    history = effect_rows.unionByName(initial_rows, allowMissingColumns=True)
    return (
        Timeline.by_arrival(keys)
        .with_previous(history, "after", "before")
        .filter(col("arrived_at").isNotNull() & ~col("before").eqNullSafe(col("after")))
    )
