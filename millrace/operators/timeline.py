"""Skew-resistant window operations over the ordered rows of each key.

``Window.partitionBy(key)`` sends all of a key's rows to a single task, which stalls the job as
soon as one account owns a large share of them. A ``Timeline`` splits each key's rows into
consecutive slices, processes the slices in parallel, and merges the results using at most two
rows per slice. Slices can be subdivided into parts in the same way, which distributes a burst
within a single slice. The results match those of the plain window functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.times import period_index
from millrace.operators.offsets import offset_block
from millrace.schemas import ARRIVAL_ORDER

SLICE_LENGTH = timedelta(seconds=10)

_SLICE, _PART = "_slice", "_part"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True, eq=False)
class Timeline:
    """A per-key row ordering, split into slices for parallel processing.

    ``order`` must have no ties within a key, and ``slice_of`` must be non-decreasing along it.
    The optional ``part_of`` must also be non-decreasing, and finer-grained than ``slice_of``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column
    backwards: bool = False
    part_of: Column | None = None

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        slice_length: timedelta = SLICE_LENGTH,
        backwards: bool = False,
    ) -> Timeline:
        """Slice by the first column of ``order``, which must be a timestamp."""
        return cls(keys, order, period_index(order[0], slice_length), backwards)

    @classmethod
    def by_arrival(
        cls,
        keys: Sequence[str],
        order: Sequence[str] = ARRIVAL_ORDER,
        backwards: bool = False,
    ) -> Timeline:
        """Slice messages by arrival time, subdividing by timestamp, partition and offset block."""
        part = struct("arrived_at", "partition_no", offset_block("msg_offset"))
        return cls(
            keys, order, period_index("arrived_at", SLICE_LENGTH), backwards, part
        )

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the previous row's ``value_col``, or null in a key's first row."""
        is_first = col("_first")
        is_last = col("_last")
        levels = list(self._levels())
        initial_cols = {output_col: lit(None), "_first": lit(True), "_last": lit(True)}
        flagged_df = df.withColumns(self._levels() | initial_cols)
        partition_cols = levels
        for depth in reversed(range(len(levels) + 1)):
            window = self._window(partition_cols, self.order)
            flagged_df = flagged_df.withColumns(
                {
                    output_col: when(is_first, lag(value_col).over(window)).otherwise(
                        col(output_col)
                    ),
                    "_first": is_first & lag(lit(True)).over(window).isNull(),
                    "_last": is_last & lead(lit(True)).over(window).isNull(),
                }
            )
            # Only boundary rows share a window partition at the next level, where each group's
            # first row directly follows the previous group's last row.
            partition_cols = [
                *levels[: depth - 1],
                when(~is_first & ~is_last, struct(*levels)),
            ]
        return flagged_df.select(*df.columns, output_col)

    def with_running_total(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the inclusive running sum of ``value``. Keys must be non-null."""
        running_window = self._window([*self._levels()], self.order).rowsBetween(
            _UNBOUNDED_PRECEDING, 0
        )
        running_total = zeroifnull("_earlier") + F.sum(value).over(running_window)
        sliced_df = self._with_earlier_slices(df, value, F.sum, _null_safe_add)
        return sliced_df.select(*df.columns, running_total.alias(output_col))

    def with_earlier_maximum(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the maximum ``value`` of preceding rows. Keys must be non-null."""
        preceding_window = self._window([*self._levels()], self.order).rowsBetween(
            _UNBOUNDED_PRECEDING, -1
        )
        preceding_max = greatest("_earlier", F.max(value).over(preceding_window))
        sliced_df = self._with_earlier_slices(df, value, F.max, greatest)
        return sliced_df.select(*df.columns, preceding_max.alias(output_col))

    def as_of_join(
        self, left_df: DataFrame, right_df: DataFrame, value_col: str
    ) -> DataFrame:
        """Add ``value_col`` from the key's latest right row at or before each left row, or null.

        ``value_col`` must be a non-null column of ``right_df``. It is looked up once per distinct
        key and position, so left rows with the same join key are never all sorted by one task.
        """
        join_keys = [*self.keys, *self.order]
        slice_keys = [*self.keys, _SLICE]
        lookup_keys_df = (
            left_df.select(*join_keys)
            .dropna()
            .distinct()
            .withColumn(_SLICE, self.slice_of)
        )
        right_df = right_df.select(*join_keys, value_col, self.slice_of.alias(_SLICE))
        is_right_row = col(value_col).isNotNull()

        last_by = min_by if self.backwards else max_by
        slice_end_df = right_df.groupBy(*slice_keys).agg(
            last_by(value_col, struct(*self.order)).alias(value_col)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(
            self._sorted(_SLICE), is_right_row
        )
        slice_start_df = _lookup_last_value(
            lookup_keys_df.select(*slice_keys).distinct(),
            slice_end_df,
            value_col,
            key_window,
        )

        # A value carried over from earlier slices has null order columns, so it sorts first.
        slice_window = Window.partitionBy(*slice_keys).orderBy(
            *map(self._sorted, self.order), ~is_right_row
        )
        values_df = right_df.unionByName(slice_start_df, allowMissingColumns=True)
        matched_df = _lookup_last_value(
            lookup_keys_df, values_df, value_col, slice_window
        )
        return left_df.join(matched_df, join_keys, "left").select(
            *left_df.columns, value_col
        )

    def _levels(self) -> dict[str, Column]:
        return {_SLICE: self.slice_of} | (
            {} if self.part_of is None else {_PART: self.part_of}
        )

    def _with_earlier_slices(
        self,
        df: DataFrame,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add slice and part columns, plus ``_earlier``: the aggregate of all preceding ones."""
        sliced_df = df.withColumns(self._levels())
        group_keys = [*self.keys, *self._levels()]
        totals_df = sliced_df.groupBy(*group_keys).agg(aggregate(value).alias("_own"))
        group_total = col("_own")
        prefix_in_slice = col("_in_slice")
        is_last_part = col("_last")

        def aggregate_preceding(
            total: Column, partition_cols: Sequence[Column | str], order_col: str
        ) -> Column:
            return aggregate(total).over(
                self._window(partition_cols, [order_col]).rowsBetween(
                    _UNBOUNDED_PRECEDING, -1
                )
            )

        if self.part_of is None:
            prefix_total = aggregate_preceding(group_total, [], _SLICE)
        else:
            has_no_next_part = (
                lead(lit(True)).over(self._window([_SLICE], [_PART])).isNull()
            )
            part_cols = {
                "_in_slice": aggregate_preceding(group_total, [_SLICE], _PART),
                "_last": has_no_next_part,
            }
            # The slice total is derived from its last part, avoiding a second aggregation of the rows.
            # Only last parts share a window across slices; each propagates the result to its slice.
            prefix_across_slices = aggregate_preceding(
                combine(prefix_in_slice, group_total),
                [when(~is_last_part, struct(_SLICE))],
                _SLICE,
            )
            totals_df = totals_df.withColumns(part_cols).withColumn(
                "_opening", when(is_last_part, prefix_across_slices)
            )
            slice_start_total = F.max("_opening").over(
                Window.partitionBy(*self.keys, _SLICE)
            )
            prefix_total = combine(slice_start_total, prefix_in_slice)
        return sliced_df.join(
            totals_df.select(*group_keys, prefix_total.alias("_earlier")),
            group_keys,
            "left",
        )

    def _window(
        self, partition_cols: Sequence[Column | str], order: Sequence[str]
    ) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(
            *map(self._sorted, order)
        )

    def _sorted(self, col_name: str) -> Column:
        return (
            desc_nulls_first(col_name) if self.backwards else asc_nulls_first(col_name)
        )


def _null_safe_add(one: Column, other: Column) -> Column:
    return zeroifnull(one) + zeroifnull(other)


def _lookup_last_value(
    lookup_keys_df: DataFrame, values_df: DataFrame, value_col: str, window: WindowSpec
) -> DataFrame:
    """Forward-fill ``value_col`` onto the lookup keys over ``window``, dropping unmatched keys."""
    last_value = last(value_col, ignorenulls=True).over(
        window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    return (
        lookup_keys_df.unionByName(values_df, allowMissingColumns=True)
        .select(
            *lookup_keys_df.columns,
            when(col(value_col).isNull(), last_value).alias(value_col),
        )
        .filter(col(value_col).isNotNull())
    )
