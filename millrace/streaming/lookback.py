"""Run a batch analysis with a bounded lookback window as an exactly-once stream.

This replaces stream-stream joins and rankings where they would pair up all events of a hot key or
collect an entire window into one state row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import at
from millrace.operators.groups import get_column_bounds, semi_join
from millrace.operators.windows import EVENT_TIME, WEIGHT
from millrace.sinks.logs import BatchLog, RecentRowStore
from millrace.streaming.run import Run


@dataclass(frozen=True, eq=False)
class LookbackAnalysis:
    """An analysis where each result depends only on the ``span`` ending at its ``settled_at``.

    ``due_times`` is an array column with the times at which an input row's results become final.
    If ``keys`` is set, a result depends only on rows with the same key values.
    """

    analyze: Callable[[DataFrame], DataFrame]
    span: timedelta
    settled_at: Column
    due_times: Column
    keys: Sequence[str] = ()

    def start(
        self, timed_df: DataFrame, time_col: str, output: BatchLog, run: Run
    ) -> StreamingQuery:
        """Write each result once, after the watermark passes it, and evict expired rows.

        The watermark trails the latest ``time_col`` value by ``run.disorder``. Each batch analyzes
        only the keys that have a result due, and skips the analysis if there are none.
        """
        df = timed_df.drop(EVENT_TIME)
        schema = df.drop(WEIGHT).schema
        recent_store = RecentRowStore(
            run.spark, run.path("recent"), schema, time_col, self.span + run.disorder
        )

        def process_batch(batch: DataFrame, label: str) -> None:
            if recent_store.has(label):
                return
            previous_max_time = recent_store.frontier()
            max_time = get_column_bounds(batch, time_col)[1]

            def is_due(timestamp: Column) -> Column:
                has_passed = timestamp < at(max_time - run.disorder)
                return has_passed & (
                    timestamp >= at(previous_max_time - run.disorder)
                    if previous_max_time
                    else True
                )

            new_rows = batch.filter(col(WEIGHT) > 0).drop(WEIGHT)
            all_rows = new_rows.unionByName(recent_store.read())
            due_rows = all_rows.filter(exists(self.due_times, is_due))
            if not due_rows.isEmpty():
                input_rows = (
                    semi_join(all_rows, due_rows, self.keys) if self.keys else all_rows
                )
                output.append(
                    self.analyze(input_rows).filter(is_due(self.settled_at)), label
                )
            recent_store.add(new_rows, max_time, label)

        return run.each_batch(df, process_batch)
