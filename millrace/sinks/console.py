"""Console sink. Rows are printed on the executors to avoid collecting them to the driver."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.encode import JSON_WRITE_OPTIONS
from millrace.sinks.logs import BatchLog
from millrace.streaming.run import CHECKPOINT_INTERVAL, Run

_STDOUT_FD = 1


def print_rows(df: DataFrame, device: str | None = None) -> None:
    """Print each row as a JSON line on the executors, to stdout or to ``device`` if given.

    Spark redirects task output to stderr, which in local mode is the terminal.
    """

    def print_partition(rows: Iterable[Row]) -> None:
        # Use one write per line so that lines from parallel tasks are not mixed together.
        with open(device or os.dup(_STDOUT_FD), "ab", buffering=0) as console:
            for (line,) in rows:
                console.write(f"{line}\n".encode())

    df.select(to_json(struct("*"), JSON_WRITE_OPTIONS)).foreachPartition(
        print_partition
    )


@dataclass(frozen=True)
class ConsoleSink:
    """Sink that prints every row of a stream and also appends it to ``copy``, if given."""

    copy: BatchLog | None = None
    device: str | None = None

    def start(
        self, df: DataFrame, run: Run, interval: timedelta = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        return run.each_batch(df, self._write, interval)

    def _write(self, batch_df: DataFrame, label: str) -> None:
        if self.copy:
            self.copy.append(batch_df, label)
        print_rows(batch_df, self.device)
