"""Replay a stored table as a stream with controlled micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, lit
from pyspark.sql.streaming import StreamingQuery

from millrace import filesystem
from millrace.functions.times import HOUR, period_index
from millrace.operators.offsets import offset_block
from millrace.operators.timeline import Timeline
from millrace.sources.files import read_parquet_stream
from millrace.streaming.run import Pace, Run, running
from millrace.workspace import new_scratch_path


class BatchFeeder:
    """Partitions ``rows`` by the integer ``batch_number`` and releases the batches into ``inbox``.

    The table is read and written once, without a shuffle, regardless of the number of batches.
    """

    def __init__(self, rows: DataFrame, batch_number: Column) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        scratch_dir = new_scratch_path(self._spark, "deliveries")
        self.inbox = f"{scratch_dir}/inbox"
        filesystem.make_directory(self._spark, self.inbox)
        rows.withColumn("delivery", batch_number).write.parquet(
            f"{scratch_dir}/held", partitionBy="delivery"
        )
        staged_paths = filesystem.glob(self._spark, f"{scratch_dir}/held/delivery=*")
        self._held = {int(path.rpartition("=")[2]): path for path in staged_paths}

    @classmethod
    def hourly(cls, rows: DataFrame) -> BatchFeeder:
        """Create one batch per clock hour of ``arrived_at``."""
        return cls(rows, period_index("arrived_at", HOUR))

    @classmethod
    def by_offset(cls, messages: DataFrame, max_per_partition: int) -> BatchFeeder:
        """Batch up to ``max_per_partition`` messages per partition, like a rate-limited broker."""
        timeline = Timeline(
            ["partition_no"], ["msg_offset"], offset_block("msg_offset")
        )
        numbered = timeline.with_running_total(messages, lit(1), "messages_so_far")
        return cls(numbered, ceil(col("messages_so_far") / max_per_partition))

    def stream(self) -> DataFrame:
        return read_parquet_stream(self._spark, self.inbox, self._schema)

    def release(self, batch_number: int) -> None:
        """Move a staged batch into the inbox. Does nothing if the batch has no rows."""
        if batch_number in self._held:
            filesystem.move(
                self._spark,
                self._held.pop(batch_number),
                f"{self.inbox}/{batch_number}",
            )

    def replay(
        self,
        start_job: Callable[[Run], StreamingQuery],
        run: Run,
        stop_after: int | None = None,
    ) -> None:
        """Run a job over the remaining batches, one micro-batch each, then stop it."""
        batch_numbers = sorted(self._held)[:stop_after]
        if filesystem.moves_atomically(self._spark, self.inbox):
            with running(start_job(replace(run, pace=Pace.CONTINUOUS))) as query:
                for batch_number in batch_numbers:
                    self.release(batch_number)
                    query.processAllAvailable()
        else:
            # Without atomic moves a running job could read a partial batch, so restart it for each.
            for batch_number in batch_numbers:
                self.release(batch_number)
                start_job(replace(run, pace=Pace.CATCH_UP)).awaitTermination()
