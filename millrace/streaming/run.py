"""Start streaming queries and configure their checkpoint locations and triggers."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import filesystem
from millrace.functions.times import format_duration
from millrace.session import (
    SKEW_JOIN_SETTINGS,
    single_machine_settings,
    scoped_settings,
    get_unset_defaults,
)
from millrace.workspace import cached, new_scratch_path

CHECKPOINT_INTERVAL = timedelta(seconds=60)
END_OF_TIME = datetime.max
# For runs immediately followed by more input, which closes the same windows a no-data batch would.
NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    # Keep state on disk, and upload only each batch's changes when checkpointing.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge rows into sessions before the shuffle to reduce skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Within a batch, apply AQE to cached plans too, so small results are written as few files.
_BATCH_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_QUERY_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, str], None]


class Pace(Enum):
    """Determines when a run stops.

    ``CONTINUOUS`` runs until it is stopped. ``CATCH_UP`` processes the available data and stops,
    leaving open windows for the next run. ``DRAIN`` also closes them, and must be a job's last run.
    """

    CONTINUOUS = "continuous"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


@dataclass(frozen=True)
class Run:
    """A single run of a job. Runs that share a ``folder`` resume from the same checkpoint.

    ``interval`` overrides the job's default trigger interval. ``disorder`` is the watermark delay:
    how far event times may be out of order across micro-batches, for example due to clock skew.
    Once a run has caught up, it closes the windows before ``complete_until`` even if no later row
    has arrived.
    """

    spark: SparkSession
    name: str
    folder: str
    pace: Pace = Pace.CONTINUOUS
    interval: timedelta | None = None
    disorder: timedelta = timedelta(0)
    settings: Mapping[str, str] = field(default_factory=dict)
    complete_until: datetime | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str, mode: Pace = Pace.DRAIN) -> Run:
        """Return a fresh run in the shared scratch directory, with a zero trigger interval."""
        folder = new_scratch_path(spark, purpose)
        return cls(
            spark, folder.rpartition("/")[2], folder, mode, interval=timedelta(0)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def is_first(self) -> bool:
        return not filesystem.exists(self.spark, self.path("checkpoint/metadata"))

    def with_settings(self, settings: Mapping[str, str]) -> Run:
        return replace(self, settings={**settings, **self.settings})

    def start(
        self, writer: DataStreamWriter, interval: timedelta = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start ``writer``, checkpointing after every micro-batch.

        A run that has to close windows first blocks until the backlog is processed, however many
        batches that takes, and only then writes a heartbeat to advance the watermark.
        """
        if self.pace is Pace.CONTINUOUS:
            interval = interval if self.interval is None else self.interval
            return self._launch(
                writer.trigger(processingTime=format_duration(interval))
            )
        writer = writer.trigger(availableNow=True)
        heartbeat_time = END_OF_TIME if self.pace is Pace.DRAIN else self.complete_until
        if heartbeat_time and filesystem.exists(self.spark, self.path("clock")):
            self.with_settings(NO_IDLE_BATCHES)._launch(writer).awaitTermination()
            heartbeat_file = f"clock/{heartbeat_time:%Y%m%d}-{uuid.uuid4().hex}"
            filesystem.write_text(
                self.spark, self.path(heartbeat_file), heartbeat_time.isoformat()
            )
        return self._launch(writer)

    def each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        interval: timedelta = CHECKPOINT_INTERVAL,
        *,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Cache each non-empty micro-batch and pass it to ``handler`` along with its label.

        The label is an idempotency key: it stays the same when a batch is retried after a failure,
        and is unique across batches, including those of other checkpoints.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            # count() evaluates every partition, which stateful operators need to commit their state.
            with scoped_settings(session, _BATCH_SETTINGS), cached(batch):
                if batch.count():
                    handler(batch, f"{uuid.UUID(query_id).hex}_{batch_id}")

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch), interval
        )

    def ticks(self) -> DataFrame:
        """Stream the heartbeat timestamps that runs wrote to close windows, as column ``tick``."""
        was_drained = filesystem.glob(
            self.spark, self.path(f"clock/{END_OF_TIME:%Y%m%d}-*")
        )
        if was_drained and self.pace is not Pace.DRAIN:
            raise ValueError(f"{self.folder} was drained, so any new row would be late")
        filesystem.make_directory(self.spark, self.path("clock"))
        lines = self.spark.readStream.text(self.path("clock"))
        return lines.select(col("value").cast("timestamp_ntz").alias("tick"))

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config on start, so lock to avoid picking up another query's.
        with _QUERY_START_LOCK, scoped_settings(
            self.spark, {**self._default_settings(), **self.settings}
        ):
            return writer.start(
                queryName=self.name, checkpointLocation=self.path("checkpoint")
            )

    def _default_settings(self) -> dict[str, str]:
        defaults = _STATE_SETTINGS | single_machine_settings(self.spark)
        if filesystem.is_local(self.spark, self.folder):
            defaults |= _LOCAL_DISK_SETTINGS
        return get_unset_defaults(self.spark, defaults)


def parse_batch_id(label: str) -> int:
    """Return the zero-based micro-batch id encoded in ``label``."""
    return int(label.rpartition("_")[2])


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the block exits, including on an exception."""
    try:
        yield query
    finally:
        query.stop()
