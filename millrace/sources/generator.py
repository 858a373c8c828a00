"""A source of random behavior events, for smoke and load tests without a broker."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    pmod,
    sha2,
    substring,
    xxhash64,
)

from millrace.functions.times import MILLISECOND, at, from_instant, interval

# Inclusive bounds of the generated ids.
DEFAULT_RANGES = {"user_id": (1, 100), "item_id": (1, 1000), "category_id": (1, 10)}

_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class BehaviorGenerator:
    """Generates deterministic events by hashing the seed, field name and row number.

    The same seed produces the same rows regardless of batching, partitioning or retries.
    """

    rows_per_second: int = 1
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=DEFAULT_RANGES.copy)
    behavior_length: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rows_per_second < 1 or self.behavior_length < 1:
            raise ValueError("the rate and the length of the behavior must be positive")
        if any(low > high for low, high in self.ranges.values()):
            raise ValueError(f"a range is empty: {self.ranges}")

    def live(self, spark: SparkSession) -> DataFrame:
        """Stream rows in real time, with wall-clock timestamps."""
        rate_df = spark.readStream.load(
            format="rate", rowsPerSecond=self.rows_per_second
        )
        return self._events(rate_df, from_instant("timestamp"))

    def unpaced(
        self, spark: SparkSession, start: datetime, rows_per_batch: int
    ) -> DataFrame:
        """Stream rows as fast as they are consumed; the rate applies to their event times."""
        rate_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=rows_per_batch
        )
        elapsed_ms = call_function(
            "div", col("value") * 1000, lit(self.rows_per_second)
        )
        return self._events(rate_df, at(start) + elapsed_ms * interval(MILLISECOND))

    def _events(self, rate_df: DataFrame, event_time: Column) -> DataFrame:
        id_columns = [
            (pmod(self._draw(name), lit(high - low + 1)) + low).alias(name)
            for name, (low, high) in {**DEFAULT_RANGES, **self.ranges}.items()
        ]
        digests = [
            sha2(self._draw(f"behavior {position}").cast("string"), 256)
            for position in range(0, self.behavior_length, _DIGEST_LENGTH)
        ]
        behavior = substring(concat(*digests), 1, self.behavior_length)
        return rate_df.select(
            col("value").alias("row_no"),
            *id_columns,
            behavior.alias("behavior"),
            event_time.alias("ts"),
        )

    def _draw(self, field_name: str) -> Column:
        return xxhash64(lit(self.seed), lit(field_name), "value")
