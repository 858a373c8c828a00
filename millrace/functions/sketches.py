"""Mergeable distinct-count sketches (HyperLogLog) of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of ``column`` into a sketch.

    Values are hashed first, because the sketch itself would ignore the empty string.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), REGISTER_BITS
    )


def estimate_distinct_count(sketch: Column) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))
