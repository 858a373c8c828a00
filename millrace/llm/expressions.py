"""Building blocks for operators that run entirely as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Otherwise the optimizer may inline the expression into a lambda and re-evaluate it per element.
    """
    return transform(array(value), body)[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the zero-based start index of each sliding window of ``width`` items."""
    num_windows = size(items) - (width - 1)
    starts = when(num_windows > 0, sequence(lit(0), num_windows - 1)).otherwise(array())
    return transform(starts, func)


def join_words(words: Column, start: Column, width: int) -> Column:
    """Join ``width`` words with spaces, beginning at index ``start``."""
    return concat_ws(" ", *(words[start + offset] for offset in range(width)))


def total(
    items: Column, func: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Apply the integer-valued ``func`` to each item and return the sum as a long."""
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + func(item))
