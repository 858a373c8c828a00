"""Multi-column expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true where all ``columns`` are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Compare two structs or aliased DataFrames on ``columns`` using null-safe equality."""
    conditions = (
        col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}")) for name in columns
    )
    return reduce(operator.and_, conditions)


def flatten(struct: str, fields: Sequence[str]) -> list[Column]:
    """Select fields of a struct as ``<struct>_<field>``."""
    return [col(struct)[name].alias(f"{struct}_{name}") for name in fields]
