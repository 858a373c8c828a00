"""One-minute-ahead traffic forecasting with an autoregressive model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    median,
    sequence,
    sqrt,
    when,
)

from millrace.functions.times import MINUTE, at, period_index, period_start
from millrace.models.linear import fit_linear
from millrace.operators.groups import get_column_bounds
from millrace.workspace import materialize

# Each feature is the median square-root count over an inclusive range of lags, in minutes. The
# three shortest lags track bursts, and the longer ranges give the baseline that traffic reverts to.
FEATURE_SPANS = {
    "last": (1, 1),
    "second_last": (2, 2),
    "third_last": (3, 3),
    "ten_minutes": (1, 10),
    "half_hour": (1, 30),
}

_RIDGE_PENALTY = 0.001


def forecast_minutes(minute_counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the minutes before ``cutoff``, and predict each remaining minute from its history.

    Counts are square-root transformed to stabilize their variance. If there is no training data
    before ``cutoff``, the forecast falls back to the previous minute's count.
    """
    examples = materialize(
        _build_examples(_fill_missing_minutes(minute_counts)), "forecast"
    )
    train_df = examples.filter(col("window_start") < at(cutoff))
    sqrt_prediction = col("last")
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        sqrt_prediction = fit_linear(regression, train_df, list(FEATURE_SPANS))
    predicted = F.pow(greatest(sqrt_prediction, lit(0.0)), 2).alias("predicted_count")
    holdout_df = examples.filter(col("window_start") >= at(cutoff))
    return holdout_df.select("window_start", "record_count", predicted)


def _fill_missing_minutes(minute_counts: DataFrame) -> DataFrame:
    """Index the series by minute, and fill gaps between the first and last with a count of 0."""
    minute = period_index("window_start", MINUTE).alias("minute")
    counts = materialize(minute_counts.select(minute, "record_count"), "minutes")
    first, last = get_column_bounds(counts, "minute")
    if first is None:
        return counts
    all_minutes = counts.sparkSession.range(first, last + 1).toDF("minute")
    return all_minutes.join(counts, "minute", "left").fillna(0)


def _build_examples(series: DataFrame) -> DataFrame:
    """Build lag features from earlier minutes only, with the square-root count as ``label``."""
    max_lag = max(end for _, end in FEATURE_SPANS.values())
    lag = col("age")
    sqrt_count = sqrt("record_count")
    features = [
        coalesce(median(when(lag.between(*span), sqrt_count)), lit(0.0)).alias(name)
        for name, span in FEATURE_SPANS.items()
    ]
    return (
        series.withColumn("age", explode(sequence(lit(0), lit(max_lag))))
        .groupBy(period_start(col("minute") + lag, MINUTE).alias("window_start"))
        .agg(
            F.max(when(lag == 0, col("record_count"))).alias("record_count"), *features
        )
        .dropna(subset="record_count")
        .withColumn("label", sqrt_count)
    )
