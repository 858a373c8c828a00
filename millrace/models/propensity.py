"""Short-term purchase propensity scoring with logistic regression."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from millrace.functions.times import HOUR, MILLISECOND, at, epoch_millis
from millrace.models.linear import fit_linear
from millrace.operators.groups import get_column_bounds
from millrace.workspace import materialize

HORIZON = 3 * HOUR
BEHAVIORS = ("view", "favorite", "cart", "buy")

_RIDGE_PENALTY = 0.01
_MAX_ITERATIONS = 25


def purchase_scores(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the event count and a ``score`` from 0 to 1 for each user active before ``cutoff``.

    Training labels are purchases in the last ``horizon`` before the cutoff, and training features
    come from the events before that window. The model then scores features from the full history.
    Events at or after the cutoff are never used.
    """
    label_start = cutoff - horizon
    is_label_purchase = (col("behavior") == "buy") & (col("ts") >= at(label_start))
    profiles = (
        events.filter(col("user_id").isNotNull() & (col("ts") < at(cutoff)))
        .groupBy("user_id")
        .agg(
            count("*").alias("history_rows"),
            _user_features(label_start, horizon).alias("earlier"),
            _user_features(cutoff, horizon).alias("present"),
            (count_if(is_label_purchase) > 0).cast("double").alias("label"),
        )
    )
    profiles = materialize(profiles, "profiles")
    examples = profiles.filter(col("earlier").isNotNull()).select("earlier.*", "label")
    if get_column_bounds(examples, "label") == (0, 1):
        regression = LogisticRegression(
            regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS
        )
        log_odds = fit_linear(regression, examples, examples.drop("label").columns)
    else:
        # Training needs both classes, so fall back to a purchase-intent heuristic.
        log_odds = col("cart") + col("buy") - col("view")
    score = (1 / (1 + exp(-log_odds))).alias("score")
    return profiles.select("*", "present.*").select("user_id", "history_rows", score)


def _user_features(as_of: datetime, lookback: timedelta) -> Column:
    """Aggregate a user's events before ``as_of`` into a feature struct; null if there are none."""
    in_history = col("ts") < at(as_of)
    last_seen = F.max(when(in_history, col("ts")))
    idle_millis = epoch_millis(at(as_of)) - epoch_millis(last_seen)
    raw_features = {
        **{
            name: count_if(in_history & (col("behavior") == name)) for name in BEHAVIORS
        },
        "recent_events": count_if(in_history & (col("ts") >= at(as_of - lookback))),
        "idleness": least(idle_millis / (lookback / MILLISECOND), lit(1.0)),
    }
    features = [log1p(value).alias(name) for name, value in raw_features.items()]
    return when(last_seen.isNotNull(), struct(*features))
