"""Linear models fitted by Spark ML and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Round off floating-point noise from distributed summation order, so scores are reproducible.
_WEIGHT_DIGITS = 6


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit to the ``label`` column, and return the intercept plus the weighted sum of ``features``."""
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = estimator.fit(assembled)
    terms = [
        col(name) * round(float(weight), _WEIGHT_DIGITS)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    ]
    return sum(terms, lit(round(model.intercept, _WEIGHT_DIGITS)))
