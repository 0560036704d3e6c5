"""Ridge regression models fitted with Spark ML and applied as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

# L2 penalty on standardized coefficients, as an equivalent number of rows. It stabilizes a fit on
# a few dozen major donors and has less effect as the data grows.
PRIOR_STRENGTH = 30.0
# Coefficients are rounded to this many decimal places. This removes floating-point noise caused
# by task completion order, so predictions are reproducible.
WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean ``label_col`` and return a probability expression."""
    log_odds = _fit_glm(training, feature_cols, label_col, "binomial")
    return 1 / (1 + exp(-log_odds))


def fit_linear_regression(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a linear regression on ``label_col`` and return a prediction expression."""
    return _fit_glm(training, feature_cols, label_col, "gaussian")


def _fit_glm(
    training: DataFrame, feature_cols: Sequence[str], label_col: str, family: str
) -> Column:
    """Fit a generalized linear model and return its linear predictor.

    With a few dozen features, Newton's method converges in a few passes.
    """
    labelled = training.withColumn("label", col(label_col).cast("double"))
    stats = labelled.selectExpr(
        "count(*) AS rows",
        *(
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread) AS {name}"
            for name in ("label", *feature_cols)
        ),
    ).first()
    nonconstant_cols = [
        name
        for name in feature_cols
        if (stats[name].spread or 0) > 10**-WEIGHT_DECIMALS
    ]
    if not nonconstant_cols or not stats.label.spread:
        return lit(_constant_predictor(stats.rows, stats.label.mean or 0.0, family))

    standardized = {
        name: f"({name} - {_format_double_literal(stats[name].mean)}) / {_format_double_literal(stats[name].spread)}"
        for name in nonconstant_cols
    }
    scaled = labelled.selectExpr("label", *standardized.values()).toDF(
        "label", *nonconstant_cols
    )
    vectors = VectorAssembler(
        inputCols=nonconstant_cols, outputCol="features"
    ).transform(scaled)
    vectors = vectors.select("label", "features").persist()
    try:
        # Spark divides the loss by the total row weight. In logistic regression, each row's
        # weight is its variance.
        total_weight = stats.rows * (
            stats.label.spread**2 if family == "binomial" else 1
        )
        penalty = float(f"{PRIOR_STRENGTH / total_weight:.3g}")
        model = GeneralizedLinearRegression(
            family=family, regParam=penalty, tol=1e-3
        ).fit(vectors)
    finally:
        vectors.unpersist()
    terms = (
        f"{_format_double_literal(w)} * {sql}"
        for w, sql in zip(model.coefficients, standardized.values())
    )
    return expr(" + ".join([_format_double_literal(model.intercept), *terms]))


def _constant_predictor(row_count: int, mean: float, family: str) -> float:
    """Return the intercept-only predictor: the mean, or Laplace-smoothed log-odds if binomial."""
    if family != "binomial":
        return mean
    return math.log((row_count * mean + 1) / (row_count * (1 - mean) + 1))


def _format_double_literal(value: float) -> str:
    return f"({value:.{WEIGHT_DECIMALS}f}D)"
