"""Models that predict next-year giving, first major gifts and giving capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    ln,
    right,
    when,
    zeroifnull,
)

from almoner.codes import MAJOR, CONSTITUENT_ID
from almoner.functions.predicates import has_level, is_hard_credit
from almoner.learning.features import (
    ACTIVITY_FEATURES,
    AS_OF_FY,
    RATING_FEATURES,
    summarize_activity_as_of,
    with_features,
)
from almoner.learning.regression import fit_linear_regression, fit_logistic_regression
from almoner.rules import CURRENT_FISCAL_YEAR
from almoner.session import materialize
from almoner.sources.readers import Sources

# Rated people whose id ends in one of these form the holdout set for the capacity model.
HOLDOUT_ID_SUFFIXES = ("0", "5")
# A linear model can extrapolate to extreme values, so estimates are clamped to valid money amounts.
LEAST_CAPACITY, GREATEST_CAPACITY = 0.01, 1e13


def next_year_giving_model(
    sources: Sources, as_of: int = CURRENT_FISCAL_YEAR - 1
) -> DataFrame:
    """Return each eligible person's giving probability and outcome for the year after ``as_of``."""
    gave_last_year = getbit("habit", lit(0)).eqNullSafe(1).alias("gave_last_year")
    forecast = _predict_gift_probability(
        sources, sources.gift, as_of, horizon=1, among=lit(True), shown=gave_last_year
    )
    return forecast.withColumnRenamed("outcome", "gave_next_year")


def major_gift_model(
    sources: Sources, as_of: int = CURRENT_FISCAL_YEAR - 5, horizon: int = 5
) -> DataFrame:
    """Return the probability and outcome of a first major gift within ``horizon`` years of ``as_of``."""
    not_yet_major = ~col("has_major_gift").eqNullSafe(True)
    largest_gift = zeroifnull("largest_gift").alias("prior_largest_gift")
    major_gifts = sources.gift.filter(has_level(MAJOR))
    forecast = _predict_gift_probability(
        sources, major_gifts, as_of, horizon, among=not_yet_major, shown=largest_gift
    )
    return forecast.withColumnRenamed("outcome", "became_major")


def capacity_estimate(sources: Sources, as_of: int = CURRENT_FISCAL_YEAR) -> DataFrame:
    """Estimate each eligible person's giving capacity from activity, training on research ratings.

    ``data_role`` indicates whether a person's rating was used for training ('train'), held out
    for evaluation ('check'), or is missing ('unrated').
    """
    data_role = (
        when(isnull("rating"), "unrated")
        .when(right(CONSTITUENT_ID, lit(1)).isin(*HOLDOUT_ID_SUFFIXES), "check")
        .otherwise("train")
    )
    summary = summarize_activity_as_of(sources, [as_of], all_activity=True).withColumns(
        {"known_capacity": col("rating"), "data_role": data_role}
    )
    output_cols = (CONSTITUENT_ID, "known_capacity", "data_role")
    examples = materialize(with_features(summary, ACTIVITY_FEATURES, output_cols))
    training = examples.filter(col("data_role") == "train")
    labelled = training.withColumn("log_capacity", ln("known_capacity"))
    estimate = exp(
        fit_linear_regression(labelled, list(ACTIVITY_FEATURES), "log_capacity")
    )
    clamped = greatest(lit(LEAST_CAPACITY), least(estimate, lit(GREATEST_CAPACITY)))
    return examples.select(*output_cols, clamped.alias("estimated_capacity"))


def _predict_gift_probability(
    sources: Sources,
    target_gifts: DataFrame,
    as_of: int,
    horizon: int,
    among: Column,
    shown: Column,
) -> DataFrame:
    """Predict the probability of a gift in ``target_gifts`` in the ``horizon`` years after ``as_of``.

    ``among`` filters the population, and ``shown`` is an extra column to include in the output.
    The model is trained on a snapshot from ``horizon`` years earlier, whose labels are known by
    ``as_of``. Later results are returned as ``outcome`` but never used for training.
    """
    snapshot_years = [as_of - horizon, as_of]
    outcomes = (
        target_gifts.filter(is_hard_credit())
        .withColumn(AS_OF_FY, explode(lit(snapshot_years)))
        .filter(col("fiscal_year").between(col(AS_OF_FY) + 1, col(AS_OF_FY) + horizon))
        .select(CONSTITUENT_ID, AS_OF_FY, lit(True).alias("outcome"))
        .distinct()
    )
    candidates = (
        summarize_activity_as_of(sources, snapshot_years)
        .filter(among)
        .select("*", shown)
    )
    extra_col = candidates.columns[-1]
    labelled = candidates.join(outcomes, [CONSTITUENT_ID, AS_OF_FY], "left").fillna(
        False, "outcome"
    )
    features = ACTIVITY_FEATURES | RATING_FEATURES
    passthrough_cols = (CONSTITUENT_ID, AS_OF_FY, extra_col, "outcome")
    examples = materialize(with_features(labelled, features, passthrough_cols))

    training, scoring = (
        examples.filter(col(AS_OF_FY) == year) for year in snapshot_years
    )
    probability = fit_logistic_regression(training, list(features), "outcome")
    return scoring.select(
        CONSTITUENT_ID, extra_col, probability.alias("probability"), "outcome"
    )
