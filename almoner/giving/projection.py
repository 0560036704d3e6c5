"""Donor projections using a Markov chain over giving levels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from almoner.codes import ANNUAL, GIFT_LEVELS, LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.predicates import has_level
from almoner.giving.campaign import filter_campaign_gifts
from almoner.rules import CAMPAIGN, Years

# A donor's state is their highest gift level in a year, encoded as an index into this tuple.
STATES = ("None", *GIFT_LEVELS)


def level_transitions(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Aggregate donor-years and giving by ``state`` and ``next_state`` (null in the last year).

    Any gift level other than Major or Leadership counts as Annual.
    """
    level = (
        when(has_level(MAJOR), STATES.index(MAJOR))
        .when(has_level(LEADERSHIP), STATES.index(LEADERSHIP))
        .otherwise(STATES.index(ANNUAL))
    )
    # Each donor's map has at most one entry per year, regardless of gift count.
    donor_histories = (
        filter_campaign_gifts(gift, years)
        .groupBy(CONSTITUENT_ID, "fiscal_year")
        .agg(
            struct(
                F.max(level).alias("state"), F.sum("gift_amount").alias("sum")
            ).alias("gave")
        )
        .groupBy(CONSTITUENT_ID)
        .agg(
            map_from_entries(collect_list(struct("fiscal_year", "gave"))).alias(
                "calendar"
            )
        )
    )

    def get_year_summary(year: Column) -> Column:
        return try_element_at("calendar", year)

    year = col("fiscal_year")
    state, next_state = (
        zeroifnull(get_year_summary(fy)["state"]) for fy in (year, year + 1)
    )
    return (
        donor_histories.withColumn("fiscal_year", years.each())
        .groupBy(
            state.alias("state"),
            when(year < years.last, next_state).alias("next_state"),
        )
        .agg(
            F.count("*").alias("people"),
            F.sum(get_year_summary(year)["sum"]).alias("giving"),
        )
    )


def giving_level_projection(
    gift: DataFrame, years: Years = CAMPAIGN, years_ahead: int = 10
) -> DataFrame:
    """Project expected donor counts and giving at each level for the years after ``years``.

    Transition probabilities come from historical rates; a state with no observed outgoing
    transitions is absorbing. Each level's mean giving per donor-year is held constant.
    """
    num_states = len(STATES)
    transition_counts = np.zeros((num_states, num_states))
    last_year_counts = np.zeros(num_states)
    giving = np.zeros(num_states)
    # Safe to collect: at most 20 rows (four states, each with four next states or null).
    for state, next_state, count, amount in level_transitions(gift, years).collect():
        giving[state] += float(amount or 0)
        if next_state is None:
            last_year_counts[state] = count
        else:
            transition_counts[state, next_state] = count

    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(num_states), where=row_totals > 0
    )
    mean_giving = giving / np.maximum(row_totals.ravel() + last_year_counts, 1)
    horizons = np.arange(1, years_ahead + 1, dtype=np.int32)
    expected_counts = np.array(
        [
            last_year_counts @ np.linalg.matrix_power(transition_matrix, steps)
            for steps in horizons
        ]
    )
    projection = {
        "fiscal_year": np.repeat(horizons + years.last, num_states),
        "giving_state": STATES * years_ahead,
        "expected_people": expected_counts.ravel(),
        "expected_giving": (expected_counts * mean_giving).ravel(),
    }
    return gift.sparkSession.createDataFrame(pa.table(projection))
