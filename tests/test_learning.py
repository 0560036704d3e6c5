"""Tests that the fitted models beat simple baselines on held-out data without label leakage."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from almoner.learning.predictions import (
    capacity_estimate,
    major_gift_model,
    next_year_giving_model,
)
from almoner.learning.recommendations import fund_recommendations
from almoner.learning.segments import SEGMENT_INPUT_COLUMNS, prospect_segments
from almoner.model.people import person_prospect_model
from almoner.model.scoring import AFFINITY, PROPENSITY, get_eligible_ids
from almoner.sources.readers import Sources, read_sources
from tests.messy_data import generate_messy_tables
from tests.tables import make_df, gift, external_gift, person, rows

ID = "constituent_id"


@pytest.fixture(scope="module")
def sources(spark, sample_data) -> Sources:
    return read_sources(spark, str(sample_data / "sf0.01"))


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index(ID).sort_index()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.astype(float).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def filter_sources_as_of(sources: Sources, year: int) -> Sources:
    return sources._replace(
        gift=sources.gift.where(col("fiscal_year") <= year).repartition(3),
        engagement=sources.engagement.where(col("fiscal_year") <= year),
        external_giving=sources.external_giving.where(col("gift_year") < year),
    )


def test_next_year_model_beats_prior_year_baseline_without_leakage(sources):
    predictions = to_pandas_by_id(next_year_giving_model(sources))
    probabilities = predictions.probability
    labels = predictions.gave_next_year
    assert (
        predictions.index.is_unique
        and len(predictions) == get_eligible_ids(sources.constituent).count()
    )
    for column, year in (("gave_last_year", 2017), ("gave_next_year", 2018)):
        donor_ids = to_pandas_by_id(
            sources.gift.where(f"is_hard_credit AND fiscal_year = {year}")
        ).index
        assert (predictions[column] == predictions.index.isin(donor_ids)).all()
    assert compute_roc_auc(probabilities, labels) > compute_roc_auc(
        predictions.gave_last_year, labels
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)
    assert to_pandas_by_id(
        next_year_giving_model(filter_sources_as_of(sources, 2017))
    ).probability.equals(probabilities)


def test_major_gift_model_beats_largest_gift_baseline_without_leakage(sources):
    predictions = to_pandas_by_id(major_gift_model(sources))
    major_gifts_df = sources.gift.where("is_hard_credit AND gift_level = 'Major'")
    first_major_year = to_pandas_by_id(
        major_gifts_df.groupBy(ID).agg(F.min("fiscal_year").alias("year"))
    ).year
    eligible_ids = to_pandas_by_id(get_eligible_ids(sources.constituent)).index
    assert predictions.index.equals(
        eligible_ids.difference(first_major_year[first_major_year <= 2013].index)
    )
    assert predictions.became_major.equals(
        first_major_year.reindex(predictions.index).between(2014, 2018)
    )

    baseline_auc = compute_roc_auc(
        predictions.prior_largest_gift, predictions.became_major
    )
    assert compute_roc_auc(predictions.probability, predictions.became_major) > max(
        baseline_auc, 0.55
    )
    assert to_pandas_by_id(
        major_gift_model(filter_sources_as_of(sources, 2013))
    ).probability.equals(predictions.probability)


def test_capacity_estimate_beats_mean_baseline_without_leakage(sources):
    predictions = to_pandas_by_id(capacity_estimate(sources))
    log_capacity = np.log(predictions.known_capacity.astype(float))
    is_held_out = predictions.data_role == "check"
    errors = (np.log(predictions.estimated_capacity) - log_capacity)[is_held_out]
    baseline_errors = (
        log_capacity[predictions.data_role == "train"].mean()
        - log_capacity[is_held_out]
    )
    assert np.sqrt((errors**2).mean()) <= 0.95 * np.sqrt((baseline_errors**2).mean())

    masked_rating = when(~col(ID).rlike("[05]$"), col("research_rating_amt"))
    masked_df = sources.constituent.withColumn("research_rating_amt", masked_rating)
    masked_predictions = to_pandas_by_id(
        capacity_estimate(sources._replace(constituent=masked_df))
    )
    assert masked_predictions.estimated_capacity.equals(predictions.estimated_capacity)


@pytest.mark.parametrize(
    "tables",
    [generate_messy_tables(), {"constituent": [person("C1")]}],
    ids=["messy", "no activity"],
)
def test_predictions_stay_in_range_with_sparse_training_data(data, tables):
    sparse_sources = data.add(**tables).sources()
    for model in (next_year_giving_model, major_gift_model):
        assert to_pandas_by_id(model(sparse_sources)).probability.between(0, 1).all()
    assert (
        to_pandas_by_id(capacity_estimate(sparse_sources))
        .estimated_capacity.between(0.001, 1e14)
        .all()
    )


def test_segments_converge_with_inertia_no_higher_than_grades(sources):
    prospects = to_pandas_by_id(
        prospect_segments(person_prospect_model(sources, columns=SEGMENT_INPUT_COLUMNS))
    )
    scores = prospects[[AFFINITY, PROPENSITY]]
    centroids = prospects.groupby("segment")[
        ["centre_affinity", "centre_propensity"]
    ].first()
    assert (
        list(centroids.index) == list("ABCD")
        and centroids.sum(axis=1).is_monotonic_decreasing
    )
    np.testing.assert_allclose(scores.groupby(prospects.segment).mean(), centroids)
    distances = ((scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index[distances.argmin(axis=1)]) == list(prospects.segment)

    def compute_inertia(groups: pd.Series) -> float:
        return (
            ((scores - scores.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(prospects.segment) <= compute_inertia(
        prospects.prospect_grade
    )


def test_segment_count_does_not_exceed_distinct_scores(spark):
    prospects = [
        ("C1", 1, 2, "A"),
        ("C2", 2, 1, "B"),
        ("C3", 1, 2, "C"),
        ("C4", -2, 0, "D"),
    ]
    model_df = make_df(spark, "a string, b int, c int, d string", prospects).toDF(
        *SEGMENT_INPUT_COLUMNS
    )
    segments = dict(rows(prospect_segments(model_df), ID, "segment"))
    assert segments == {"C1": "B", "C2": "A", "C3": "B", "C4": "C"}


def test_recommendations_beat_popularity_baseline_without_leakage(sources):
    train_funds = defaultdict(set)
    held_out_funds = defaultdict(set)
    recs_by_donor = defaultdict(list)
    gifts_df = (
        sources.gift.where("is_hard_credit")
        .select(ID, "fund_code", "fiscal_year")
        .dropna()
    )
    for donor_id, fund, year in rows(gifts_df):
        (train_funds if year <= 2015 else held_out_funds)[donor_id].add(fund)
    result = sorted(rows(fund_recommendations(sources.constituent, sources.gift)))
    for donor_id, rank, fund, score in result:
        recs_by_donor[donor_id].append((rank, fund, score))

    assert set(recs_by_donor) == set(train_funds) & set(
        to_pandas_by_id(get_eligible_ids(sources.constituent)).index
    )
    donor_counts = Counter(fund for funds in train_funds.values() for fund in funds)
    popular_funds = sorted(donor_counts, key=lambda fund: (-donor_counts[fund], fund))
    hits = baseline_hits = 0
    for donor_id, recs in recs_by_donor.items():
        ranks, funds, scores = map(list, zip(*recs))
        candidate_funds = [
            fund for fund in popular_funds if fund not in train_funds[donor_id]
        ]
        assert ranks == [1, 2, 3, 4, 5][: len(candidate_funds)]
        assert len(set(funds) & set(candidate_funds)) == len(funds)
        assert scores == sorted(scores, reverse=True)
        hits += bool(held_out_funds[donor_id] & set(funds))
        baseline_hits += bool(held_out_funds[donor_id] & set(candidate_funds[:5]))
    assert hits > 1.5 * baseline_hits
    assert (
        sorted(rows(fund_recommendations(*filter_sources_as_of(sources, 2015)[:2])))
        == result
    )


def test_recommendations_are_limited_to_funds_not_yet_supported(data):
    funds_by_donor = {"all": "abc", "two": "aab", "one": ["c", None], "deceased": "a"}
    data.add(
        constituent=[
            person(donor_id, is_deceased=donor_id == "deceased")
            for donor_id in [*funds_by_donor, "one"]
        ],
        gift=[
            gift(donor_id, 2010, fund_code=fund)
            for donor_id, funds in funds_by_donor.items()
            for fund in funds
        ],
    )
    recs = rows(fund_recommendations(*data.sources()[:2]), ID, "fund_rank", "fund_code")
    assert sorted(recs) == [("one", 1, "a"), ("one", 2, "b"), ("two", 1, "c")]


def test_capacity_estimate_includes_undated_and_latest_activity(data):
    rated_people = [
        person(f"R{n}1", research_rating_amt=10 ** (3 + n % 3)) for n in range(90)
    ]
    data.add(
        constituent=[
            *rated_people,
            *map(person, ["dated", "latest", "undated", "idle"]),
        ],
        external_giving=[
            *(external_gift(f"R{n}1", amount=10 ** (1 + n % 3)) for n in range(90)),
            *(external_gift("dated"), external_gift("latest", year=2018)),
            external_gift("undated", year=None),
        ],
    )
    estimates = dict(rows(capacity_estimate(data.sources()), ID, "estimated_capacity"))
    assert (
        estimates["latest"]
        == estimates["undated"]
        == estimates["dated"]
        > estimates["idle"]
    )
