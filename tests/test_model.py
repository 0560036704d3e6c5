"""Tests for scores, grades and reports, checked against hand-computed values for ten people."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from almoner.model import reports
from almoner.model.history import scores_as_of
from almoner.model.layers import LAYER_NAMES, build_layers, publish_all
from almoner.model.people import (
    SCORE_COLUMNS,
    person_prospect_model,
    compute_person_scores,
)
from almoner.model.scoring import (
    AFFINITY,
    AFFINITY_COMPONENTS,
    PROPENSITY,
    PROPENSITY_COMPONENTS,
    affinity_score,
    propensity_score,
)
from almoner.model.unified import SCORE_GRADE_COLUMNS, unified_prospect_model
from almoner.rules import DEFAULT_RULES, ScoringRules, Years
from almoner.sources.readers import Sources
from tests.messy_data import generate_messy_tables
from tests.tables import (
    DataFolder,
    assignment,
    row_multiset,
    contact,
    gift,
    external_gift,
    person,
    rows,
)

ID = "constituent_id"

PEOPLE = [
    person(
        "C01",
        first_name="Ada",
        last_name="Max",
        constituent_type="Alumni UG",
        affiliation_flag=True,
        research_rating_amt=1_000_000,
    ),
    person("C02", constituent_type="Friend"),
    person("C03", last_name="Empty"),
    person("C04", constituent_type="Past Parent"),
    person("C05", constituent_type="Alumni Grad", research_rating_amt=500_000),
    person("C06", constituent_type="Parent", research_rating_amt=250_000),
    person(
        "C07",
        constituent_type="Friend",
        affiliation_flag=True,
        research_rating_amt=750_000,
    ),
    person("C08", constituent_type="Alumni UG", is_deceased=True),
    person("C09", constituent_type="Friend", is_disqualified=True),
    person("C10", constituent_type="Friend", is_deceased=None),
]
GIFTS = [
    *(gift("C01", year) for year in (2012, 2013, 2014, 2015)),
    gift("C01", 2016, 100_000, gift_level="Major"),
    gift("C04", 2016, 25_000, gift_level="Major", is_hard_credit=False),
    gift("C04", 2016, 25_000, gift_level="Major", is_hard_credit=None),
    gift("C05", 2010, 5_000, gift_level="Leadership"),
    gift("C05", 2011),
    gift("C05", 2012, None),
    gift("C05", 2007, 300),
    *[gift("C06", 2016, 50)] * 2,
    gift("C08", 2017, 50_000, gift_level="Major"),
]
CONTACTS = [
    contact("C01", year=2014),
    contact("C02", "Declined Opp", 2005),
    contact("C02", "Declined Opp", 2016),
    contact("C05", "Event"),
    contact("C06", year=2013),
]
OUTSIDE_GIFTS = [
    *(
        external_gift("C01", f"O{n % 5}", 10_000, 2015, is_nonprofit=True)
        for n in range(10)
    ),
    external_gift("C04", amount="999.99"),
    external_gift("C05", amount=10_000, org_category="Religious"),
    external_gift("C06", amount=1_000, year=2011, is_nonprofit=True),
    *(external_gift("C07", org_category="Higher Ed") for _ in range(10)),
]
ASSIGNMENTS = [
    assignment("C01", prospect_grade="D"),
    assignment("C04", None),
    assignment("C06"),
    assignment("C06", "Prospect"),
    assignment("C07", "Inactive"),
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    tables = zip(Sources._fields, (PEOPLE, GIFTS, CONTACTS, OUTSIDE_GIFTS, ASSIGNMENTS))
    return (
        DataFolder(spark, tmp_path_factory.mktemp("ten")).add(**dict(tables)).sources()
    )


@pytest.fixture(scope="module")
def layers(sources):
    return build_layers(sources)


@pytest.fixture(scope="module")
def unified(layers):
    return layers["unified_prospect_model"]


def test_giving_summary_counts_distinct_ids_but_sums_all_rows(layers):
    assert sorted(rows(layers["giving_summary"])) == [
        ("C01", 5, 5, 100_400, 100_000, 20_080, 2012, 2016, 1, 0, 1, 1, 5, 2),
        ("C05", 4, 4, 5_400, 5_000, 1_800, 2007, 2012, 0, 1, 1, 0, 3, 1),
        ("C06", 1, 1, 100, 50, 50, 2016, 2016, 0, 0, 1, 1, 1, 0),
        ("C08", 1, 1, 50_000, 50_000, 50_000, 2017, 2017, 1, 0, 0, 0, 0, 0),
    ]


def test_affinity_ranges_from_minus_two_to_twelve(layers):
    assert sorted(
        rows(layers["affinity_score"], ID, *AFFINITY_COMPONENTS, AFFINITY)
    ) == [
        ("C01", 3, 2, 3, 1, 1, 1, 1, 0, 12),
        ("C02", 0, 0, 0, 0, 0, 0, 0, -2, -2),
        ("C03", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("C04", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("C05", 2, 1, 2, 0, 0, 0, 0, 0, 5),
        ("C06", 1, 0, 1, 1, 1, 0, 0, 0, 4),
        ("C07", 0, 0, 0, 0, 0, 0, 1, 0, 1),
    ]


def test_propensity_awards_large_gift_bonus_in_any_category(layers):
    assert sorted(
        rows(layers["propensity_score"], ID, *PROPENSITY_COMPONENTS, PROPENSITY)
    ) == [
        ("C01", 2, 1, 1, 1, 1, 2, 8),
        ("C02", 0, 0, 0, 0, 0, 0, 0),
        ("C03", 0, 0, 0, 0, 0, 0, 0),
        ("C04", 0, 0, 0, 0, 0, 0, 0),
        ("C05", 2, 0, 0, 0, 0, 2, 4),
        ("C06", 1, 1, 0, 0, 1, 0, 3),
        ("C07", 0, 0, 0, 1, 0, 1, 2),
    ]


def test_unified_model_has_one_graded_row_per_assignment(unified):
    assert sorted(
        rows(unified, *SCORE_GRADE_COLUMNS, "assignment_status", "full_name")
    ) == [
        ("C01", 10, "A", "Active", "Ada Max"),
        ("C02", -1, "D", None, None),
        ("C03", 0, "C", None, None),
        ("C04", 0, "D", None, None),
        ("C05", 4.5, "A", None, None),
        ("C06", 3.5, "B", "Active", None),
        ("C06", 3.5, "B", "Prospect", None),
        ("C07", 1.5, "C", "Inactive", None),
    ]


def test_person_model_ranks_person_with_multiple_assignments_once(sources):
    people_df = person_prospect_model(sources)
    assert sorted(
        rows(people_df, "score_rank", ID, "prospect_grade", "assignment_status")
    ) == [
        (1, "C01", "A", "Active"),
        (2, "C05", "A", None),
        (3, "C06", "B", "Prospect"),
        (4, "C07", "B", "Inactive"),
        (5, "C03", "C", None),
        (6, "C04", "C", None),
        (7, "C02", "D", None),
    ]


def test_top_unassigned_includes_null_status_and_excludes_inactive(unified):
    prospect_ids = rows(reports.top_unassigned_prospects(unified), ID)
    assert prospect_ids == [("C05",), ("C06",), ("C03",), ("C04",), ("C02",)]
    assert (
        rows(reports.top_unassigned_prospects(unified, limit=2), ID) == prospect_ids[:2]
    )


def test_grade_distribution(unified):
    assert rows(reports.grade_distribution(unified)) == [
        ("A", 2, 8.5, 6, 7.25, 52_900, 1),
        ("B", 2, 4, 3, 3.5, 100, 0),
        ("C", 2, 0.5, 1, 0.75, 0, 0),
        ("D", 2, -1, 0, -0.5, 0, 0),
    ]


def test_giving_trend_includes_deceased_donors(sources):
    assert rows(reports.giving_trend(sources.gift)) == [
        (2010, 1, 1, 5_000, 5_000, 5_000, 0, 5_000),
        (2011, 1, 1, 100, 100, 100, 0, 0),
        (2012, 2, 2, 100, 100, 100, 0, 0),
        *((year, 1, 1, 100, 100, 100, 0, 0) for year in (2013, 2014, 2015)),
        (2016, 2, 2, 100_100, Decimal("33366.67"), 100_000, 100_000, 0),
        (2017, 1, 1, 50_000, 50_000, 50_000, 50_000, 0),
    ]


def test_type_performance_counts_distinct_people_but_sums_all_rows(unified):
    assert rows(reports.type_performance(unified)) == [
        ("Alumni UG", 1, 1, 100, 100_400, 100_400, 12),
        ("Alumni Grad", 1, 1, 100, 5_400, 5_400, 5),
        ("Parent", 1, 1, 100, 200, 100, 4),
        ("Friend", 2, 0, 0, 0, 0, -0.5),
        ("Past Parent", 1, 0, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 0, 0),
    ]


def test_high_capacity_unvisited_threshold_is_inclusive(unified):
    assert rows(reports.high_capacity_unvisited(unified), ID) == [("C05",)]
    assert rows(reports.high_capacity_unvisited(unified, min_rating=500_001)) == []
    assert rows(reports.high_capacity_unvisited(unified, grades="ABC"), ID) == [
        ("C07",),
        ("C05",),
    ]


def test_published_layers_are_queryable_and_replace_existing_views(spark, layers):
    publish_all(dict.fromkeys(LAYER_NAMES, spark.range(99)))
    publish_all(layers)
    row_counts = [spark.sql(f"SELECT * FROM {name}").count() for name in LAYER_NAMES]
    assert row_counts == [4, 4, 5, 7, 7, 8]


def test_affinity_scores_at_threshold_boundaries(data):
    giving_years = {
        "two": (2009, 2010, 2011, 2017),
        "three": (2010, 2011, 2014),
        "four": (2010, 2011, 2012, 2015),
        "five": (2010, 2011, 2012, 2013, 2016),
    }
    visit_years = {"two": 2013, "three": 2014, "four": 2016, "five": 2017}
    data.add(
        constituent=map(person, giving_years),
        gift=[
            gift(donor_id, year)
            for donor_id, years in giving_years.items()
            for year in years
        ],
        engagement=[
            contact(donor_id, year=year) for donor_id, year in visit_years.items()
        ],
    )
    scores_df = affinity_score(*data.sources()[:3])
    assert set(
        rows(scores_df, ID, "consistency_score", "recency_score", "recent_visit_score")
    ) == {
        ("two", 0, 0, 0),
        ("three", 1, 0, 1),
        ("four", 1, 1, 1),
        ("five", 2, 1, 0),
    }


def test_propensity_scores_just_below_thresholds(data):
    gifts = [
        external_gift("C1", f"O{n % 4}", "9999.99", org_category="Higher Ed")
        for n in range(9)
    ]
    null_org_duplicate = {**gifts[0], "organization_name": None}
    data.add(constituent=[person("C1")], external_giving=[*gifts, null_org_duplicate])
    scores_df = propensity_score(
        data.table("constituent"), data.table("external_giving")
    )
    assert rows(scores_df, *PROPENSITY_COMPONENTS) == [(1, 0, 0, 0, 0, 0)]


def test_scoring_rules_are_configurable(sources):
    rules = ScoringRules(
        recent_giving_years=Years(2012, 2012),
        type_points=(("Friend", 5),),
        declined_points=-9,
    )
    scores = dict(rows(affinity_score(*sources[:3], rules), ID, AFFINITY))
    assert scores == {
        "C01": 9,
        "C02": -4,
        "C03": 0,
        "C04": 0,
        "C05": 4,
        "C06": 2,
        "C07": 6,
    }


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_records_are_distributed_across_grades(data):
    data.add(constituent=[person("C1")] * 5, prospect_assignment=[assignment("C1")] * 2)
    graded_df = unified_prospect_model(data.sources(), columns=["prospect_grade"])
    assert row_multiset(graded_df) == {("A",): 3, ("B",): 3, ("C",): 2, ("D",): 2}


def test_unified_model_ignores_row_order_and_soft_credits(data):
    tables = generate_messy_tables(seed=3)
    expected = row_multiset(unified_prospect_model(data.add(**tables).sources()))
    soft_credits = [
        {**record, "gift_level": "Major", "is_hard_credit": False}
        for record in tables["gift"]
    ]
    shuffled_sources = Sources(
        *(df.repartition(5) for df in data.add(gift=soft_credits).sources())
    )
    assert row_multiset(unified_prospect_model(shuffled_sources)) == expected


def test_scores_as_of_matches_scoring_activity_up_to_that_year(data):
    sources = data.add(**generate_messy_tables(seed=1)).sources()
    rules = replace(
        DEFAULT_RULES,
        consistency_years=Years(2005, 2018),
        recent_visit_years=Years(2012, 2015),
    )
    filtered_sources = sources._replace(
        gift=sources.gift.filter("fiscal_year <= 2011"),
        engagement=sources.engagement.filter("fiscal_year <= 2011"),
        external_giving=sources.external_giving.filter("gift_year <= 2011"),
    )
    history_df = scores_as_of(sources, Years(2010, 2014), rules).filter(
        col("as_of_fy") == 2011
    )
    expected_df = compute_person_scores(filtered_sources, rules.as_of(2011))
    assert row_multiset(history_df, *SCORE_COLUMNS) == row_multiset(
        expected_df, *SCORE_COLUMNS
    )
