"""Tests for optimized and approximate analyses against brute-force or hand-computed results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from almoner.catalog import get_all_queries, load_sql_statements
from almoner.giving.appeals import rfm_segments
from almoner.giving.campaign import gift_range_chart
from almoner.giving.estimates import PERCENTILES, estimate_gift_percentiles
from almoner.giving.loyalty import giving_gain_loss
from almoner.giving.queries import approx_donor_reach
from almoner.identity.queries import household_prospects
from almoner.officers.portfolios import ALLOCATION_INPUT, prospect_allocation
from almoner.officers.stages import stage_progression
from almoner.operators.selection import SAMPLE_ROWS
from almoner.organizations.names import similar_organization_names
from almoner.organizations.support import frequent_organizations, organization_overlap
from almoner.rules import Years
from tests.tables import (
    assert_same_table,
    assignment,
    make_df,
    gift,
    external_gift,
    person,
    rows,
    run_duckdb_query,
)


@pytest.mark.parametrize("limit", [6, 100], ids=["portfolios fill up", "room for all"])
def test_allocation_matches_sequential_greedy_assignment(spark, limit):
    rng = Random(0)
    officers = ["Kim"] * 5 + ["kim", "Lee", "Émile", None]
    statuses = ["Active", "Active", "Prospect", "Inactive", None]
    prospects = [
        (
            f"C{rank}",
            rank,
            rng.choice("AAB"),
            rng.choice(officers),
            rng.choice(statuses),
        )
        for rank in range(1, 80)
    ]
    loads = Counter(
        officer for *_, officer, status in prospects if officer and status == "Active"
    )
    expected = set()
    for constituent_id, rank, grade, _, status in prospects:
        if grade == "A" and status in (None, "Prospect"):
            officer = min(loads, key=lambda name: (loads[name], name))
            loads[officer] += 1
            allocation = (
                (officer, loads[officer]) if loads[officer] <= limit else (None, None)
            )
            expected.add((constituent_id, rank, *allocation))

    model_df = make_df(
        spark, "a string, b long, c string, d string, e string", prospects
    )
    assert (
        set(rows(prospect_allocation(model_df.toDF(*ALLOCATION_INPUT), limit)))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broad_supporter", [0, 4, 1_000])
def test_overlap_is_exact_for_any_broad_supporter_threshold(data, broad_supporter):
    rng, donors_by_org = Random(0), defaultdict(set)
    for index, org_count in enumerate([70, 40, 40, 12, *[5, 3, 2, 1] * 15]):
        for organization in rng.sample(range(90), org_count):
            donors_by_org[f"O{organization}"].add(f"C{index}")
    gifts = [
        external_gift(donor, name)
        for name, donors in donors_by_org.items()
        for donor in donors
    ]
    null_org_gifts = [external_gift("C0", None), external_gift("C1", None)]
    data.add(external_giving=[*gifts, *gifts[:50], *null_org_gifts])

    expected = [
        (
            a,
            b,
            len(shared),
            len(donors_by_org[a]),
            len(donors_by_org[b]),
            len(shared) / len(donors_by_org[a] | donors_by_org[b]),
        )
        for a, b in combinations(sorted(donors_by_org), 2)
        if len(shared := donors_by_org[a] & donors_by_org[b]) >= 2
    ]
    actual_df = organization_overlap(data.table("external_giving"), broad_supporter)
    assert sorted(rows(actual_df)) == expected


def test_overlap_avoids_pair_explosion_on_hot_key(spark):
    """Self-joining the pooled record's 200,000 organizations would produce 20 billion pairs."""
    supporters_df = spark.range(200_000).selectExpr(
        "concat('O', id) AS organization_name",
        "explode(array('pooled', concat('C', id div 2))) AS constituent_id",
    )
    assert rows(organization_overlap(supporters_df).groupBy("overlap").count()) == [
        (1.0, 100_000)
    ]


@pytest.mark.parametrize("least", [0.8, 0.5, 1.0])
def test_similar_names_match_brute_force_jaccard(data, least):
    # Synthetic names, many of them deliberately misspelled.
    rng, names = Random(0), [
        "aaa",
        "aaaa",
        "abab",
        "baba",
        "ab",
        "",
        None,
        "x😀y😀z",
        "x😀y😀z!",
    ]
    for _ in range(120):
        stem = "".join(rng.choices("abcdeé", k=rng.choice([2, 4, 8, 150])))
        name = stem + rng.choice(["", " Trust", " Institute of Technology"])
        typo_pos = rng.randrange(len(name))
        names += [
            name,
            f"  {name.upper()}s",
            f"The  {name}",
            name[:typo_pos] + name[typo_pos + 1 :],
        ]
    data.add(external_giving=[external_gift("C1", name) for name in names])

    normalized = {" ".join(name.lower().split()) for name in names if name}
    trigrams = {
        n: {n[i : i + 3] for i in range(len(n) - 2)} for n in normalized if len(n) >= 3
    }
    expected = [
        (a, b, similarity)
        for a, b in combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= least
    ]
    actual_df = similar_organization_names(data.table("external_giving"), least)
    assert sorted(rows(actual_df)) == expected


def test_approx_donor_reach_is_within_tolerance(spark, data, store):
    rng = Random(0)
    gifts = [
        gift(f"C{rng.randrange(30_000)}", rng.randrange(2007, 2014), fund_code=fund)
        for fund in rng.choices(
            ["large", "small", "Small", None], [500, 5, 0.05, 1], k=60_000
        )
    ]
    data.add(gift=[*gifts, gift("soft", fund_code="soft", is_hard_credit=False)])
    donors_by_range = defaultdict(list)
    for record in gifts:
        for start_year in (
            range(2008, record["fiscal_year"] + 1) if record["fund_code"] else ()
        ):
            for end_year in range(record["fiscal_year"], 2018):
                donors_by_range[record["fund_code"], start_year, end_year].append(
                    record["constituent_id"]
                )

    reach = rows(approx_donor_reach(spark, data.path, store.folder.path))
    assert sorted(row[:4] for row in reach) == sorted(
        (*key, len(ids)) for key, ids in donors_by_range.items()
    )
    for row in reach:
        assert row[4] == pytest.approx(
            len(set(donors_by_range[row[:3]])), rel=0.03, abs=1
        )
    assert (
        max(len(sketch) for [sketch] in rows(store.read("donor_sketch"), "donors"))
        < 17_000
    )


def test_percentiles_are_observed_amounts_within_rank_tolerance(data):
    rng = Random(0)
    group_sizes = {(2016, "Annual"): 60_000, (2016, None): 7, (None, "annual"): 1}
    amounts = {
        key: sorted(rng.sample(range(-99, 10**7), size))
        for key, size in group_sizes.items()
    }
    gifts = [
        gift("C1", y, a, gift_level=level)
        for (y, level), group in amounts.items()
        for a in group
    ]
    rng.shuffle(gifts)
    data.add(gift=gifts[::2]).add(gift=[*gifts[1::2], gift("C1", 2000, None)])

    estimates = rows(estimate_gift_percentiles(data.table("gift")))
    assert {row[:2]: row[2] for row in estimates} == group_sizes
    for year, level, size, *values in estimates:
        for percentile, value in zip(PERCENTILES, values, strict=True):
            rank = amounts[year, level].index(value) + 1
            assert abs(rank - percentile / 100 * size) <= 0.001 * size + 1


def test_finds_frequent_organizations_when_cardinality_exceeds_sketch_capacity(data):
    counts = {"Common": 20_000, "One percent": 600, "common": 601, "Under half": 299}
    names = [*Counter(counts).elements(), *(f"Rare {n}" for n in range(38_500))]
    Random(0).shuffle(names)
    gifts = [external_gift("C1", name, org_category="Other") for name in [*names, None]]
    data.add(external_giving=gifts[::2]).add(external_giving=gifts[1::2])
    data.add(external_giving=[external_gift("C1", "Unlisted", org_category="other")])

    actual = rows(frequent_organizations(data.table("external_giving")))
    assert sorted(row[:3] for row in actual) == [
        ("Other", name, 60_000) for name in ("Common", "One percent", "common")
    ]
    assert all(
        abs(n - counts[name]) <= math.ceil(0.005 * size) for _, name, size, n in actual
    )


def test_gain_loss_matches_hand_computed_values(data):
    histories = {
        "new": {2016: 10},
        "back": {2013: 5, 2016: 20},
        "up": {2015: 30, 2016: 70},
        "same": {2015: 50, 2016: 50},
        "down": {2015: 90, 2016: 10},
        "gone": {2015: 60, 2017: 1},
    }
    gifts = [
        gift(donor, *entry)
        for donor, history in histories.items()
        for entry in history.items()
    ]
    data.add(
        gift=[*gifts, gift("gone", 2016, is_hard_credit=False), gift("new", 2016, 5)]
    )
    assert sorted(rows(giving_gain_loss(data.table("gift"), Years(2016, 2016)))) == [
        (2016, "downgraded", 1, -80),
        (2016, "lapsed", 1, -60),
        (2016, "level", 1, 0),
        (2016, "new", 1, 15),
        (2016, "reactivated", 1, 20),
        (2016, "upgraded", 1, 40),
    ]


def test_gift_range_chart_matches_hand_computed_values(data):
    ratings = {"short": 5_000, "there": 1_000, "silent": 150}
    constituents = [
        person(constituent_id, research_rating_amt=rating)
        for constituent_id, rating in ratings.items()
    ]
    gifts = [
        gift("short", amount=60),
        gift("short", amount=40),
        gift("there", amount=1_000),
    ]
    gifts += [
        gift("unknown", amount=99),
        gift("reversed", amount=-5),
        gift("silent", 2001, 9_999),
    ]
    deceased = person("dead", research_rating_amt=9_000, is_deceased=True)
    data.add(constituent=[*constituents, deceased], gift=gifts)
    chart_df = gift_range_chart(
        data.table("constituent"), data.table("gift"), floors=(0, 100, 1_000)
    )
    assert rows(chart_df) == [
        (1_000, 1, 1_000, 2, 1),
        (100, 1, 100, 1, 1),
        (0, 1, 99, 0, 0),
    ]


def test_rfm_segments_match_hand_computed_values(data):
    history = [("A", 2017, 500)] * 3 + [
        ("B", 2018, 10),
        ("C", 2015, 10),
        ("C", 2014, 20),
    ]
    history += [
        ("D", 2001, 900),
        ("D", 2018, -100),
        ("gone", 2018, 5),
        ("gone", 2018, -5),
    ]
    gifts = [
        gift(donor, year, amount, gift_date=f"{year}-01-01")
        for donor, year, amount in history
    ]
    gifts += [gift("E", amount=5)] * 2 + [
        gift("E", is_hard_credit=False),
        gift("unknown"),
    ]
    data.add(constituent=map(person, [*"AABCDE", "gone"]), gift=gifts)
    segments_df = rfm_segments(data.table("constituent"), data.table("gift"))
    assert sorted(rows(segments_df.drop("last_gift_date"))) == [
        ("A", 3, 1_500, 4, 5, 5, "core"),
        ("B", 1, 10, 5, 1, 1, "new"),
        ("C", 2, 30, 3, 4, 3, "active"),
        ("D", 1, 800, 2, 1, 4, "at_risk"),
        ("E", 1, 10, 1, 1, 1, "dormant"),
    ]


def test_rfm_scores_are_exact_when_quintile_search_uses_sampling(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    expected = run_duckdb_query(load_sql_statements()["rfm_segments"], data_dir)
    assert len(expected) > SAMPLE_ROWS
    assert_same_table(get_all_queries()["rfm_segments"](spark, data_dir), expected)


def test_household_counts_distinct_active_officers(spark, data):
    officers = [
        ("C1", "Active", "Kim"),
        ("C1", "Active", "Lee"),
        ("C2", "Active", "Kim"),
    ]
    officers += [("C1", "Inactive", "Max")]
    data.add(
        constituent=[person("C1"), person("C2")],
        gift=[gift("C1", gift_id="G"), gift("C2", gift_id="G", is_hard_credit=False)],
        prospect_assignment=[
            assignment(member_id, status, assigned_to=name)
            for member_id, status, name in officers
        ],
    )
    households_df = household_prospects(spark, data.path)
    assert rows(households_df, "eligible_members", "lead_id", "active_officers") == [
        (2, "C1", 2)
    ]


def test_stage_progression_matches_hand_computed_values(data):
    history = [
        ("C1", 1, "Cultivation"),
        ("C1", 5, "Cultivation"),
        ("C1", 11, "Solicitation"),
    ]
    history += [
        ("C2", 1, "Cultivation"),
        ("C2", 4, "Solicitation"),
        ("C2", 20, "Cultivation"),
    ]
    history += [("C2", 9, "unlisted"), ("C2", 4, "Solicitation")]
    data.add(
        prospect_assignment=[
            assignment(constituent_id, assignment_date=f"2018-06-{day:02}", stage=stage)
            for constituent_id, day, stage in history
        ]
    )
    assert set(rows(stage_progression(data.table("prospect_assignment")))) == {
        ("Cultivation", "Solicitation", "forward", 2, 2, 2 / 3, 6.5),
        ("Cultivation", None, "open", 1, 1, 1 / 3, 10.0),
        ("Solicitation", "Cultivation", "back", 1, 1, 0.5, 16.0),
        ("Solicitation", None, "open", 1, 1, 0.5, 19.0),
    }
