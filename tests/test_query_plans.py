"""Tests for the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from almoner.catalog import get_all_queries
from almoner.model import grading, unified
from almoner.model.people import compute_person_scores
from almoner.model.reports import giving_trend
from almoner.model.unified import build_weighted_records, with_assignments
from almoner.operators import ranking
from almoner.operators.skew import find_hot_keys
from almoner.sources.readers import read_sources
from almoner.sources.schemas import GIFT
from tests.tables import assignment, gift, person


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a physical plan, with auto-broadcast off to mimic large tables."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_model_rescans_only_ids_and_avoids_broadcasts(spark, data_dir, plan_of):
    plan = plan_of(build_weighted_records(read_sources(spark, data_dir)))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    duplicate_id_scans = [
        scan for scan in scans if re.match("gift_id|engagement_id|ext_gift_id", scan)
    ]
    assert len(scans) - len(duplicate_id_scans) == 5
    assert [scan.count(":") for scan in duplicate_id_scans] == [3, 3, 3]
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_score_only_query_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(
        compute_person_scores(read_sources(spark, data_dir)).select("combined_score")
    )
    assert not re.search(r"\b(gift_id|engagement_id|assignment_id|gift_amount)\b", plan)


def test_giving_trend_pushes_down_filters(spark, data_dir, plan_of):
    plan = plan_of(giving_trend(read_sources(spark, data_dir).gift))
    assert "EqualTo(is_hard_credit,true)" in plan
    assert "GreaterThanOrEqual(fiscal_year,2008)" in plan
    assert "fund_name" not in plan


def test_giving_trend_prunes_partitions_outside_campaign_years(data, store, plan_of):
    gifts_df = data.add(gift=[gift("C1", 2000), gift("C1", 2010)]).table("gift")
    plan = plan_of(giving_trend(store.replace_checked(GIFT, gifts_df, ["fiscal_year"])))
    assert re.search(r"PartitionFilters: .*fiscal_year#\d+ >= 2008", plan)


def capture_inputs(monkeypatch, module, function_name: str, captured_dfs: list) -> None:
    """Patch a function imported by ``module`` to append each input DataFrame to ``captured_dfs``."""
    original = getattr(module, function_name)
    monkeypatch.setattr(
        module,
        function_name,
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )


@pytest.mark.parametrize("name", ["unified_prospect_model", "person_prospect_model"])
def test_grading_avoids_single_partition_exchange(
    spark, data_dir, plan_of, monkeypatch, name
):
    materialized_dfs = []
    capture_inputs(monkeypatch, ranking, "materialize", materialized_dfs)
    capture_inputs(monkeypatch, unified, "materialize_as_table", materialized_dfs)
    result_df = get_all_queries()[name](spark, data_dir)
    assert materialized_dfs and not any(
        "SinglePartition" in plan_of(df) for df in (*materialized_dfs, result_df)
    )


def test_grading_sorts_only_ids_on_grade_boundaries(spark, data, monkeypatch):
    ids = [f"C{number}" for number in range(50)]
    data.add(constituent=map(person, ids), prospect_assignment=map(assignment, ids * 3))
    ranked_dfs = []
    capture_inputs(monkeypatch, grading, "rank_rows", ranked_dfs)
    report_df = get_all_queries()["grade_distribution"](spark, data.path)
    assert [row.prospect_count for row in report_df.collect()] == [38, 38, 37, 37]
    assert [df.count() for df in ranked_dfs] == [9]


def test_hot_key_is_detected_despite_small_file_size(spark, tmp_path):
    spark.range(500_000).select(lit("C1").alias("key")).write.parquet(
        str(tmp_path / "copies")
    )
    assert (
        len(find_hot_keys(spark.read.parquet(str(tmp_path / "copies")), ["key"])) == 1
    )


def test_join_fan_out_is_balanced_for_key_rare_on_both_sides(spark, data):
    ids = [f"C{number}" for number in range(100_000)]
    data.add(
        constituent=[*map(person, ids), *[person("copied")] * 2_000],
        prospect_assignment=[*map(assignment, ids), *[assignment("copied")] * 2_000],
    )
    joined_df = with_assignments(
        data.table("constituent"), data.table("prospect_assignment")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_100_000
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )


def test_top_prospects_by_state_applies_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(get_all_queries()["top_prospects_by_state"](spark, data_dir))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name", ["visit_attribution", "officer_gift_credit", "path_to_major_gift"]
)
def test_joins_on_dates_are_equi_joins(spark, data_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(get_all_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", ["visit_attribution", "officer_gift_credit"])
def test_replicated_dated_events_are_never_broadcast(spark, data, capsys, name):
    data.add(gift=[gift("C1", 2010)], prospect_assignment=[assignment("C1")])
    get_all_queries()[name](spark, data.path).explain("formatted")
    plan = capsys.readouterr().out
    assert count_plan_nodes(plan, "SortMergeJoin") and "Broadcast" not in plan


def test_officer_credit_distinct_counts_avoid_expand(spark, data, plan_of):
    data.add(gift=[gift("C1", 2010)], prospect_assignment=[assignment("C1")])
    assert not count_plan_nodes(
        plan_of(get_all_queries()["officer_gift_credit"](spark, data.path)), "Expand"
    )
