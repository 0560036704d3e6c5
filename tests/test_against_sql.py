"""Tests that every query expressible in SQL matches its reference SQL statement."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from almoner.catalog import get_all_queries, load_sql_statements
from almoner.sources.readers import Sources
from tests.conditions import planned_as_if_large
from tests.messy_data import generate_messy_tables
from tests.tables import DataFolder, assert_same_table, rows, run_duckdb_query

QUERIES = get_all_queries()
STATEMENTS = load_sql_statements()
# These queries return rows even for empty input, which their own tests cover.
NON_EMPTY_QUERIES = {"live_layer_views", "data_dictionary", "constituent_erasure"}


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory) -> str:
    return (
        DataFolder(spark, tmp_path_factory.mktemp("messy"))
        .add(**generate_messy_tables())
        .path
    )


@pytest.fixture(scope="module", params=["messy", "sample", "empty"])
def comparisons(request, spark, messy_dir, tmp_path_factory) -> dict[str, Future]:
    """Run the selected comparisons on one dataset and return their futures by query name.

    They run concurrently because single-threaded query planning dominates on small tables.
    """
    data_dir, planning_context = messy_dir, planned_as_if_large(spark)
    if request.param == "sample":
        data_dir, planning_context = (
            str(request.getfixturevalue("sample_data") / "sf0.01"),
            nullcontext(),
        )
    elif request.param == "empty":
        data_dir = DataFolder(spark, tmp_path_factory.mktemp("empty")).path

    def assert_matches_sql(name: str) -> None:
        assert_same_table(
            QUERIES[name](spark, data_dir), run_duckdb_query(STATEMENTS[name], data_dir)
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with planning_context, ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(assert_matches_sql, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - NON_EMPTY_QUERIES)
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(spark, data, name):
    assert QUERIES[name](spark, data.path).collect() == []


def test_rescoring_matches_reference_sql_before_and_after_load(spark, messy_dir, data):
    for table in Sources._fields:
        union_sql = (
            f"SELECT * FROM {table} UNION ALL BY NAME ({STATEMENTS[f'load_{table}']})"
        )
        data.add(**{table: run_duckdb_query(union_sql, messy_dir).to_pylist()})
    best_score_sql = f"""SELECT constituent_id, max(combined_score) AS score, min(prospect_grade) AS grade
               FROM ({STATEMENTS["prospect_grade"]}) GROUP BY ALL"""
    before, after = (
        {
            row.pop("constituent_id"): row
            for row in run_duckdb_query(best_score_sql, data_dir).to_pylist()
        }
        for data_dir in (messy_dir, data.path)
    )
    expected_changes = [
        (
            constituent_id,
            *(
                scores.get(constituent_id, {}).get(name)
                for name in ("score", "grade")
                for scores in (before, after)
            ),
        )
        for constituent_id in sorted(after)
        if before.get(constituent_id) != after[constituent_id]
    ]
    assert (
        expected_changes
        and sorted(rows(QUERIES["append_and_rescore"](spark, messy_dir)))
        == expected_changes
    )
