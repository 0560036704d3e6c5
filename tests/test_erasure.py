"""Tests for constituent erasure: retained data, the audit report, and files left on disk."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from almoner.catalog import load_sql_statements
from almoner.codes import ANONYMOUS_DONOR_ID, CONSTITUENT_ID
from almoner.plans import erasure
from almoner.plans.queries import constituent_erasure, model_refresh
from almoner.plans.refresh import OBJECT_KINDS
from almoner.session import get_checkpoint_dir
from almoner.sources.readers import Sources
from tests.conditions import stopped_at_commit
from tests.messy_data import generate_messy_tables
from tests.tables import (
    DataFolder,
    assignment,
    row_multiset,
    change,
    gift,
    person,
    rows,
    run_duckdb_query,
)

DELETED_IDS_SQL = f"""
    SELECT constituent_id FROM constituent_change WHERE constituent_id <> '{ANONYMOUS_DONOR_ID}'
    GROUP BY ALL HAVING arg_max(change_type, change_id) = 'delete'
"""


@pytest.fixture
def few_people(data) -> DataFolder:
    return data.add(
        constituent=[
            person(name) for name in ("GONE", "GONE", "REVIVED", ANONYMOUS_DONOR_ID)
        ],
        gift=[
            gift("GONE", amount=70),
            gift("GONE", is_hard_credit=None),
            gift("REVIVED"),
        ],
        prospect_assignment=[assignment("GONE")],
        constituent_change=[
            change(1, "GONE", "delete"),
            change(3, "REVIVED"),
            change(2, "REVIVED", "delete"),
            change(4, ANONYMOUS_DONOR_ID, "delete"),
            change(5, "UNKNOWN", "delete"),
        ],
    )


def read_stored_ids(root: Path) -> set[str]:
    tables = map(pq.read_table, root.rglob("*.parquet"))
    return {
        value for table in tables for value in table.to_pydict().get(CONSTITUENT_ID, ())
    }


def test_erasure_retains_only_anonymized_gifts(spark, few_people, store, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    checkpoints_before = set(checkpoint_dir.glob("almoner-*"))
    audit_df = constituent_erasure(spark, few_people.path, store.folder.path)
    counts = {name: tuple(values) for name, _, *values in rows(audit_df)}

    assert counts.keys() == OBJECT_KINDS.keys()
    assert counts["constituent"] == (4, 2, 2, 1, 2)
    assert counts["gift"] == (3, 2, 2, 1, 2)
    assert counts["engagement"] == (0, 0, 0, 0, 0)
    assert counts["giving_trend"] == (1, 1, None, None, None)
    gifts = sorted(rows(store.read("gift"), CONSTITUENT_ID, "gift_amount"))
    assert gifts == [(ANONYMOUS_DONOR_ID, Decimal(70)), ("REVIVED", Decimal(100))]
    assert spark.table("unified_prospect_model").count() == 2
    assert read_stored_ids(tmp_path / "store") == {ANONYMOUS_DONOR_ID, "REVIVED"}
    assert set(checkpoint_dir.glob("almoner-*")) == checkpoints_before


def test_rerun_completes_erasure_and_warns_about_stale_versions(
    spark, few_people, store
):
    job_args = spark, few_people.path, store.folder.path
    model_refresh(*job_args)
    with stopped_at_commit():
        constituent_erasure(*job_args)
    assert store.read("constituent").count() == 4
    with stopped_at_commit(after=True):
        constituent_erasure(*job_args)
    stale_dirs = store.obsolete_folders()

    with pytest.warns(erasure.StaleVersionsError) as caught_warnings:
        audit_df = constituent_erasure(*job_args)
    assert ("gift", "table", 3, 2, 2, 1, 2) in row_multiset(audit_df)
    assert store.obsolete_folders() == stale_dirs
    assert (
        str(caught_warnings.pop(erasure.StaleVersionsError).message).splitlines()[1:]
        == stale_dirs
    )


@pytest.mark.parametrize(
    "faulty, complaint",
    [
        (lambda sources, *_: sources, "would remain"),
        (lambda sources, *_: Sources(*(df.limit(0) for df in sources)), "their total"),
    ],
)
def test_faulty_erasure_fails_validation(
    spark, few_people, store, monkeypatch, faulty, complaint
):
    monkeypatch.setattr(erasure, "_without", faulty)
    with pytest.raises(erasure.ErasureError, match=complaint):
        constituent_erasure(spark, few_people.path, store.folder.path)
    assert store.read("gift").count() == 3


def test_audit_report_matches_reference_sql_before_and_after(
    spark, data, tmp_path, as_if_large
):
    data.add(**generate_messy_tables())
    erased_ids = set(
        run_duckdb_query(DELETED_IDS_SQL, data.path)[CONSTITUENT_ID].to_pylist()
    )
    is_erased = f"{CONSTITUENT_ID} IN ({DELETED_IDS_SQL})"
    cleaned_data = DataFolder(spark, tmp_path / "cleaned")
    anonymized_sql = f"""SELECT * REPLACE ('{ANONYMOUS_DONOR_ID}' AS {CONSTITUENT_ID}) FROM gift
                 WHERE is_hard_credit AND {is_erased}"""
    retained_queries = [
        (table, f"SELECT * FROM {table} WHERE NOT {is_erased}")
        for table in Sources._fields
    ]
    for table, statement in [*retained_queries, ("gift", anonymized_sql)]:
        cleaned_data.add(**{table: run_duckdb_query(statement, data.path).to_pylist()})

    expected = []
    for name, kind in OBJECT_KINDS.items():
        statement = load_sql_statements().get(name, f"SELECT * FROM {name}")
        before, after = (
            run_duckdb_query(statement, folder.path) for folder in (data, cleaned_data)
        )
        id_counts = None, None, None
        if CONSTITUENT_ID in after.column_names:
            old_ids, new_ids = (
                before[CONSTITUENT_ID].to_pylist(),
                after[CONSTITUENT_ID].to_pylist(),
            )
            id_counts = (
                sum(old_id in erased_ids for old_id in old_ids),
                new_ids.count(ANONYMOUS_DONOR_ID),
                len(set(new_ids)),
            )
        expected.append((name, kind, len(before), len(after), *id_counts))
    assert erased_ids and sorted(rows(constituent_erasure(spark, data.path))) == sorted(
        expected
    )


def test_empty_input_returns_one_audit_row_per_object(spark, data):
    audit_df = constituent_erasure(spark, data.path)
    assert row_multiset(audit_df, "rows_before", "rows_after") == {
        (0, 0): len(OBJECT_KINDS)
    }
