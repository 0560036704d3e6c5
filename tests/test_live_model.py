"""Tests that persistent views stay in sync with the store and the data dictionary describes them."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from almoner.catalog import load_sql_statements
from almoner.model.layers import LAYER_NAMES
from almoner.plans.live import CONTROL_COLUMNS, LiveModel
from almoner.plans.queries import live_layer_views
from almoner.quality.queries import data_dictionary
from almoner.sources.readers import Sources
from tests.conditions import stopped_at_commit
from tests.messy_data import generate_messy_tables
from tests.tables import DataFolder, export_record, gift, person, rows, run_duckdb_query

STATEMENTS = load_sql_statements()


def query_control_totals(step: int, folder: DataFolder) -> list[tuple]:
    def query_layer_totals(layer: str, column: str) -> tuple:
        measures = (
            f"count(*), count(DISTINCT constituent_id), coalesce(sum({column}), 0)"
        )
        [row] = run_duckdb_query(
            f"SELECT {measures} FROM ({STATEMENTS[layer]})", folder.path
        ).to_pylist()
        return (step, layer, *row.values())

    return [query_layer_totals(*layer) for layer in CONTROL_COLUMNS.items()]


def test_live_views_match_reference_sql_after_each_step(spark, data, store, tmp_path):
    def run_query(statement: str) -> list[dict]:
        return run_duckdb_query(statement, data.path).to_pylist()

    expected = query_control_totals(1, data)
    expected += query_control_totals(2, data.add(**generate_messy_tables()))
    tables = {table: run_query(f"FROM {table}") for table in Sources._fields}
    tables["constituent"] = run_query(STATEMENTS["constituent_upsert"])
    updated_data = DataFolder(spark, tmp_path / "later")
    expected += query_control_totals(3, updated_data.add(**tables))
    loaded_tables = {
        table: run_query(STATEMENTS[f"load_{table}"]) for table in Sources._fields
    }
    expected += query_control_totals(4, updated_data.add(**loaded_tables))
    assert sorted(
        rows(live_layer_views(spark, data.path, store.folder.path))
    ) == sorted(expected)


def test_interrupted_write_leaves_views_unchanged_and_restart_reloads_export(
    spark, data, store
):
    export_df = data.add(crm_export=[export_record(1, "gift", gift("C1"))]).table(
        "crm_export"
    )
    model = LiveModel(store)
    reader_session = spark.newSession()
    for _ in range(2):
        model.start_empty("restarted")
        model.append(export_df)
        assert rows(
            reader_session.table("restarted.giving_summary"), "lifetime_giving"
        ) == [(100,)]
    with stopped_at_commit():
        model.replace(data.add(constituent=[person("C2")]).sources())
    assert rows(
        reader_session.table("restarted.giving_summary"), "lifetime_giving"
    ) == [(100,)]


def test_merge_reuses_summaries_unless_another_job_changed_source_table(data, store):
    data.add(constituent=[person("C1")], gift=[gift("C1")])
    model = LiveModel(store)
    model.replace(data.sources())
    engagement_before = store.content("engagement_summary")
    store.commit(append=[store.stage("gift", data.table("gift"))])
    model.merge(data.table("constituent_change"))
    assert store.content("engagement_summary") == engagement_before
    assert rows(store.read("unified_prospect_model"), "lifetime_giving") == [(200,)]


def as_text(value) -> str | None:
    if isinstance(value, datetime):
        value = value.replace(microsecond=0)
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


@pytest.mark.parametrize(
    "tables", [generate_messy_tables(), {}], ids=["messy", "empty"]
)
def test_data_dictionary_profiles_every_column_exactly(spark, data, tables):
    data.add(**tables)
    queries = {table: f"FROM {table}" for table in Sources._fields}
    queries["constituent"] = STATEMENTS["source_constituent"]
    queries |= {layer: STATEMENTS[layer] for layer in LAYER_NAMES}
    expected = {}
    for name, statement in queries.items():
        for column, values in (
            run_duckdb_query(statement, data.path).to_pydict().items()
        ):
            value_counts = Counter(value for value in values if value is not None)
            counts = (
                len(values),
                values.count(None),
                len(value_counts),
                max(value_counts.values(), default=0),
            )
            min_max = (as_text(agg(value_counts, default=None)) for agg in (min, max))
            expected[name, column] = (*counts, *min_max)

    entries = data_dictionary(spark, data.path).collect()
    assert len(entries) == 147 and all(entry.description for entry in entries)
    assert {
        (entry.object_name, entry.column_name): entry[5:] for entry in entries
    } == expected
    [score_entry] = [
        entry for entry in entries if entry.column_name == "ext_amount_score"
    ]
    assert (score_entry.kind, score_entry.data_type) == ("layer", "int")
    assert "2 from 10,000, 1 from 1,000" in score_entry.description
