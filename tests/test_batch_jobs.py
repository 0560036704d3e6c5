"""Tests for batch jobs: stored output, recovery from interruption, and idempotency."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from almoner.catalog import load_sql_statements
from almoner.model.summaries import GIVING_COLUMNS, giving_rollup, giving_summary
from almoner.plans import queries
from almoner.plans.changes import PeopleTable
from almoner.plans.incremental import IncrementalSummary
from almoner.plans.refresh import OBJECT_KINDS, model_inventory
from almoner.plans.rescoring import backfill_scores, read_score_history
from almoner.rules import Years
from almoner.sources.constraints import ConstraintError
from almoner.sources.readers import SchemaError
from almoner.sources.store import TableStore
from tests.conditions import shares_looked_up, stopped_at_commit
from tests.messy_data import generate_messy_tables
from tests.tables import (
    DataFolder,
    assert_every_reader_sees,
    assert_same_table,
    assignment,
    row_multiset,
    change,
    contact,
    export_record,
    gift,
    external_gift,
    person,
    rows,
    run_duckdb_query,
)

ID = "constituent_id"


@pytest.fixture
def run(spark, data, store):
    """Return a function that runs a job on this test's data and store."""
    return lambda job: job(spark, data.path, store.folder.path)


def test_refresh_is_atomic_and_rerun_adds_no_duplicates(spark, data, store, run):
    data.add(constituent=[person("C1")], gift=[gift("C1")])
    initial_inventory = row_multiset(run(queries.model_refresh))
    assert set(store.tables()) == set(OBJECT_KINDS)

    data.add(constituent=[person("C2")], gift=[gift("C2")])
    with stopped_at_commit():
        run(queries.model_refresh)
    assert row_multiset(model_inventory(store)) == initial_inventory
    assert spark.table("unified_prospect_model").count() == 1

    expected = run_duckdb_query(load_sql_statements()["model_refresh"], data.path)
    assert_same_table(run(queries.model_refresh), expected)
    assert spark.table("unified_prospect_model").count() == 2


def test_refresh_rejects_null_ids(data, store, run):
    data.add(engagement=[contact(None)])
    with pytest.raises(ConstraintError, match="engagement.constituent_id"):
        run(queries.model_refresh)
    assert store.tables() == []


def test_refresh_rejects_missing_columns_and_type_mismatches(
    spark, data, store, tmp_path
):
    sources = data.sources()
    invalid_df = sources.gift.drop("is_hard_credit").withColumn("gift_amount", lit(1.5))
    for name, df in sources._replace(gift=invalid_df)._asdict().items():
        df.write.parquet(str(tmp_path / "faulty" / f"{name}.parquet"))
    with pytest.raises(
        SchemaError, match="gift_amount .* is double; is_hard_credit .* is absent"
    ):
        queries.model_refresh(spark, str(tmp_path / "faulty"), store.folder.path)
    assert store.tables() == []


def test_load_quarantines_bad_records_and_is_idempotent(data, store, run):
    # The second payload is deliberately truncated.
    payloads = [("gift", gift("C1")), ("gift", '{"gift_id": "G'), ("engagement", None)]
    data.add(
        crm_export=[export_record(n, *payload) for n, payload in enumerate(payloads)]
    )
    for _ in range(2):
        assert rows(run(queries.load_gift), "record_id", ID) == [(0, "C1")]
        quarantined = rows(store.read("gift_quarantine"), "payload", "reasons")
        assert quarantined == [('{"gift_id": "G', [("*", "unreadable")])]


def test_rejected_batch_preserves_last_valid_batch_across_reruns(data, store, run):
    payloads = [gift(None), gift("C1"), gift("C2", amount=7), gift("C3"), ""]
    records = enumerate(zip(payloads, [1, 2, 3, 4, 4]))
    data.add(crm_export=[export_record(n, "gift", *record) for n, record in records])
    for _ in range(2):
        assert sorted(rows(run(queries.checked_table_replace))) == [
            (1, 1, 1, False, 0, 0),
            (2, 1, 0, True, 1, 100),
            (3, 1, 0, True, 1, 7),
            (4, 2, 1, False, 1, 7),
        ]
        assert rows(store.read("gift"), ID) == [("C2",)]


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(data, store):
    data.add(
        constituent=map(person, ["kept", "kept", "moved", "moved", "gone"]),
        constituent_change=[
            change(1, "moved", city="Old"),
            change(2, "gone", city="Old"),
            change(3, "new", city="Here"),
            change(11, "moved", city="New"),
            change(12, "gone", "delete"),
            change(13, "unknown", "delete"),
        ],
    )
    people_table = PeopleTable(store)
    cdc_df = data.table("constituent_change")
    for batch_df in (
        cdc_df.filter("change_id > 10"),
        cdc_df.filter("change_id < 10"),
        cdc_df,
    ):
        people_table.seed(data.table("constituent"))
        people_table.merge(batch_df)
    current_rows = row_multiset(people_table.read(), ID, "city")
    assert current_rows == {("kept", None): 2, ("moved", "New"): 1, ("new", "Here"): 1}
    assert_every_reader_sees(people_table.read(), store, "current_constituent")


def test_batch_is_applied_exactly_once_and_never_reread(spark, data, store, tmp_path):
    duplicate = gift("C1", 2015)
    batches = {
        "first": [duplicate, gift("C2")],
        "second": [duplicate, gift("C1", 2010, None)],
    }
    summary = IncrementalSummary(store, "summary", giving_rollup())
    for name, gifts in batches.items():
        batch_df = DataFolder(spark, tmp_path / name).add(gift=gifts).table("gift")
        assert summary.apply(name, batch_df)
        # Deliberately corrupt the batch's files so that rereading them would fail.
        for file in (tmp_path / name / "gift.parquet").iterdir():
            file.write_text("spoilt")
        assert not summary.apply(name, batch_df)
        data.add(gift=gifts)
        assert row_multiset(summary.read(), *GIVING_COLUMNS) == row_multiset(
            giving_summary(data.table("gift"))
        )


def test_incremental_summary_resumes_after_interruptions(data, store, run):
    data.add(gift=generate_messy_tables()["gift"])
    for after_commit in (False, True):
        with stopped_at_commit(2, after=after_commit):
            run(queries.giving_summary_incremental)
    expected_df = giving_summary(data.table("gift"))
    assert row_multiset(run(queries.giving_summary_incremental)) == row_multiset(
        expected_df
    )
    assert_every_reader_sees(expected_df, store, "running_giving_summary")


def test_small_batch_scans_small_fraction_of_summary(spark, data, tmp_path):
    gifts_df = data.add(gift=[gift(f"C{n}") for n in range(3_000)]).table("gift")
    batch_df = gifts_df.filter(col(ID) == "C7")
    store = TableStore(spark, str(tmp_path / "store"), bucket_bytes=2_000)
    summary = IncrementalSummary(store, "summary", giving_rollup(), GIVING_COLUMNS)
    summary.apply("all", gifts_df)
    with shares_looked_up() as scan_fractions:
        summary.apply("one again", batch_df)
    assert len(scan_fractions) == 2 and max(scan_fractions.values()) < 0.2
    assert row_multiset(summary.read()) == row_multiset(
        giving_summary(gifts_df.union(batch_df))
    )


def test_append_rescores_all_constituents_and_is_idempotent(data, store, run):
    major_gift = gift("C3", gift_level="Major")
    payloads = [
        ("gift", major_gift),
        ("gift", major_gift),
        ("constituent", person("C4")),
        ("other", {}),
    ]
    data.add(
        constituent=[
            person("C1", constituent_type="Parent"),
            person("C2"),
            person("C3"),
        ],
        crm_export=[export_record(n, *payload) for n, payload in enumerate(payloads)],
    )
    with stopped_at_commit(after=True):
        run(queries.append_and_rescore)
    for _ in range(2):
        assert sorted(rows(run(queries.append_and_rescore))) == [
            ("C1", 0.5, 0.5, "A", "B"),
            ("C2", 0, 0, "B", "C"),
            ("C3", 0, 2, "C", "A"),
            ("C4", None, 0, None, "D"),
        ]
        table_names = ("constituent", "gift", "quarantine", "unified_prospect_model")
        assert [store.read(name).count() for name in table_names] == [4, 2, 1, 4]


def test_backfill_overwrites_only_requested_year_snapshot(data, store):
    data.add(constituent=[person("C1")])
    backfill_scores(data.sources(), store, Years(2014, 2016))
    data.add(gift=[gift("C1", 2014)])
    backfill_scores(data.sources(), store, Years(2015, 2015))
    history = rows(
        read_score_history(store), "as_of_fy", "combined_score", "score_change"
    )
    assert sorted(history) == [(2014, 0, None), (2015, 1, 1), (2016, 0, -1)]


def test_golden_record_merge_combines_histories_of_duplicates(data, store, run):
    # Synthetic constituents: one has three records under two IDs, the other has two records.
    ada = {"first_name": "Ada", "primary_email": "ada@example.org"}
    bo = {"first_name": "Bo", "primary_email": "bo@example.org"}
    data.add(
        constituent=[
            person(
                "C1",
                **ada,
                last_name="Old",
                city="Ashby",
                state="AA",
                updated_at="2001-01-01",
            ),
            person("C1", **ada, constituent_type="Parent"),
            person("C2", **ada, last_name="New", city=" ", updated_at="2017-01-01"),
            person("C3", **bo, updated_at="2017-01-01"),
            person("C4", **bo, is_deceased=True),
        ],
        gift=[
            gift("C1", 2010),
            gift("C2", 2011),
            gift("C2", 2012),
            gift("C4"),
            gift("nobody"),
        ],
        engagement=[contact("C2", year=2000)],
        external_giving=[external_gift("C2", amount=1_000)],
        prospect_assignment=[assignment("C2", assigned_to="Kim")],
    )
    merged_df = run(queries.golden_record_merge)
    assert sorted(
        rows(merged_df, ID, "full_name", "city", "is_deceased", "id_count")
    ) == [
        ("C1", "Ada New", "Ashby", False, 2),
        ("C3", None, None, True, 2),
    ]
    score_columns = ("total_affinity_score", "total_propensity_score")
    assert sorted(
        rows(merged_df, ID, "lifetime_giving", "assigned_to", *score_columns)
    ) == [
        ("C1", 300, "Kim", 4, 1),
        ("C3", 100, None, None, None),
    ]
    assert row_multiset(store.read("gift"), ID) == {
        ("C1",): 3,
        ("C3",): 1,
        ("nobody",): 1,
    }
