"""Tests that streaming queries match batch results across incremental input and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from almoner.catalog import load_sql_statements, get_topic_queries
from almoner.model.reports import giving_trend
from almoner.session import CHECKPOINT_DIR_SETTING
from almoner.sources.readers import stream_table
from almoner.sources.schemas import GIFT
from almoner.sources.store import BatchId, TableStore
from almoner.streaming import queries
from almoner.streaming.running import STATE_SETTINGS, deduplicate_stream
from almoner.streaming.summaries import maintain_giving_trend
from tests.conditions import shares_looked_up, stopped_at_commit
from tests.messy_data import generate_messy_tables
from tests.tables import (
    assert_every_reader_sees,
    assert_same_table,
    assignment,
    row_multiset,
    contact,
    gift,
    person,
    rows,
    run_duckdb_query,
)

STREAMS = get_topic_queries("streaming")
STATIC_TABLES = ("constituent", "prospect_assignment")
RESULT_TABLES = {
    "stream_constituent_upsert": "current_constituent",
    "stream_giving_trend": "live_giving_trend",
    "stream_engagement_summary": "live_engagement_summary",
    "stream_prospect_scores": "live_scores",
    "stream_visit_conversion": "visit_conversion",
    "stream_contact_episodes": "contact_episode",
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_incremental_loads_and_restarts(
    spark, data, store, name
):
    tables = generate_messy_tables(seed=2)
    data.add(**{table: tables.pop(table) for table in STATIC_TABLES})

    def add_chunk(chunk_index: int) -> None:
        data.add(
            **{table: records[chunk_index::3] for table, records in tables.items()}
        )

    def run_stream():
        return STREAMS[name](spark, data.path, store.folder.path)

    add_chunk(0)
    assert_same_table(
        run_stream(), run_duckdb_query(load_sql_statements()[name], data.path)
    )

    add_chunk(1)
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            run_stream()

    add_chunk(2)
    result = run_stream()
    assert_same_table(result, run_duckdb_query(load_sql_statements()[name], data.path))
    if name in RESULT_TABLES:
        assert_every_reader_sees(result, store, RESULT_TABLES[name])


@pytest.mark.parametrize(
    "name",
    ["prospect_scores", "major_gift_alerts", "visit_conversion", "contact_episodes"],
)
def test_small_batch_prunes_reads_and_leaves_no_temp_files(
    spark, data, store, monkeypatch, name
):
    def ingest_and_run(ids: list[str], day: str):
        gifts = [gift(cid, gift_date=day, gift_level="Major") for cid in ids]
        data.add(
            gift=gifts, engagement=[contact(cid, engagement_date=day) for cid in ids]
        )
        return STREAMS[f"stream_{name}"](spark, data.path, store.folder.path)

    monkeypatch.setattr(queries, "TableStore", partial(TableStore, bucket_bytes=1_000))
    constituent_ids = [f"C{i}" for i in range(2_000)]
    assignments = [assignment(cid, assigned_to="Kim") for cid in constituent_ids]
    data.add(constituent=map(person, constituent_ids), prospect_assignment=assignments)
    ingest_and_run(constituent_ids, "2015-01-01")

    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    before = set(checkpoint_dir.glob("*/*"))
    with shares_looked_up() as scan_fractions:
        result = ingest_and_run(["C7"], "2015-02-01")
    assert (
        0 < max(scan_fractions.values()) < 0.2
        and set(checkpoint_dir.glob("*/*")) <= before
    )
    assert_same_table(
        result, run_duckdb_query(load_sql_statements()[f"stream_{name}"], data.path)
    )


def test_partitioned_table_can_be_streamed(spark, data, tmp_path):
    gifts_df = data.add(gift=generate_messy_tables()["gift"]).table("gift")
    gifts_df.write.partitionBy("fiscal_year").parquet(
        str(tmp_path / "by_year" / "gift.parquet")
    )
    result = queries.stream_giving_trend(spark, str(tmp_path / "by_year"))
    assert row_multiset(result) == row_multiset(giving_trend(gifts_df))


@pytest.mark.parametrize(
    "name",
    ["stream_constituent_upsert", "stream_visit_conversion", "stream_contact_episodes"],
)
def test_compaction_between_batches_preserves_results(
    spark, data, store, monkeypatch, name
):
    monkeypatch.setattr(queries, "TableStore", partial(TableStore, max_folders=2))
    monkeypatch.setattr(
        queries, "stream_table", partial(stream_table, bytes_per_batch=1)
    )
    tables = generate_messy_tables(seed=4)
    for chunk_index in range(4):
        data.add(
            **{table: records[chunk_index::4] for table, records in tables.items()}
        )
    result = STREAMS[name](spark, data.path, store.folder.path)
    assert_same_table(result, run_duckdb_query(load_sql_statements()[name], data.path))
    assert all(len(store.content(table).folders) <= 2 for table in store.tables())


def test_late_arriving_contact_merges_two_episodes(spark, data, store):
    def ingest_and_get_episodes(*days: str) -> list[tuple]:
        data.add(engagement=[contact("C1", engagement_date=day) for day in days])
        episodes_df = queries.stream_contact_episodes(
            spark, data.path, store.folder.path
        )
        return sorted(
            (str(start), n) for start, n in rows(episodes_df, "start_date", "contacts")
        )

    initial_episodes = ingest_and_get_episodes("2013-01-01", "2014-01-01", "2015-01-02")
    assert initial_episodes == [("2013-01-01", 2), ("2015-01-02", 1)]
    assert ingest_and_get_episodes("2014-06-01") == [("2013-01-01", 4)]


def test_visit_matches_gifts_regardless_of_arrival_order(spark, data, store):
    def ingest_and_run(**new_records) -> list[tuple]:
        data.add(**new_records)
        conversions_df = queries.stream_visit_conversion(
            spark, data.path, store.folder.path
        )
        return rows(conversions_df, "gift_rows", "giving")

    def make_gifts(*days: str) -> list[dict]:
        return [gift("C1", gift_date=day) for day in days]

    assert (
        ingest_and_run(gift=make_gifts("2014-12-31", "2015-04-01", "2015-04-02")) == []
    )
    assert ingest_and_run(engagement=[contact("C1", engagement_date="2015-01-01")]) == [
        (1, 100)
    ]
    assert ingest_and_run(gift=make_gifts("2015-01-01")) == [(2, 200)]


def test_backlog_is_processed_in_bounded_batches(spark, data, store):
    duplicate_gift = gift("C1")
    data.add(gift=[duplicate_gift]).add(gift=[duplicate_gift, gift("C2")])
    report = maintain_giving_trend(
        stream_table(spark, data.path, GIFT, bytes_per_batch=1), store
    )
    assert rows(report, "unique_donors", "total_gifts", "total_giving") == [(2, 2, 300)]
    assert store.is_applied(BatchId("live_giving_trend", 2))
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_rows_are_partially_deduplicated_before_shuffle(spark, data, tmp_path):
    data.add(gift=[gift("C1", None), gift("C2")] * 15_000)
    writer = deduplicate_stream(
        stream_table(spark, data.path, GIFT)
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 2
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_picks_up_new_files(spark, data, store):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not store.is_applied(BatchId("major_gift_alert", batch_id)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        args = (spark, data.path, store.folder.path, "200 milliseconds")
        future = pool.submit(queries.stream_major_gift_alerts, *args)
        try:
            wait_for_batch(0)
            data.add(gift=[gift("C1", gift_level="Major")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "constituent_id", "needs_officer") == [("C1", True)]
