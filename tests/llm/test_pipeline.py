"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from almoner.llm.documents import staged
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.tables import row_multiset, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE = "This notice stands under every page"
CLEAN_IDS = range(60)
TOXIC_IDS = range(100, 110)
COPY, NEAR_COPY = 200, 201


def write_tables(spark, data_dir, docs) -> str:
    records = [
        (doc_id, text, None, ("a", "b", None)[n % 3], len(text) if text else None)
        for n, (doc_id, text) in enumerate(docs)
    ]
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id, _ in docs[::2]]
    docs_df = with_colliding_columns(spark.createDataFrame(records, SCHEMA))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs = [
        *((n, f"{generate_text(200, n)}\n{BOILERPLATE}") for n in CLEAN_IDS),
        *((n, f"{generate_text(50, n)} you stupid idiot") for n in TOXIC_IDS),
        (COPY, f"{generate_text(200, 0)}\n{BOILERPLATE}"),
        (NEAR_COPY, generate_text(200, 1).replace(" ", "  ")),
        *EDGE_CASE_DOCUMENTS,
    ]
    data_dir = write_tables(spark, tmp_path, docs)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir)))
    input_df, non_toxic_df, line_deduped_df, deduped_df, mixed_df, encoded_df = results
    ids = [{doc_id for (doc_id,) in rows(result, "doc_id")} for result in results]

    assert all(
        result.dtypes == input_df.dtypes
        for result in (non_toxic_df, line_deduped_df, deduped_df, mixed_df)
    )
    assert set(rows(mixed_df, *(f"`{name}`" for name in COLLIDING_COLUMN_NAMES))) == {
        ("extra",) * len(COLLIDING_COLUMN_NAMES)
    }
    assert ids[0] - ids[1] == set(TOXIC_IDS)
    assert ids[1] - ids[2] == {COPY}
    assert rows(
        line_deduped_df.filter(col("text").contains(BOILERPLATE)), "doc_id"
    ) == [(0,)]
    assert all(
        len(text or "") == n_chars
        for text, n_chars in rows(line_deduped_df, "text", "n_chars")
    )
    # Documents with no words form one duplicate group, and only the smallest ID is retained.
    assert ids[2] - ids[3] == {NEAR_COPY, 9002, 9003}
    assert set(row_multiset(deduped_df, "text").values()) == {1}
    assert set(row_multiset(mixed_df, "text").values()) == {1, 2}
    word_counts = [
        sum(len(split_words(text)) for (text,) in rows(df, "text"))
        for df in (deduped_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=20_200)
    assert row_multiset(encoded_df.filter("decodes_to_text"), "doc_id") == row_multiset(
        mixed_df, "doc_id"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
