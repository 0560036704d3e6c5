"""Tests that multi-stage operators return the same rows when shuffle output is lost mid-run."""

from __future__ import annotations

from itertools import takewhile

import pytest

import corpus_pipeline
from almoner.llm import queries
from tests.conditions import losing_shuffle_output

MAX_TRIES = 10


def chats(spark, data_dir):
    return queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        chats,
        queries.exact_duplicates,
        queries.repeated_passages,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.01")
    expected = sorted(query(spark, data_dir).collect())
    with losing_shuffle_output(spark) as task_retries:
        # Shuffle output may be lost too late to affect the query, so repeat until a task is retried.
        for _ in takewhile(lambda _: not task_retries, range(MAX_TRIES)):
            assert sorted(query(spark, data_dir).collect()) == expected
    assert task_retries
