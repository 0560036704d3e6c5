"""Tests for exact deduplication against a group-by-text reference, and for its index layout."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from almoner.llm import queries
from almoner.llm.exact_dedup import HashDirectory, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    query_documents,
)
from tests.tables import assert_same_table, row_multiset

DOCS = [
    *(
        (n, "the same notice" if n % 3 == 0 else generate_text(20, n % 200))
        for n in range(1_500)
    ),
    *(
        (2_000 + n, text)
        for n, text in enumerate(["a b", "a  b", "A b", "a b ", "é", "é"])
    ),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force(docs) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id, digest = max(set(ids) - {None}, default=None), hashlib.sha256(
            text.encode()
        )
        expected.update(
            (i, keep_id, len(ids), i == keep_id, digest.hexdigest()) for i in ids
        )
    return expected


@pytest.mark.parametrize("key_bits", [63, 3])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, as_if_large, key_bits
):
    assert row_multiset(
        exact_duplicates(documents(spark, DOCS), key_bits=key_bits)
    ) == brute_force(DOCS)


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    assert HashDirectory.after_splitting([]).buckets.tolist() == [0]
    assert HashDirectory.after_splitting([(0, 0), (1, 1)]).buckets.tolist() == [
        0,
        0,
        1,
        2,
    ]
    assert HashDirectory.after_splitting([(0, 0), (1, 1), (1, 0)]).buckets.tolist() == [
        0,
        1,
        2,
        3,
    ]
    directory = HashDirectory.after_splitting([(0, 0), (1, 1), (2, 2)])
    assert (directory.depth, directory.buckets.tolist()) == (
        3,
        [0, 0, 0, 0, 1, 2, 3, 3],
    )


def test_index_files_are_range_partitioned_within_bucket_capacity(spark, tmp_path):
    exact_duplicates(
        documents(spark, DOCS), str(tmp_path / "index"), bucket_bytes=4_000
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.glob("index/*.parquet"))
    ]
    keys = [key for file in files for key in file["key"]]
    assert keys == sorted(keys) and len(keys) == len({text or "" for _, text in DOCS})
    assert all(
        len(file["key"]) == 1 or sum(map(len, file["text"])) <= 4_000 for file in files
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_documents(spark, sample_data):
    expected = query_documents(queries.EXACT_DUPLICATES_SQL, sample_data / "sf0.01")
    assert_same_table(
        queries.exact_duplicates(spark, str(sample_data / "sf0.01")), expected
    )
