"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from almoner.llm.queries import near_duplicates, read_table
from almoner.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.tables import row_multiset, rows

DOCS = [
    *((n, f"{generate_text(900, n % 4)} {generate_text(n % 7, n)}") for n in range(60)),
    *((n, "Same ÉCHO") for n in range(100, 500)),
    *[(70, "same\tÉcho"), (71, "same écho"), (72, "one"), (73, "a b a b a b a")],
    *EDGE_CASE_DOCUMENTS,
]


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force(docs) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    groups = {value: {value} for _, value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            fp,
            min(
                {i for i, other_fp in fingerprints if other_fp in groups[fp]} - {None},
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


@pytest.mark.parametrize("max_distance, cell_rows", [(2, 500), (3, 500), (2, 12)])
def test_finds_all_hamming_pairs_among_clustered_fingerprints(
    spark, max_distance, cell_rows
):
    rng, values = random.Random(6), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        for _ in range(200):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = combinations(signed, 2)
    expected_pairs = (
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    assert row_multiset(
        find_hamming_pairs(fingerprints_df, max_distance, cell_rows)
    ) == Counter(expected_pairs)


def test_groups_duplicates_near_duplicates_and_edge_cases(spark, as_if_large):
    groups = rows(find_near_duplicate_groups(documents(spark, DOCS)))
    assert Counter((i, value % 2**64, c) for i, value, c in groups) == Counter(
        brute_force(DOCS)
    )


def test_retains_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, DOCS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # Two unrelated documents share ID 9005, and each is the representative of its own group.
    expected = Counter([*{(group_id,) for *_, group_id in brute_force(DOCS)}, (9005,)])
    assert row_multiset(deduped_df, "doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_document_groups_and_hex_fingerprints_match_brute_force(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.001")
    expected = brute_force(
        rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
    assert row_multiset(near_duplicates(spark, data_dir)) == expected_hex
