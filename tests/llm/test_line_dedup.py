"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from almoner.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.tables import row_multiset


def within(a: str, b: str, edits: int) -> bool:
    if a == b or not edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        within(a[prefix_len + x :], b[prefix_len + y :], edits - 1)
        for x, y in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(docs, max_edits: int, min_length: int) -> Counter:
    seen_lines, results = [], {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0)
    ):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            edit_limits = (
                max_edits * (min(len(line), len(other)) >= min_length)
                for other in seen_lines
            )
            if not split_words(line) or not any(
                map(within, [line] * len(seen_lines), seen_lines, edit_limits)
            ):
                retained_lines.append(line)
            seen_lines += [line] * bool(split_words(line))
        counts = sum(bool(split_words(line)) for line in lines), len(lines) - len(
            retained_lines
        )
        results[doc_id, text] = (doc_id, text and "\n".join(retained_lines), *counts)
    return Counter(results[doc] for doc in docs)


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def result(docs_df, **options) -> Counter:
    return row_multiset(
        remove_repeated_lines(docs_df, **options),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )


def test_matches_brute_force_across_edit_positions_and_line_lengths(spark):
    rng = random.Random(3)
    lines = [
        generate_text(400, n)[:n]
        for n in (1, 15, 16, 17, 31, 32, 33, 47, 48, 100, 513, 1_100)
    ]
    lines += ["a" * 40, "", "  "]
    docs = [
        (n, "\n".join(apply_random_edits(rng.choice(lines), rng) for _ in range(6)))
        for n in range(70)
    ]
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    docs += [
        *EDGE_CASE_DOCUMENTS,
        (100, long_text[:150_000] + "!" + long_text[150_000:]),
    ]
    assert result(documents(spark, docs)) == brute_force(docs, 1, 16)


@pytest.mark.parametrize("max_edits", [0, 2])
def test_respects_custom_max_edits_and_min_length(spark, max_edits):
    rng = random.Random(4)
    lines = [generate_text(9, n)[:n] for n in (2, 5, 9, 14, 20)]
    docs = [
        (n, "\n".join(apply_random_edits(rng.choice(lines), rng) for _ in range(4)))
        for n in range(25)
    ]
    expected = brute_force(docs, max_edits, 4)
    assert result(documents(spark, docs), max_edits=max_edits, min_length=4) == expected


def test_removes_high_frequency_exact_and_near_duplicate_lines(spark, as_if_large):
    def make_text(doc_id: int) -> str:
        return (
            f"All rights reserved here\nYou are visitor {chr(0x4E00 + doc_id)} of today"
        )

    actual = result(documents(spark, [(n, make_text(n)) for n in range(3_000)]))
    assert actual == Counter(
        [(0, make_text(0), 2, 0), *((n, "", 2, 2) for n in range(1, 3_000))]
    )


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    docs_df = documents(spark, [])
    cleaned_df = remove_repeated_lines(docs_df)
    assert cleaned_df.isEmpty() and cleaned_df.columns == [
        *docs_df.columns,
        "n_removed",
    ]
