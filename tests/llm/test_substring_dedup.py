"""Tests for repeated-passage removal against a brute-force count of all word n-grams."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from almoner.llm import queries
from almoner.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    query_documents,
    split_words,
)
from tests.tables import assert_same_table


def brute_force(docs, window: int) -> Counter:
    doc_words = [tuple(split_words(text)) for _, text in docs]
    doc_ngrams = [
        [words[i : i + window] for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(docs, doc_words, doc_ngrams):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, retained_words, len(words), len(removed_positions)] += 1
    return expected


def result(spark, docs, window: int, partitions: int = 8) -> Counter:
    docs_df = documents(spark, docs).coalesce(partitions)
    cleaned = remove_repeated_passages(docs_df, window).collect()
    return Counter(
        (r.doc_id, tuple(split_words(r.text)), r.n_words, r.n_removed) for r in cleaned
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_minimum_length_repeat_at_every_offset_pair(spark):
    docs = list(EDGE_CASE_DOCUMENTS)
    for pair in range(21 * 21):
        for side, offset in enumerate(divmod(pair, 21)):
            doc_id = 10_000 + 2 * pair + side
            prefix = " ".join(f"{doc_id}.{n}" for n in range(offset))
            docs.append(
                (
                    doc_id,
                    f"{prefix} {generate_text(35, pair)} {doc_id} {generate_text(34, 500 + pair)}",
                )
            )
    assert result(spark, docs, 35) == brute_force(docs, 35)


@pytest.mark.parametrize("window", [1, 5, 12, 50])
def test_removes_overlapping_repeats_within_and_across_documents(spark, window):
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 70)))) for n in range(40)]
    docs += [
        (n, f"{generate_text(n % 30, n)}\n{generate_text(60, 0)}\t{n}")
        for n in range(100, 400)
    ]
    docs += [(50, "la " * 51), (51, "da " * 50)]
    assert result(spark, docs, window) == brute_force(docs, window)


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_exact_and_near_duplicates_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(partitions)
    doc_words = [generate_text(150, n).split() for n in range(20)]
    for variant_id in range(60):
        words = rng.choice(doc_words)[rng.choice([0, 0, 7]) :]
        for _ in range(rng.randint(0, 2)):
            words.insert(rng.randrange(len(words)), f"edit{variant_id}")
        doc_words.append(words)
    docs = list(enumerate(map(" ".join, doc_words)))
    assert result(spark, docs, 35, partitions) == brute_force(docs, 35)


def test_reports_removed_spans_and_preserves_surrounding_layout(spark):
    docs_df = documents(
        spark, [(1, "Top\n\nx y z\nend  here x y z"), (2, "clean\ttext ")]
    )
    first, second = sorted(remove_repeated_passages(docs_df, 3).collect())
    assert (first.text, first.spans) == ("Top\n\nend  here ", [(1, 4), (6, 9)])
    assert (second.text, second.spans) == ("clean\ttext ", [])


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert result(spark, docs, 35) == brute_force(docs, 35)


def test_matches_reference_sql_on_sample_documents(spark, sample_data):
    expected = query_documents(queries.REPEATED_PASSAGES_SQL, sample_data / "sf0.01")
    assert_same_table(
        queries.repeated_passages(spark, str(sample_data / "sf0.01")), expected
    )
