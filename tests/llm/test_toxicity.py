"""Tests for toxicity classification on held-out labels. All abusive texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm.queries import read_table, fit_default_toxicity_model, toxicity_scores
from almoner.llm.toxicity.classifier import fit_toxicity
from almoner.llm.toxicity.label_model import LabelModel
from almoner.llm.toxicity.voters import LEXICONS, PATTERNS, Voters
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.tables import rows

SLANG = [f"zzyx{suffix}" for suffix in ("at", "ot", "ux", "im", "el")] + [
    "qwog",
    "wuzzock",
]


def make_labels_df(spark, records):
    return spark.createDataFrame(list(records), "doc_id long, toxic int")


def make_slang_corpus() -> list[tuple[int, str]]:
    """Build a corpus where every tenth text has two slang words absent from the lexicons."""
    return [
        (
            n,
            generate_text(30, n)
            + (f" {SLANG[n % 7]}, {SLANG[n % 3].title()}!" if n % 10 == 0 else ""),
        )
        for n in range(2_000)
    ]


def get_flagged_ids(model, docs_df) -> set[int]:
    scores = rows(docs_df.select("doc_id", model.score("text")))
    assert all(0 <= score <= 1 for _, score in scores)
    return {doc_id for doc_id, score in scores if score >= 0.3}


def test_voters_match_whole_words_stems_and_phrases():
    voters = Voters(LEXICONS, PATTERNS)
    texts = [
        "",
        "an oxymoron, closer",
        "calm " * 999 + "(IDIOT)",
        "Shut up, fucking moron",
    ]
    votes = [
        {voters.names[index] for index in features if index < len(voters.names)}
        for features in voters.features(pa.array(texts)).to_pylist()
    ]
    abusive_text_votes = {
        "insults",
        "profanity",
        "dismissal",
        "repeated_words",
        "dense_words",
    }
    assert votes == [set(), set(), {"insults"}, abusive_text_votes]


def test_label_model_learns_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(7)
    rates = np.array([[0.02, 0.1, 0.05, 0.15], [0.9, 0.6, 0.8, 0.7]])
    true_labels = rng.random(200_000) < 0.2
    votes = rng.random((len(true_labels), 4)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.prior == pytest.approx(0.2, abs=0.02)
    np.testing.assert_allclose(model.rates[:, :4], rates, atol=0.03)
    pair_votes = np.array([[0, 0, 0, 1, 1], [1, 0, 1, 0, 0]], bool)
    correlated_posterior, independent_posterior = model.posterior(pair_votes)
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_learns_unknown_slang_from_bounded_label_sample(spark):
    long_toxic_doc = (3_000, f"{generate_text(50_000, 1)} qwog zzyxat")
    docs_df = documents(
        spark, [*make_slang_corpus(), *EDGE_CASE_DOCUMENTS, long_toxic_doc]
    )
    labels = [(n, int(n % 10 == 0)) for n in range(1_000)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-9, 1),
    ]
    model = fit_toxicity(docs_df, make_labels_df(spark, labels), max_labelled=600)
    assert get_flagged_ids(model, docs_df) == {*range(0, 2_000, 10), 3_000}


def test_falls_back_to_default_voters_without_labels(spark):
    insults = ["you stupid idiot", "shut up, worthless moron", "pathetic scumbag"]
    texts = [
        (n, f"{generate_text(30, n)} {insults[n % 3] * (n % 10 == 0)}")
        for n in range(600)
    ]
    docs_df = documents(spark, texts)
    assert get_flagged_ids(
        fit_toxicity(docs_df, make_labels_df(spark, [])), docs_df
    ) == set(range(0, 600, 10))


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [n for n in range(2_000) if zlib.crc32(str(n).encode()) % 4 == 2]
    docs_df = documents(spark, make_slang_corpus())
    labels_df = make_labels_df(spark, ((n, int(n % 10 == 0)) for n in held_out_ids))
    assert (
        get_flagged_ids(fit_default_toxicity_model(docs_df, labels_df), docs_df)
        == set()
    )


def test_model_fit_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert get_flagged_ids(model, documents(spark, EDGE_CASE_DOCUMENTS)) == set()


def test_high_precision_and_recall_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        rows(scored_df.filter("held_out"), "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.9 and predicted[toxic].mean() > 0.9
