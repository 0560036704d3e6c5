"""Lexicon mining from labelled examples, for languages and slang the predefined lexicons miss."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from almoner.llm.batches import iter_document_chunks
from almoner.llm.toxicity.voters import STEM_MARK, find_terms

# Minimum ratio of a term's frequency in toxic examples to its frequency in clean examples.
MIN_LIKELIHOOD_RATIO = 10
MIN_EXAMPLES = 3
CHOICES_PER_EXAMPLE = 2
MIN_TIMES_CHOSEN = 2


def select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` terms predicting toxic ``examples`` (text, toxic), best first."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return []
    toxic_freq = col("toxic") / class_counts[True]
    clean_freq = col("clean") / class_counts[False]
    score = (toxic_freq - clean_freq) / sqrt(col("toxic") + col("clean"))
    top_terms = (
        examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(col("toxic") >= MIN_EXAMPLES)
        .filter(toxic_freq >= MIN_LIKELIHOOD_RATIO * clean_freq)
        .orderBy(score.desc(), "term")
        .take(limit)
    )
    return [row.term for row in top_terms]


def mine_lexicons(examples: DataFrame, terms: Sequence[str]) -> dict[str, list[str]]:
    """Group the ``terms`` that best explain toxic examples into lexicons by reliability.

    The top-ranked words and stems are selected from each toxic example. A term that is always
    outranked by co-occurring terms is never selected, however frequent it is. First- and
    second-ranked terms form separate voters.
    """
    vocabulary = pa.array(terms, pa.string())
    is_stem = np.array([term.endswith(STEM_MARK) for term in terms], bool)

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_document_chunks(batches):
            rows, term_ids = find_terms(chunk["text"], vocabulary).once_per_row()
            for type_mask in (is_stem[term_ids], ~is_stem[term_ids]):
                ranks = np.arange(type_mask.sum()) - np.searchsorted(
                    rows[type_mask], rows[type_mask]
                )
                in_top_k = ranks < CHOICES_PER_EXAMPLE
                yield pa.record_batch(
                    {
                        "term": term_ids[type_mask][in_top_k],
                        "choice": ranks[in_top_k] + 1,
                    }
                )

    selected_terms = (
        examples.filter("toxic")
        .mapInArrow(select_top_terms, "term long, choice long")
        .groupBy("term")
        .agg(F.min("choice").alias("choice"), count("*").alias("times"))
        .filter(col("times") >= MIN_TIMES_CHOSEN)
    )
    lexicons = defaultdict(list)
    for term_id, rank, _ in sorted(selected_terms.collect()):
        lexicons[f"mined_{'stems' if is_stem[term_id] else 'words'}_{rank}"].append(
            terms[term_id]
        )
    return dict(lexicons)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean examples, per chunk."""
    for chunk in iter_document_chunks(batches):
        occurrences = find_terms(chunk["text"])
        rows, term_ids = occurrences.once_per_row()
        is_toxic = np.asarray(chunk["toxic"])[rows]
        yield pa.record_batch(
            {
                "term": occurrences.names,
                "toxic": np.bincount(
                    term_ids[is_toxic], minlength=len(occurrences.names)
                ),
                "clean": np.bincount(
                    term_ids[~is_toxic], minlength=len(occurrences.names)
                ),
            }
        )
