"""Substring deduplication using difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover is a set of residues modulo a period, such that any two positions can be shifted
into the set by a common offset smaller than the period. Short word n-grams (anchors) are hashed
only at positions in the cover. Two identical windows therefore contain an identical anchor at the
same offset, regardless of where they start.

Matching anchors are then extended. Most match across every window that contains them, which
resolves all those windows at once. Windows are checked individually only when a match ends nearby.
Occurrences are matched on hashes totalling 128 bits rather than compared pairwise, so the work is
linear regardless of how many documents share a passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    collect_set,
    flatten,
    lag,
    lead,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from almoner.llm.batches import iter_document_chunks, lengths_to_offsets, to_utf8_bytes
from almoner.llm.documents import (
    WORD_PATTERN,
    staged,
    text_hash,
    text_or_empty,
    join_document_results,
)

WINDOW_WORDS = 35

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Odd bases of two rolling hashes modulo 2**64.
_HASH_BASES = (0x9E3779B185EBCA87, 0xD6E8FEB86659FD93)

_WORD_BYTES_PATTERN = re.compile(WORD_PATTERN.encode())
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_OCCURRENCE_SCHEMA = (
    "doc_id long, text_hash long, start int, key long, check long, salt int,"
    " agrees boolean, differs boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns one row per input row: doc_id, the remaining text, n_words, n_removed, and the removed
    spans as zero-based, half-open (start, end) word offsets. Words are split on ASCII whitespace
    and compared without normalization. All occurrences are removed, including repeats within one
    document, and matching uses the original input. Whitespace outside the spans is preserved.

    Null text is treated as empty. Every row counts regardless of its id, so duplicate rows match
    each other. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # A longer period needs fewer anchors, but they get shorter and match more often by chance.
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * window)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_hash(),
        text_or_empty().alias("text"),
    )

    def with_starts(starts_df: DataFrame) -> DataFrame:
        return join_document_results(
            texts, starts_df, lambda starts: {"starts": starts}
        )

    def find_matches(df: DataFrame, generate_occurrences: Callable) -> DataFrame:
        # Salts depend on row order, so sort to keep them deterministic across task retries.
        sorted_df = df.sortWithinPartitions("doc_id", "text_hash")
        return _matched(
            sorted_df.mapInArrow(
                partial(generate_occurrences, window, period), _OCCURRENCE_SCHEMA
            )
        )

    anchor_matches = staged(find_matches(texts, _generate_anchors))
    unresolved = with_starts(anchor_matches.select("document", "differing")).filter(
        size("starts") > 0
    )
    window_matches = find_matches(unresolved, _generate_candidate_windows)

    # The first and last windows containing an anchor cover all the windows between them.
    boundary_starts = array_union(
        "agreeing", transform("agreeing", lambda start: start - (period - 1))
    )
    duplicate_starts = (
        window_matches.select("document", "agreeing")
        .union(anchor_matches.select("document", boundary_starts))
        .groupBy("document")
        .agg(sort_array(flatten(collect_list("agreeing"))).alias("starts"))
        .filter(size("starts") > 0)
    )
    return with_starts(staged(duplicate_starts)).mapInArrow(
        partial(_remove_spans, window), _RESULT_SCHEMA
    )


def _matched(occurrences: DataFrame) -> DataFrame:
    """Collect, per document, the start offsets of occurrences that share a ``key`` with another.

    ``agreeing`` holds those that also match on ``check``. If a key has several ``check`` values,
    ``differing`` includes at least one occurrence of each.
    """
    window_spec = Window.partitionBy("key", "salt").orderBy("check")
    check = col("check")
    prev_check = col("before")
    next_check = col("after")
    has_match = col("agrees") | (prev_check == check) | (next_check == check)
    has_mismatch = col("differs") | (prev_check != check) | (next_check != check)
    return (
        occurrences.withColumn("before", lag(check).over(window_spec))
        .withColumn("after", lead(check).over(window_spec))
        .filter(has_match | has_mismatch)
        .groupBy("doc_id", "text_hash")
        .agg(
            collect_set(when(has_match, col("start"))).alias("agreeing"),
            collect_set(when(has_mismatch, col("start"))).alias("differing"),
        )
        .select(
            struct("doc_id", "text_hash").alias("document"), "agreeing", "differing"
        )
    )


class _WordBatch:
    """Flattened word hashes for a batch of documents, with each word's row index and position."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        words = [text.split() for text in to_utf8_bytes(chunk["text"])]
        lengths = np.array([len(doc_words) for doc_words in words])
        self.piece = chunk
        self.offsets = lengths_to_offsets(lengths)
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        self.rows = np.repeat(np.arange(len(words)), lengths)
        self.positions = np.arange(len(self.hashes)) - self.offsets[self.rows]
        self.remaining = lengths[self.rows] - self.positions

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
        """Compute the rolling hash of each word range [start, end)."""

        def compute_powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), factor, np.uint64))

        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * compute_powers(base))]
        )
        return (
            (prefix_sums[ends] - prefix_sums[starts])
            * compute_powers(pow(base, -1, 2**64))[starts]
        ).view(np.int64)

    def occurrences(
        self, starts: np.ndarray, key: np.ndarray, check: np.ndarray
    ) -> pa.RecordBatch:
        """Build the input rows for ``_matched``, flagging matches within this batch.

        Only one row per key is needed to match across tasks. The rest are salted to spread them
        over partitions, which avoids skew when a passage appears in many documents.
        """
        order = np.lexsort([check, key])
        starts = starts[order]
        key = key[order]
        check = check[order]
        same_key, same_check = np.zeros((2, len(starts)), bool)
        same_key[1:], same_check[1:] = key[1:] == key[:-1], check[1:] == check[:-1]
        has_match = same_key & same_check
        has_mismatch = same_key & ~same_check
        rows = self.rows[starts]
        return pa.record_batch(
            {
                "doc_id": self.piece["doc_id"].take(rows),
                "text_hash": self.piece["text_hash"].take(rows),
                "start": self.positions[starts].astype(np.int32),
                "key": key,
                "check": check,
                "salt": np.where(same_key, starts + 1, 0).astype(np.int32),
                "agrees": has_match | np.roll(has_match, -1),
                "differs": has_mismatch | np.roll(has_mismatch, -1),
            }
        )


def _generate_anchors(
    window: int, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchors at cover positions, with the hash of their two-sided extension as ``check``."""
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for words in map(_WordBatch, iter_document_chunks(batches)):
        in_bounds = (words.remaining >= anchor_length) & (
            words.positions + words.remaining >= window
        )
        starts = np.flatnonzero(in_bounds & in_cover[words.positions % period])
        left = np.minimum(words.positions[starts], period - 1)
        right = np.minimum(words.remaining[starts], window)
        anchor_hashes = words.run_hashes(starts, starts + anchor_length, _HASH_BASES[0])
        extension_hashes = (
            words.run_hashes(starts - left, starts + right, _HASH_BASES[1]) ^ left
        )
        yield words.occurrences(starts, anchor_hashes, extension_hashes)


def _generate_candidate_windows(
    window: int, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window that contains an anchor listed in ``starts``, exactly once."""
    for words in map(_WordBatch, iter_document_chunks(batches)):
        anchor_starts = words.piece["starts"]
        doc_offsets = np.repeat(words.offsets[:-1], anchor_starts.value_lengths())
        anchor_offsets = doc_offsets + anchor_starts.flatten().to_numpy()
        is_candidate = np.zeros(len(words.hashes), bool)
        for shift in range(period):
            is_candidate[np.maximum(anchor_offsets - shift, doc_offsets)] = True
        starts = np.flatnonzero(is_candidate & (words.remaining >= window))
        hashes = (
            words.run_hashes(starts, starts + window, base) for base in _HASH_BASES
        )
        yield words.occurrences(starts, *hashes)


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_document_chunks(batches):
        texts = to_utf8_bytes(chunk["text"])
        word_counts = [len(text.split()) for text in texts]
        spans = [
            (
                _merge_windows_into_spans(
                    starts.values.to_numpy().clip(0, n - window), window
                )
                if starts.is_valid
                else []
            )
            for starts, n in zip(chunk["starts"], word_counts)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(map(_without, texts, spans), pa.binary()).view(
                    pa.string()
                ),
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )


def _merge_windows_into_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted ascending."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs]


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from ``text``."""
    if not spans:
        return text
    word_offsets = [word.start() for word in _WORD_BYTES_PATTERN.finditer(text)] + [
        len(text)
    ]
    slice_bounds = [0, *(word_offsets[i] for span in spans for i in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
    )
