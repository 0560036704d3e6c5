"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each word starts as one token per byte, with a parallel array of merge ranks for adjacent pairs.
Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring ranks.
This is vectorized over all distinct words in a chunk of text, with one matrix row per word. The
token ids match those of the ``tokenizers`` library for the same tokenizer file.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from almoner.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    lengths_to_offsets,
    iter_chunks,
    configure_arrow_batch_size,
    iter_text_chunks,
)
from almoner.llm.vocabulary import NO_MERGE, Vocabulary
from almoner.llm.word_splitting import split_words

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 64


class BytePairCodec:
    """Column functions that encode and decode with one vocabulary, which is broadcast once.

    Both work row by row without a shuffle, so duplicate rows and other columns have no effect.
    Invalid UTF-8 is replaced with U+FFFD in both directions.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        configure_arrow_batch_size(spark)
        self._tables = spark.sparkContext.broadcast(
            vars(Vocabulary.load(tokenizer_file))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, including special tokens. Null text gives an empty array."""
        broadcast_tables = self._tables

        @arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(**broadcast_tables.value)
            for texts in iter_text_chunks(batches):
                yield encode_texts(texts, vocabulary)

        return encoded(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids."""
        broadcast_tables = self._tables

        @arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(**broadcast_tables.value)
            for batch in batches:
                for chunk in iter_chunks(
                    batch, batch.value_lengths(), CHUNK_BYTES // 4
                ):
                    yield decode_ids(chunk, vocabulary)

        return decoded(ids)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text. ``texts`` must not contain nulls."""
    words, text_offsets = split_words(
        texts.to_pylist(), vocabulary.classes, vocabulary.specials
    )
    dict_encoded = words.dictionary_encode()
    ids_per_word = _encode_words(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    return build_list_array(
        ids_per_word.offsets.to_numpy()[text_offsets], ids_per_word.values
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    tokens = vocabulary.tokens.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
    joined = pc.binary_join(
        build_list_array(lengths_to_offsets(ids.value_lengths().fill_null(0)), tokens),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _encode_words(words: pa.LargeBinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    lengths = pc.binary_length(words).to_numpy()
    special_indices = pc.index_in(
        words, pa.array(list(vocabulary.specials), words.type)
    )
    special_indices = special_indices.fill_null(-1).to_numpy()
    special_ids = np.array(list(vocabulary.specials.values()), np.int32)
    is_special = special_indices >= 0
    is_long = lengths > SHORT_WORD_BYTES

    # Each entry pairs an array of word indices with a matrix holding one row of token ids per word.
    results = [
        (np.flatnonzero(is_special), special_ids[special_indices[is_special], None])
    ]
    for index in np.flatnonzero(is_long & ~is_special):
        results.append(
            (index[None], _merge_long_word(words[index].as_py(), vocabulary)[None])
        )
    results += _merge_short_words(
        words, np.where(is_long | is_special, 0, lengths), vocabulary
    )

    word_indices = np.concatenate([word_indices for word_indices, _ in results])
    token_counts = np.concatenate([np.full(*ids.shape) for _, ids in results])
    flat_ids = np.concatenate([ids.ravel() for _, ids in results])
    return build_list_array(lengths_to_offsets(token_counts), flat_ids).take(
        np.argsort(word_indices)
    )


def _merge_short_words(
    words: pa.LargeBinaryArray, lengths: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to the words with non-zero ``lengths``, longest first.

    Each merge shortens a word by one token, so it is then batched with the words of that length.
    """
    max_width = lengths.max(initial=0)
    if not max_width:
        return
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)
    data = np.frombuffer(data, np.uint8)
    word_indices = np.empty(0, np.int64)
    ids = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 0, -1):
        new_indices = np.flatnonzero(lengths == width)
        new_ids = vocabulary.byte_ids[
            data[offsets[new_indices, None] + np.arange(width)]
        ]
        word_indices = np.concatenate([word_indices, new_indices])
        ids = np.concatenate([ids, new_ids])
        ranks = np.concatenate(
            [ranks, vocabulary.ranks(new_ids[:, :-1], new_ids[:, 1:])]
        )
        can_merge = ranks.min(axis=1, initial=NO_MERGE) < NO_MERGE
        yield word_indices[~can_merge], ids[~can_merge]
        if width > 1:
            word_indices = word_indices[can_merge]
            ids, ranks = _merge_once(ids[can_merge], ranks[can_merge], vocabulary)


def _merge_once(
    ids: np.ndarray, ranks: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the leftmost lowest-rank pair in each row and recompute the neighbouring ranks."""
    row_count, pair_count = ranks.shape
    rows = np.arange(row_count)
    merge_pos = ranks.argmin(axis=1)
    ids[rows, merge_pos + 1] = vocabulary.merged_ids[ranks[rows, merge_pos]]
    keep_mask = np.arange(pair_count + 1) != merge_pos[:, None]
    ids = ids[keep_mask].reshape(row_count, pair_count)
    ranks = ranks[keep_mask[:, :-1]].reshape(row_count, pair_count - 1)
    for neighbour in (merge_pos - 1, merge_pos):
        in_bounds = (neighbour >= 0) & (neighbour < pair_count - 1)
        row = rows[in_bounds]
        column = neighbour[in_bounds]
        ranks[row, column] = vocabulary.ranks(ids[row, column], ids[row, column + 1])
    return ids, ranks


def _merge_long_word(word: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to one word of any length, using a linked list and a min-heap of ranks."""
    ids = [*vocabulary.byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap: list[tuple[int, int]] = []

    def get_pair_rank(left: int) -> int | None:
        if ids[left] is None:
            return None
        return vocabulary.rank_of_pair.get((ids[left], ids[next_pos[left]]))

    def push_pair(left: int) -> None:
        if (rank := get_pair_rank(left)) is not None:
            heapq.heappush(heap, (rank, left))

    for left in range(len(word)):
        push_pair(left)
    while heap:
        rank, left = heapq.heappop(heap)
        if rank == get_pair_rank(left):
            right = next_pos[left]
            ids[left], ids[right] = int(vocabulary.merged_ids[rank]), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_pair(prev_pos[left])
            push_pair(left)
    return np.array([token_id for token_id in ids if token_id is not None], np.int32)
