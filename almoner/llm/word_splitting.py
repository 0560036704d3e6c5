"""Pre-tokenization: split texts into the words within which byte-level BPE merges are applied.

A word is a run of letters, digits or other symbols with an optional leading space; an English
contraction; or whitespace. These rules are vectorized over arrays of code points to avoid creating
a Python object per word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from almoner.llm.batches import lengths_to_offsets

LETTER, NUMBER, SIGN, SPACE, SPECIAL = range(5)
CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")

_SURROGATES = range(0xD800, 0xE000)
_PROBE_BATCH_SIZE = len(_SURROGATES)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The set of letters varies by Unicode version, so classes are inferred from ``tokenizers``, which
    defines the file format, by checking where it splits a string of all characters.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for block_start in range(0, len(classes), _PROBE_BATCH_SIZE):
        if block_start not in _SURROGATES:
            block = "".join(
                map(chr, range(block_start, block_start + _PROBE_BATCH_SIZE))
            )
            for _, (start, end) in pre_tokenize(block):
                matching_classes = (
                    k
                    for k, text in examples.items()
                    if len(pre_tokenize(text + block[end - 1])) < 2
                )
                classes[block_start + start : block_start + end] = next(
                    matching_classes, SPACE
                )
    classes[ord(" ")] = SPACE
    return classes


def split_words(
    texts: Sequence[str], class_lookup: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split ``texts`` into a flat array of UTF-8 words and return it with each text's word offsets.

    Each special token is kept as one word, and the text on either side is split independently.
    """
    joined = "".join(texts)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    classes = class_lookup[code_points]
    # Both masks flag the position before each character, plus the end. No word spans a hard break.
    hard_breaks, word_breaks = np.zeros((2, len(code_points) + 1), bool)
    hard_breaks[text_starts] = True
    if special_tokens:
        special_pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(text_starts, text_starts[1:]):
            for match in special_pattern.finditer(joined, start, end):
                classes[match.start() : match.end()] = SPECIAL
                hard_breaks[list(match.span())] = True

    # Split off the last character of a whitespace run. A plain space joins the following word.
    ends_whitespace = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~hard_breaks[1:-1]
    )
    word_breaks[1:-1] = (classes[:-1] != classes[1:]) & ~(
        ends_whitespace & (code_points[:-1] == ord(" "))
    )
    word_breaks[:-2] |= ends_whitespace
    word_breaks |= hard_breaks
    for match in CONTRACTION_PATTERN.finditer(joined):
        start, end = match.span()
        if (
            word_breaks[start]
            and classes[start] == SIGN
            and not hard_breaks[start + 1 : end].any()
        ):
            word_breaks[start + 1], word_breaks[end] = False, True

    utf8_bytes = joined.encode()
    word_starts = np.flatnonzero(word_breaks)
    is_char_start = np.append(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True)
    offsets = np.flatnonzero(is_char_start)[word_starts]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(word_starts, text_starts)
