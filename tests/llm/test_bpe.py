"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm.bpe import decode_ids, encode_texts
from almoner.llm.queries import (
    TOKENIZER_FILE,
    read_table,
    load_default_codec,
    token_round_trip,
)
from almoner.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.tables import rows

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
EDGE_CASE_FRAGMENTS = [
    *"'stredlvm S1٣.é漢😀\n\t\x1c\x85\xa0 ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(os.path.join(TOKENIZER_DIR, TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(TOKENIZER_DIR, TOKENIZER_FILE))


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert decode_ids(ids, vocabulary).to_pylist() == texts


def test_encodes_words_near_and_far_above_short_word_limit(vocabulary, library):
    long_word = generate_text(30_000, 1).replace(" ", "")
    texts = [
        long_word,
        *(long_word[:n] for n in range(50, 70)),
        "a" * 999,
        "=" * 65,
        " " * 500 + "x",
    ]
    assert encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_reference(library, texts)


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 3),
        *range(0x34000, sys.maxunicode, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_texts(
        pa.array([text]), vocabulary
    ).to_pylist() == encode_with_reference(library, [text])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_matches_reference(vocabulary, library, ids):
    decoded = decode_ids(
        pa.array([ids, None, [None, -1]], pa.list_(pa.int32())), vocabulary
    )
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_file():
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.load(os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark):
    codec = load_default_codec(spark)
    decoded_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "text", codec.decode(codec.encode("text"))
    )
    assert rows(decoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_sample_document_digests_match_reference(spark, sample_data, library):
    data_dir = str(sample_data / "sf0.01")
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        (ids,) = encode_with_reference(library, [text])
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(token_round_trip(spark, data_dir)) == expected
