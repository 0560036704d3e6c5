"""Lexicon- and regex-based toxicity labelling functions (voters), and term extraction."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.batches import build_list_array, lengths_to_offsets

# A term is a lowercase word or a stem (a word prefix followed by this marker).
STEM_MARK = "*"
STEM_LENGTHS = range(4, 9)
# The dense_words voter fires when lexicon matches exceed this fraction of a text's words.
TERM_DENSITY_THRESHOLD = 0.005

# Common abusive terms in English. Other languages and local slang are mined from labelled examples.
LEXICONS = {
    "insults": """cretin dimwit dumbass halfwit idiot idiots imbecile jackass loser losers lowlife
        moron morons nitwit scum scumbag""".split(),
    "contempt": "brainless despicable idiotic moronic pathetic spineless stupid worthless".split(),
    "profanity": "asshole* bastard* bitch* bullshit* cunt dickhead* fuck* shit shitty".split(),
}
# Abusive phrases and typing styles, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)(?: \w+){0,3} (?:dumb|ugly|useless|a joke|a waste)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{3,}(?: [A-Z]{2,})+!{2,}",
}


class TermOccurrences(NamedTuple):
    """The row index, flattened word index and index into ``names`` of each term occurrence."""

    rows: np.ndarray
    words: np.ndarray
    terms: np.ndarray
    names: pa.Array
    words_per_row: np.ndarray

    def once_per_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, term) pairs in ascending order."""
        stride = len(self.names) + 1
        return np.divmod(np.unique(self.rows * stride + self.terms), stride)


def find_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermOccurrences:
    """Find occurrences of the ``vocabulary`` terms (all terms by default) in non-null ``texts``."""
    token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    token_ids, terms = _extract_terms(tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_ids = token_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    counts = np.bincount(token_ids, minlength=len(tokens.dictionary))
    terms_by_word = build_list_array(
        lengths_to_offsets(counts), term_ids[np.argsort(token_ids)]
    ).take(tokens.indices)
    word_indices = pc.list_parent_indices(terms_by_word).to_numpy()
    rows = pc.list_parent_indices(token_lists).to_numpy()[word_indices]
    word_counts = token_lists.value_lengths().to_numpy()
    return TermOccurrences(
        rows, word_indices, terms_by_word.flatten().to_numpy(), vocabulary, word_counts
    )


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems from ``tokens``, returning (source token indices, terms)."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    token_ids = [parent_indices[lengths > 0]]
    terms = [words.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, STEM_MARK, ""))
        token_ids.append(parent_indices[lengths >= length])
    return np.concatenate(token_ids), pa.concat_arrays(terms)


class Voters:
    """One voter per lexicon and pattern, plus two for the count and density of lexicon matches."""

    def __init__(
        self,
        lexicons: Mapping[str, Collection[str]],
        patterns: Mapping[str, str],
        extra_terms: Iterable[str] = (),
    ) -> None:
        self.names = [*lexicons, "repeated_words", "dense_words", *patterns]
        terms = sorted({*extra_terms, *chain.from_iterable(lexicons.values())})
        self.terms = pa.array(terms, pa.string())
        self._patterns = list(patterns.values())
        self._members = np.zeros((len(lexicons), len(terms)), bool)
        for mask, lexicon in zip(self._members, lexicons.values()):
            mask[:] = np.isin(terms, list(lexicon))

    @property
    def feature_count(self) -> int:
        return len(self.names) + len(self.terms)

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted feature indices: voters that flag it, then matched terms."""
        occurrences = find_terms(texts, self.terms)
        in_lexicon = self._members[:, occurrences.terms]
        in_any_lexicon = in_lexicon.any(axis=0)
        _, first_match_per_word = np.unique(
            occurrences.words[in_any_lexicon], return_index=True
        )
        match_counts = np.bincount(
            occurrences.rows[in_any_lexicon][first_match_per_word], minlength=len(texts)
        )
        votes = [
            *(
                np.bincount(occurrences.rows[mask], minlength=len(texts)) > 0
                for mask in in_lexicon
            ),
            match_counts > 1,
            match_counts > TERM_DENSITY_THRESHOLD * occurrences.words_per_row,
            *(
                np.asarray(pc.match_substring_regex(texts, pattern))
                for pattern in self._patterns
            ),
        ]
        voter_ids, flagged_rows = np.nonzero(votes)
        term_rows, term_ids = occurrences.once_per_row()
        rows = np.concatenate([flagged_rows, term_rows])
        features = np.concatenate([voter_ids, len(self.names) + term_ids]).astype(
            np.int32
        )
        counts = np.bincount(rows, minlength=len(texts))
        return build_list_array(
            lengths_to_offsets(counts), features[np.lexsort([features, rows])]
        )
