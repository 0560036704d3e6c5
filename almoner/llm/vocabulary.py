"""A byte-level BPE vocabulary, read from a ``tokenizers`` JSON file into flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from almoner.llm.word_splitting import character_classes

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id and merges by rank. ``pair_keys`` is sorted and aligned with ``pair_ranks``."""

    tokens: pa.BinaryArray
    specials: dict[str, int]
    classes: np.ndarray
    byte_ids: np.ndarray
    merged_ids: np.ndarray
    rank_of_pair: dict[tuple[int, int], int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file, rejecting unsupported settings that would change the token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} is no plain byte-level BPE: {', '.join(unsupported)}"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        tokens = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in ids.items()
        }
        tokens |= {id_: token.encode() for token, id_ in special_tokens.items()}
        merge_ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        pairs = sorted(merge_ranks)
        return cls(
            tokens=pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()),
            specials=special_tokens,
            classes=character_classes(),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            rank_of_pair=merge_ranks,
            # A trailing sentinel keeps searches past the last real pair in bounds.
            pair_keys=np.array(
                [*(left << 32 | right for left, right in pairs), 2**63 - 1]
            ),
            pair_ranks=np.array([*map(merge_ranks.get, pairs), NO_MERGE], np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or NO_MERGE if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    replacements = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(replacements)
        for c in map(chr, range(256))
    ]


def _find_unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    settings = {
        "model": model["type"] != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in config["added_tokens"])
            for name in token_options
        },
    }
    return [name for name, is_set in settings.items() if is_set]
