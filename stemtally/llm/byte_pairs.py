"""Byte-pair encoding with a byte-level vocabulary.

Reads the JSON definition of a ``tokenizers`` tokenizer whose pieces are bytes
(pre-tokenizer ``ByteLevel`` with its usual pattern, no normalizer) and encodes
with ``tiktoken``, which gives the same ids several times as fast.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from stemtally.llm.packing import BYTE_NAMES

# The split pattern of the ``ByteLevel`` pre-tokenizer.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class BytePairs:
    """Ids of texts, and the bytes that each id stands for."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("the tokenizer is not a plain byte-level one")
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        byte_of = {chr(BYTE_NAMES.get(byte, byte)): byte for byte in range(256)}
        ranks = {
            bytes(map(byte_of.__getitem__, piece)): id_
            for piece, id_ in parts["model"]["vocab"].items()
            if piece not in special
        }
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for piece, id_ in (ranks | {text.encode(): id_ for text, id_ in special.items()}).items():
            self.sizes[id_] = len(piece)

    def plain(self, text: str) -> list[int]:
        """Ids of a text in which special tokens' names are ordinary text."""
        return self.encoding.encode_ordinary(text)

    def with_special(self, text: str) -> list[int]:
        """Ids of a text in which a special token's name is that token."""
        return self.encoding.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """The encoder of this Python worker, kept between its tasks."""
    return BytePairs(definition)
