"""Exact token counts of texts of any length, in bounded memory.

A long text is encoded in overlapping chunks. Two neighbouring chunks are spliced
in their overlap, at a place where both end a token and where the tokenizer must
end one whatever stands before and after: behind a letter or digit and before
white space or a punctuation mark. Up to there the earlier chunk has the tokens of
the whole text, and from there on the later one has. An overlap without such a
place is widened until there is one or the text ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.llm.byte_pairs import BytePairs, byte_pairs

LIMIT = 512
# Characters from one chunk's start to the next, and how many both share at first.
CHUNK = 100_000
OVERLAP = 200
STABLE = re.compile(r"(?<=[^\W_])[\s.,;:!?、。，！？]")


def count_tokens(encoder: BytePairs, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """How many ids the text has; special tokens' names count as those tokens."""
    if len(text) <= chunk + overlap:
        return len(encoder.with_special(text))

    @lru_cache(maxsize=2)
    def token_ends(begin: int, end: int) -> np.ndarray:
        """Byte offsets in text[begin:end] at which its tokens end."""
        return np.cumsum(encoder.sizes[encoder.with_special(text[begin:end])])

    total = 0
    begin, end, shared = 0, chunk, overlap
    spliced = 0  # bytes of the current chunk that earlier ones have counted
    while end + shared < len(text):
        own, later = token_ends(begin, end + shared), token_ends(end, end + chunk + shared)
        place = splice(text[end : end + shared], own, later, len(text[begin:end].encode()))
        if place is None:
            shared *= 2
            continue
        at, next_spliced = place
        total += int(np.searchsorted(own, at, "right") - np.searchsorted(own, spliced, "right"))
        begin, end, shared, spliced = end, end + chunk, overlap, next_spliced
    own = token_ends(begin, len(text))
    return total + len(own) - int(np.searchsorted(own, spliced, "right"))


def splice(shared: str, own: np.ndarray, later: np.ndarray, before: int) -> tuple[int, int] | None:
    """The first stable place of the shared text where both chunks end a token, as
    byte offsets in the earlier chunk, which has ``before`` bytes more in front,
    and in the later one."""
    for found in STABLE.finditer(shared):
        at = len(shared[: found.start()].encode())
        if all(ends[np.searchsorted(ends, x)] == x for ends, x in ((own, before + at), (later, at))):
            return before + at, at
    return None


def token_counts(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (of the UTF-8 text), n_tokens and over_limit (more than
    ``limit`` tokens) of every row of ``docs``; other columns are not read.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` tokenizer. A
    null text counts as empty and has no tokens. Repeated rows stay apart.
    """
    encoder = byte_pairs(definition)
    if any(STABLE.search(name) for name in encoder.encoding.special_tokens_set):
        raise ValueError("a special token has a place at which texts are spliced")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(definition)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = [count_tokens(encoder, text or "") for text in texts]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
