"""Alignment of two tokenizers' tokens over the bytes of the same texts.

Each tokenizer's tokens and the bytes they cover form a 0/1 matrix, stored by
sparse rows. The product of one with the other's transpose has an entry for every
pair of tokens that overlap: a link. Places where tokens of both end cut a text
into groups; the same product of token-group matrices links tokens of one group.

For every pair of token ids the corpus is asked how many documents link them. A
document's distinct pairs are stored compressed after the one pass that encodes
it. The counts of the TABLE_PAIRS most frequent pairs are sent to every task, and
the rest, which no document has many of, are looked up by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stemtally.llm.byte_pairs import BytePairs, byte_pairs
from stemtally.llm.sparse import SparseRows
from stemtally.llm.text import frequent
from stemtally.operators.materialize import materialized

TABLE_PAIRS = 1_000_000
CHUNK_BYTES = 2_000_000  # of texts aligned at once; a longer text is aligned alone
SLICE_BYTES = 250_000  # about so many columns of the token-byte matrices at once
HELD_PAIRS = 20_000_000  # counted before a task passes its counts on


class Pieces:
    """A ``sentencepiece`` model that puts a space in front of each text."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]
        self.sizes = np.array([len(b) for b in self.bytes], dtype=np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


@dataclass
class Alignment:
    """Tokens of several texts under two tokenizers, text after text. ``ends_*``
    are their ends in the texts' joined bytes, ``texts_*`` where each text's
    tokens begin (and, last, where all end)."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    texts_a: np.ndarray
    texts_b: np.ndarray

    @cached_property
    def common(self) -> np.ndarray:
        """Where tokens of both end: the ends of the groups."""
        return np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that overlap, by number, and in how many bytes."""
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        if len(self.common):
            near = np.searchsorted(self.common, np.arange(SLICE_BYTES, self.common[-1], SLICE_BYTES))
            cuts = np.unique(np.concatenate(([0], self.common[near], self.common[-1:])))
            for begin, end in zip(cuts, cuts[1:]):
                (first_a, a), (first_b, b) = (self._covered(ends, begin, end) for ends in (self.ends_a, self.ends_b))
                row, column, size = a.times(b.transposed())
                found.append((row + first_a, column + first_b, size))
        return tuple(map(np.concatenate, zip(*found)))

    @staticmethod
    def _covered(ends: np.ndarray, begin: int, end: int) -> tuple[int, SparseRows]:
        """The tokens between two common ends, as rows with a one per byte."""
        first, last = np.searchsorted(ends, (begin, end), "right")
        starts = np.concatenate(([0], ends[first:last] - begin))
        return first, SparseRows(starts, np.arange(end - begin), end - begin)

    def in_groups(self, ends: np.ndarray) -> SparseRows:
        """Tokens as rows, with a one for the group that each is in."""
        return SparseRows(np.arange(len(ends) + 1), np.searchsorted(self.common, ends), len(self.common))

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that share a group, by number."""
        return self.in_groups(self.ends_a).times(self.in_groups(self.ends_b).transposed())[:2]


class Aligner:
    def __init__(self, definition: str, model: bytes) -> None:
        self.a: BytePairs = byte_pairs(definition)
        self.b: Pieces = pieces(model)
        self.size_b = len(self.b.bytes)
        # Ids as written in a group's spelling, before each mark that can follow.
        marks = [(len(self.a.sizes), ","), (len(self.a.sizes), "|"), (self.size_b, ","), (self.size_b, ";")]
        self.spelled = [f"{i}{mark}" for size, mark in marks for i in range(size)]

    def align(self, texts: list[str]) -> Alignment:
        """Tokens of each text behind a space. A text that is empty, or that a
        tokenizer changes, has none."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode(texts)):
            same = text and b"".join(map(self.b.bytes.__getitem__, b)) == b" " + text.encode()
            ids_a.append(self.a.plain(" " + text) if same else [])
            ids_b.append(b if same else [])
        sides = []
        for ids, sizes in ((ids_a, self.a.sizes), (ids_b, self.b.sizes)):
            begins = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)
            flat = np.fromiter((i for x in ids for i in x), dtype=np.int64, count=begins[-1])
            sides.append((flat, np.cumsum(sizes[flat]), begins))
        return Alignment(*[x for pair in zip(*sides) for x in pair])

    def spell(self, found: Alignment) -> list[str]:
        """Each text's groups as ids of both sides: ``1,2|3;4|5,6``."""
        at_a, at_b = (np.searchsorted(found.common, ends) for ends in (found.ends_a, found.ends_b))
        per_a, per_b = (np.bincount(at, minlength=len(found.common)) for at in (at_a, at_b))
        code = np.zeros(len(at_a) + len(at_b), dtype=np.int64)
        last_a, last_b = (np.isin(ends, found.common, assume_unique=True) for ends in (found.ends_a, found.ends_b))
        before_b = np.cumsum(per_b) - per_b
        code[np.arange(len(at_a)) + before_b[at_a]] = found.ids_a + len(self.a.sizes) * last_a
        code[np.arange(len(at_b)) + np.cumsum(per_a)[at_b]] = (
            found.ids_b + 2 * len(self.a.sizes) + self.size_b * last_b
        )
        bounds = (found.texts_a + found.texts_b).tolist()
        parts = list(map(self.spelled.__getitem__, code.tolist()))
        return ["".join(parts[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

    def pairs(self, found: Alignment, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for the ids of each linked pair."""
        return found.ids_a[a] * self.size_b + found.ids_b[b]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batches in parts with texts of about CHUNK_BYTES."""
    for batch in batches:
        begin, size, texts = 0, 0, batch.column("text").to_pylist()
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK_BYTES or end == len(texts):
                yield batch.slice(begin, end - begin), texts[begin:end]
                begin, size = end, 0


def pack_numbers(values: np.ndarray) -> bytes:
    """Compressed with equal bytes of all numbers side by side."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _describe_batches(definition: str, model: bytes):
    """Counts and groups of each text, and its distinct pairs with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for part, texts in chunks(batches):
            found = aligner.align(texts)
            a, b, _ = found.links()
            shared = found.in_groups(found.ends_a).work(found.in_groups(found.ends_b).transposed())
            text_of = np.repeat(np.arange(len(texts)), np.diff(found.texts_a))
            per_text = np.diff(np.searchsorted(a, found.texts_a))
            text_ends = np.concatenate(([0], found.ends_a))[found.texts_a]
            # Sorting by text keeps each text's pairs together.
            order = np.lexsort((pairs := aligner.pairs(found, a, b), owner := text_of[a]))
            pairs, owner = pairs[order], owner[order]
            new = np.concatenate((pairs[:1] == pairs[:1], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])))
            first = np.flatnonzero(new)
            times = np.diff(np.concatenate((first, [len(pairs)])))
            bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
            distinct = pairs[first]
            columns = [
                np.diff(found.texts_a), np.diff(found.texts_b), np.diff(np.searchsorted(found.common, text_ends, "right")),
                per_text, np.bincount(text_of, shared, len(texts)).astype(np.int64),
            ]
            digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in aligner.spell(found)]
            spans = list(zip(bounds, bounds[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()),
                    pa.array([pack_numbers(np.diff(distinct[i:j], prepend=0)) for i, j in spans], pa.binary()),
                    pa.array([pack_numbers(times[i:j]) for i, j in spans], pa.binary()),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "pairs", "times"],
            )

    return run


DESCRIBED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, "
    "pairs binary, times binary"
)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): in how many of the documents each pair is."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    for batch in batches:
        for packed in batch.column("pairs"):
            held.append(np.cumsum(unpack_numbers(packed.as_py())))
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _rate_batches(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, size_b: int):
    """Sums over each document's links of pairs in the table, and the other pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, total, rare = [], [], []
            for own, times in zip(batch.column("pairs"), batch.column("times")):
                own, times = np.cumsum(unpack_numbers(own.as_py())), unpack_numbers(times.as_py())
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                known = pairs[at] == own if len(pairs) else np.zeros(len(own), dtype=bool)
                n = np.where(known, counts[at], 0) if len(pairs) else np.zeros(len(own), dtype=np.int64)
                top = best[own // size_b]
                total.append(int(times @ n))
                n_best.append(int(times[known & (n == top)].sum()))
                rest = np.flatnonzero(~known)
                rare.append([{"pair": p, "times": t, "top": b} for p, t, b in zip(*(x[rest].tolist() for x in (own, times, top)))])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64()), ("top", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best, pa.int64()), pa.array(total, pa.int64()), pa.array(rare, kind)],
                ["row", "n_best", "count_sum", "rare"],
            )

    return run


def alignment_statistics(docs: DataFrame, definition: str, model: bytes, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row per row of ``docs``: doc_id; n_a and n_b tokens of both tokenizers;
    n_groups; n_links; n_best, the links whose pair of ids is in as many documents
    as any pair of the first id; count_sum, the documents of each link's pair, summed;
    groups_sha256 of the groups as spelled by ``Aligner.spell``; n_group_links.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` tokenizer, and
    ``model`` the content of a ``sentencepiece`` model. A text that is null, empty
    or changed by a tokenizer has no tokens: zeros, and an empty ``groups_sha256``.
    A repeated row counts as a document of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    described = materialized(
        rows.mapInArrow(_describe_batches(definition, model), DESCRIBED).withColumn("row", F.monotonically_increasing_id())
    )
    size_b = len(pieces(model).bytes)
    counts = materialized(
        described.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    )
    best = np.zeros(len(byte_pairs(definition).sizes), dtype=np.int64)
    id_a = F.floor(F.col("pair") / size_b).cast("long")
    for row in counts.groupBy(id_a.alias("id")).agg(F.max("n").alias("n")).collect():  # at most the vocabulary
        best[row["id"]] = row["n"]
    table = frequent(counts, "n", table_pairs).sort_values("pair")
    known = (table[c].to_numpy(dtype=np.int64) for c in ("pair", "n"))
    rated = materialized(
        described.select("row", "pairs", "times").mapInArrow(
            _rate_batches(*known, best, size_b),
            "row long, n_best long, count_sum long, rare array<struct<pair:long,times:long,top:long>>",
        )
    )
    late = (
        rated.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(counts, "pair")
        .select("row", F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0).alias("n_best"),
                (F.col("times") * F.col("n")).alias("count_sum"))
    )
    sums = rated.select("row", "n_best", "count_sum").union(late).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return described.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )


def token_links(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Every link as a row: doc_id, token_a and token_b (numbers within the text),
    id_a, id_b and n_bytes (how far they overlap)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for part, texts in chunks(batches):
            found = aligner.align(texts)
            a, b, size = found.links()
            text = np.searchsorted(found.texts_a, a, "right") - 1
            columns = [a - found.texts_a[text], b - found.texts_b[text], found.ids_a[a], found.ids_b[b], size]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), *map(pa.array, columns)],
                ["doc_id", "token_a", "token_b", "id_a", "id_b", "n_bytes"],
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        run, "doc_id long, token_a long, token_b long, id_a long, id_b long, n_bytes long"
    )
