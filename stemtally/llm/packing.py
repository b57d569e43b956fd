"""Harmonic packing of tokenized documents into fixed-length sequences.

A sequence holds ``capacity`` tokens. Documents fall into classes by how many of their
kind fit: more than 1/2 of the capacity, more than 1/3, and so on. A sequence of class k
takes exactly k whole documents, without a search for fitting partners. What stays free
there takes later documents that fit, or else the pieces of one that is cut for it.
Documents longer than a sequence fill whole ones first. Every task fills its own
sequences; nothing is shuffled, and only a task's last sequence needs padding.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stemtally.llm.text import utf8

CAPACITY = 4096
END_ID = 2
# Words whose ids a Python worker remembers, about 200 bytes each.
CACHED_WORDS = 1_000_000
MARKS = ".,;:!?|"
# Byte-level vocabularies spell a byte that has no visible character of its own
# (in Latin-1) as one from U+0100 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(HIDDEN)}

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@dataclass
class Part:
    """Tokens of a document that have no place yet."""

    doc_id: int | None
    ids: bytes  # of the whole document, four bytes each
    start: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start


class WordIds(dict):
    """Ids of lower-cased words as little-endian unsigned 32-bit integers.

    The tokenizer drops case and never joins text across white space, nor
    letters with what follows them, so a text's ids are those of its words, and
    ``word.`` has the ids of ``word`` and of ``.``. Plain words skip the
    tokenizer's normalizing and splitting, which would leave them as they are.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(MARKS)
        if letters.isalpha() and letters == letters.lower() and is_normalized("NFC", letters):
            if letters != text:
                ids = self[letters.encode()] + self[text[len(letters) :].encode()]
            else:
                ids = packed([t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_NAMES))])
        else:
            ids = packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if b"<|" in text:  # may spell a special token, whose case matters
            return packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The table of this Python worker, kept between its tasks."""
    return WordIds(definition)


class Sequences:
    """The open sequences of one task. Methods return rows of PIECE_SCHEMA."""

    def __init__(self, first_id: int, capacity: int) -> None:
        self.next_id, self.capacity = first_id, capacity
        self.waiting: dict[int, list[Part]] = {}  # by class
        self.gaps: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
        self.free = 0  # tokens in all gaps

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        part, rows = Part(doc_id, ids, 0, len(ids) // 4), []
        while part.length > self.capacity:
            rows += self._open([part])
        if self.free >= part.length:
            return rows + self._fill(part)
        alike = self.waiting.setdefault(self.capacity // part.length, [])
        alike.append(part)
        if len(alike) == self.capacity // part.length:
            rows += self._open(self.waiting.pop(len(alike)))
        return rows

    def _take(self, part: Part, room: int, sequence: int) -> tuple:
        """The row of as much of the part as fits into a sequence's free end."""
        start, part.start = part.start, min(part.end, part.start + room)
        crc = zlib.crc32(part.ids[4 * start : 4 * part.start])
        return part.doc_id, start, part.start - start, crc, len(part.ids) // 4, sequence, self.capacity - room

    def _put(self, part: Part, room: int, sequence: int) -> tuple:
        row = self._take(part, room, sequence)
        if room > row[2]:
            insort(self.gaps, (room - row[2], sequence))
        self.free -= row[2]
        return row

    def _open(self, parts: list[Part]) -> list[tuple]:
        """A new sequence with the given parts; what they leave free is a gap."""
        sequence, room, rows = self.next_id, self.capacity, []
        self.next_id += 1
        for part in parts:
            rows.append(self._take(part, room, sequence))
            room -= rows[-1][2]
        if room:
            insort(self.gaps, (room, sequence))
            self.free += room
        return rows

    def _fill(self, part: Part) -> list[tuple]:
        """Put a part into the smallest gap that holds it, else into the largest ones."""
        rows = []
        while part.length and self.gaps:
            fitting = bisect_left(self.gaps, (part.length, -1))
            rows.append(self._put(part, *self.gaps.pop(min(fitting, len(self.gaps) - 1))))
        return rows

    def rest(self) -> list[tuple]:
        """Place what still waits, longest first: into gaps, then into new sequences."""
        rows = []
        for part in sorted((p for parts in self.waiting.values() for p in parts), key=lambda p: -p.length):
            rows += self._fill(part)
            if part.length:
                rows += self._open([part])
        return rows


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start and length within the document's ids,
    ids_crc32 (of them as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in that sequence.

    ``definition`` is the JSON text of a ``tokenizers`` tokenizer that drops
    white space and case. Each document ends with ``end_id``; a null or blank text is
    that id alone. Repeated rows are packed as often as they occur.
    """
    last = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition has far fewer than 2**36 sequences.
        open_ = Sequences(TaskContext.get().partitionId() << 36, capacity)
        table = word_ids(definition)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                rows += open_.add(doc_id, table.of(text) + last)
            yield batch_of(rows)
        yield batch_of(open_.rest())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


def tokenizer_definition(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
