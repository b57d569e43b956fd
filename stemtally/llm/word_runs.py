"""Periodic runs of words within texts.

A run is a stretch of words that repeats with a smallest period, at least twice
over, and that no neighbouring word extends. Every run holds, for one of the two
opposite orders of the words, the longest Lyndon word that begins at some place of
its first period. Suffix grouping, the first phase of Baier's suffix sorter, gives
these Lyndon words for all places directly: it ends with suffixes grouped by them.
It runs once under each order. Longest common extensions of each Lyndon word and
what follows it, to both sides, then show whether it is the root of a run.

A run in which each word occurs at least k times can't contain a word that the text
has less often. So texts are first cut at their rare words, again and again until
nothing changes. Most texts have no stretch left then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import ranges

MIN_WORDS = 6
MIN_PERIODS = 4
CHUNK_WORDS = 500_000  # of texts searched at once; a longer text is searched alone


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    Suffixes are grouped by their first symbol, and groups are taken from the
    highest to the lowest. A group's own prefix is final when its turn comes. It is
    appended to the prefix of the suffix before each member, the nearest one of a
    lower group, as often as members follow that suffix in a row; the suffixes that
    grew alike form a new group just above their old one.
    """
    n = len(symbols)
    kinds = {symbol: g for g, symbol in enumerate(sorted(set(symbols)))}
    group = [kinds[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(kinds)
    below, above = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    # Nearest place at or before i whose group's turn has not come, plus one.
    waiting = list(range(1, n + 1))

    def before(i: int) -> int:
        """The nearest waiting place before i, or -1."""
        root = i
        while root and waiting[root - 1] != root:
            root = waiting[root - 1]
        while i > root:
            waiting[i - 1], i = root, waiting[i - 1]
        return root - 1

    found = [0] * n
    g = len(kinds) - 1
    while g >= 0:
        grown: dict[int, int] = {}
        for i in members[g]:
            if group[i] == g:
                found[i] = length[g]
                waiting[i] = i
                if (j := before(i)) >= 0:
                    grown[j] = grown.get(j, 0) + 1
        alike: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            alike.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(alike, reverse=True):
            new, over = len(length), above[old]
            members.append(alike[times, old])
            length.append(length[old] + times * length[g])
            below.append(old)
            above.append(over)
            above[old] = new
            if over < len(below) and over != new:
                below[over] = new
            for j in members[new]:
                group[j] = new
        g = below[g]
    return found


class Extensions:
    """Longest common extensions of places in a list of symbols, from the names of
    all blocks whose length is a power of two."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.n = len(symbols)
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while 2 ** len(self.names) <= self.n:
            half, last = 2 ** (len(self.names) - 1), self.names[-1]
            pairs = last[:-half] * self.n + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from i on equal those from j on; i < j."""
        size = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            fits = np.flatnonzero(j + size + 2**k <= self.n)
            same = self.names[k][(i + size)[fits]] == self.names[k][(j + size)[fits]]
            size[fits[same]] += 2**k
        return size

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols that end just before i equal those before j; i < j."""
        size = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            fits = np.flatnonzero(i - size - 2**k >= 0)
            same = self.names[k][(i - size)[fits] - 2**k] == self.names[k][(j - size)[fits] - 2**k]
            size[fits[same]] += 2**k
        return size


def runs(symbols: np.ndarray, min_length: int = 2, min_periods: int = 2) -> np.ndarray:
    """(start, length, period) of every run of at least ``min_length`` symbols and
    ``min_periods`` periods (2 or more), by start, then period."""
    extend = Extensions(symbols)
    found = []
    for order in (symbols, -symbols):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        start = np.flatnonzero(np.arange(len(symbols)) + period < len(symbols))
        period = period[start]
        left = extend.before(start, start + period)
        length = left + period + extend.after(start, start + period)
        keep = length >= np.maximum(min_length, min_periods * period)
        found.append(np.stack((start - left, length, period), axis=1)[keep])
    distinct = np.unique(np.concatenate(found), axis=0)
    return distinct[np.lexsort((distinct[:, 2], distinct[:, 0]))]


def stretches(symbols: np.ndarray, texts: np.ndarray, min_length: int, min_times: int) -> Iterator[np.ndarray]:
    """Places of each stretch that can hold a run: no shorter than ``min_length``,
    with each of its symbols at least ``min_times``. ``texts`` numbers the text of
    each symbol and never falls."""
    at, owner = np.arange(len(symbols)), texts
    while len(at):
        kind = owner * (int(symbols.max()) + 1) + symbols[at]
        _, index, times = np.unique(kind, return_inverse=True, return_counts=True)
        often = times[index] >= min_times
        kept, old = at[often], owner[often]
        new = np.concatenate(([0], np.cumsum((np.diff(kept) != 1) | (np.diff(old) != 0))))[: len(kept)]
        size = np.bincount(new)
        long = size[new] >= min_length
        kept, new = kept[long], new[long]
        if len(kept) == len(at):
            yield from np.split(at, np.flatnonzero(np.diff(owner)) + 1)
            return
        at, owner = kept, np.concatenate(([0], np.cumsum(np.diff(new) != 0)))[: len(kept)]


def collapsed(n_words: int, found: np.ndarray) -> np.ndarray:
    """Which words stay when each run keeps only its first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return np.cumsum(change)[:-1] == 0


NONE = np.zeros((0, 3), dtype=np.int64)


def runs_of_texts(texts: list[list[bytes]], min_length: int, min_periods: int) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by the text's place in the list."""
    index = {word: i for i, word in enumerate(dict.fromkeys(w for words in texts for w in words))}
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    symbols = np.fromiter((index[w] for words in texts for w in words), dtype=np.int64, count=sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = ranges(sizes) if len(symbols) else symbols
    found: dict[int, list[np.ndarray]] = {}
    for at in stretches(symbols, owner, min_length, min_periods):
        own = runs(symbols[at], min_length, min_periods)
        if len(own):
            found.setdefault(int(owner[at[0]]), []).append(own + [place[at[0]], 0, 0])
    return {text: np.concatenate(parts) for text, parts in found.items()}


def _run_batches(min_length: int, min_periods: int):
    names = ["doc_id", "runs", "text"]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or b"").split() for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            bounds = np.cumsum([len(words) for words in texts]) // CHUNK_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(bounds)) + 1).tolist(), len(texts)]
            for begin, end in pairwise(cuts):
                part = texts[begin:end]
                found = runs_of_texts(part, min_length, min_periods)
                kept = []
                for i, words in enumerate(part):
                    if i in found:
                        words = [words[k] for k in np.flatnonzero(collapsed(len(words), found[i]))]
                    kept.append(b" ".join(words).decode())
                rows = np.concatenate([NONE, *[found.get(i, NONE) for i in range(len(part))]])
                offsets = np.cumsum([0, *[len(found.get(i, NONE)) for i in range(len(part))]], dtype=np.int32)
                struct = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(kind.value_type))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct).cast(kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), lists, pa.array(kept, pa.string())], names
                )

    return run


def find_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """doc_id, runs and text of every row of ``docs``.

    ``runs`` has (start, length, period) in words, by start, then period, of each run
    of at least ``min_length`` words and ``min_periods`` periods. ``text`` has the
    words that no run repeats, joined by one space. A null text has no words.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        _run_batches(min_length, min_periods),
        "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string",
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Of each row of ``find_runs``: the number of runs, the longest one (ties: the
    first, then the shorter period) with its exponent in thousandths, and SHA-256
    hashes of all runs, a line each, and of the remaining text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("longest")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period"),
        F.floor(1000 * best["length"] / -best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
