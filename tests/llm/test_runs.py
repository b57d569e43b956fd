"""Periodic runs of words, against a search of every period. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from stemtally.llm.word_runs import find_runs, lyndon_lengths, run_digests, runs


def all_runs(symbols: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(symbols) // 2 + 1):
        i = 0
        while i + period < len(symbols):
            j = i
            while j + period < len(symbols) and symbols[j] == symbols[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j - i + period), period)  # the smallest period comes first
            i = j + 1
    return sorted(
        (start, length, period) for (start, length), period in found.items()
        if length >= max(min_length, min_periods * period)
    )


def lists(n: int, seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        period = rng.randrange(1, 9)
        head = [rng.randrange(rng.choice((1, 2, 3, 6))) for _ in range(rng.randrange(1, 25))]
        out.append(head + (head[-period:] * 5)[: rng.randrange(30)])
    return out


def test_lyndon_lengths():
    for symbols in lists(800, 1):
        n = len(symbols)
        ends = [next((j for j in range(i + 1, n) if symbols[j:] < symbols[i:]), n) for i in range(n)]
        assert lyndon_lengths(symbols) == [end - i for i, end in enumerate(ends)]


@pytest.mark.parametrize("limits", [(2, 2), (6, 4), (1, 3)])
def test_runs(limits):
    for symbols in lists(800, 2):
        assert [tuple(r) for r in runs(np.array(symbols), *limits).tolist()] == all_runs(symbols, *limits)


def test_find_runs(spark):
    texts = [" ".join(f"w{s}" for s in symbols) for symbols in lists(200, 3)]
    texts += [None, "", " \n\t", "ha " * 100_000, "one", texts[0], "a b\x0ba  b a b a b é"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = find_runs(docs.repartition(3))
    digests = {row.doc_id: row[1:] for row in run_digests(found).collect()}
    rows = {row.doc_id: row for row in found.collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = all_runs(words, 6, 4) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in rows[i].runs] == want
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in again)
        assert rows[i].text == kept
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in want)
        assert digests[i] == (len(want), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))
    assert find_runs(docs.limit(0)).collect() == []
