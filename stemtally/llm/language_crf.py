"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language, so texts that switch between languages are
labelled piece by piece. A word's evidence comes from its affixes, its character
trigrams and a lexicon of each language's commonest words; learned transition
weights say how likely the language changes from one word to the next.
Forward-backward gives each word's language probabilities; their mean over the
text is its language profile, and the largest share is the prediction.

The field is fitted on the driver to a bounded sample of labelled texts. Runs of
words from texts of different languages are joined into training lines, so that
the transitions see real switches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import drawn, ranges, utf8

# The sample: at most so many texts per language, and training lines from them.
SAMPLE_TEXTS = 300
LINES = 3000
LINE_WORDS = 48
SWITCH = 0.5  # share of lines made of two texts
LEXICON = 200
HASH_BITS = 16
EPOCHS = 3
RATE = 0.3
CHUNK_WORDS = 1_000_000  # words labelled at once
UNDETERMINED = "und"


def hashed(codes: np.ndarray, salt: int) -> np.ndarray:
    """Feature rows of integer codes, by multiplicative hashing."""
    mixed = (codes + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - HASH_BITS)


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature rows of lower-cased words, word after word, and how many
    each word has: its trigrams, its first and last 4 and 6 bytes, itself."""
    marked = [b"^" + w.strip(b".,;:!?|\"'()") + b"$ " for w in words]
    size = np.array([len(w) for w in marked])
    ends = np.cumsum(size)
    starts = ends - size
    byte = np.frombuffer(b"".join(marked) + b"\0" * 8, dtype=np.uint8).astype(np.uint64)
    code = (byte[:-2] << np.uint64(16)) | (byte[1:-1] << np.uint64(8)) | byte[2:]
    grams = size - 2
    rows = [hashed(code[np.repeat(starts, grams) + ranges(grams)], 1)]
    owners = [np.repeat(np.arange(len(words)), grams)]
    whole = size.astype(np.uint64)
    for salt, begin, step in ((2, starts, 1), (4, ends - 1, -1)):
        affix = np.zeros(len(words), dtype=np.uint64)
        for k in range(8):
            inside = k < size
            affix |= np.where(inside, byte[np.where(inside, begin + step * k, 0)], 0) << np.uint64(8 * k)
            if k in (3, 5):
                rows.append(hashed(affix, salt + k))
        whole = whole * np.uint64(1_000_003) + affix
    rows.append(hashed(whole, 20))
    owners += [np.arange(len(words))] * 5
    owner = np.concatenate(owners)
    return np.concatenate(rows)[np.argsort(owner, kind="stable")].astype(np.int64), grams + 5


class LanguageField:
    """Weights of the field. ``langs`` are its states."""

    def __init__(self, langs: list[str], lexicon: dict[bytes, int]) -> None:
        self.langs, self.lexicon = langs, lexicon
        k = len(langs)
        self.weights = np.zeros(((1 << HASH_BITS) + k + 1, k), dtype=np.float32)
        self.transitions = np.zeros((k, k))

    def rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Feature rows of words and their number, the lexicon's included."""
        flat, counts = features(words)
        none = len(self.langs)
        listed = (1 << HASH_BITS) + np.array([self.lexicon.get(w, none) for w in words])
        return np.insert(flat, np.cumsum(counts), listed), counts + 1

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Score of each language for each word."""
        index: dict[bytes, int] = defaultdict(count().__next__)  # a new word gets the next number
        at = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
        flat, counts = self.rows(list(index))
        return np.add.reduceat(self.weights[flat], np.cumsum(counts) - counts)[at]

    def messages(self, evidence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward-backward over texts whose words follow each other in ``evidence``:
        each word's own weights, the transition weights, and the normalized messages
        that reach it from its text's start (itself included) and end. ``lengths``
        must fall: step t then works on the texts longer than t, which come first."""
        emit = np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-12
        move = np.exp(self.transitions - self.transitions.max()).astype(emit.dtype)
        starts = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        forward, backward = emit.copy(), np.ones_like(emit)
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            now = (forward[at - 1] @ move) * emit[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            before = (backward[at] * emit[at]) @ move.T
            backward[at - 1] = before / before.sum(axis=1, keepdims=True)
        return emit, move, forward, backward

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Language probabilities of every word."""
        _, _, forward, backward = self.messages(evidence, lengths)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def expected(self, evidence: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of lines of ``size`` words: every word's language probabilities, and how
        often each language is expected to follow each."""
        lines, k = len(evidence) // size, len(self.langs)
        emit, move, forward, backward = self.messages(evidence, np.full(lines, size))
        both = forward * backward
        later = (emit * backward).reshape(lines, size, k)[:, 1:, None, :]
        pair = forward.reshape(lines, size, k)[:, :-1, :, None] * move * later
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        return both / both.sum(axis=1, keepdims=True), pair.sum(axis=(0, 1))

    def fit(self, lines: list[list[bytes]], states: np.ndarray, seed: int = 5) -> None:
        """Adaptive gradient ascent of the likelihood; lines are equally long."""
        k, size = len(self.langs), LINE_WORDS
        words = sorted({w for line in lines for w in line})
        number = {w: i for i, w in enumerate(words)}
        flat, counts = self.rows(words)
        begin = np.cumsum(counts) - counts
        at = np.array([[number[w] for w in line] for line in lines])
        seen, seen_moves = np.full(self.weights.shape, 1e-6), np.full((k, k), 1e-6)
        rng = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for part in np.array_split(rng.permutation(len(lines)), max(1, len(lines) // 64)):
                word = at[part].ravel()
                own = np.repeat(np.arange(len(word)), counts[word])
                used = flat[np.repeat(begin[word], counts[word]) + ranges(counts[word])]
                evidence = np.add.reduceat(self.weights[used], np.cumsum(counts[word]) - counts[word])
                marginal, moved = self.expected(evidence, size)
                truth = np.eye(k)[states[part]]
                error = truth.reshape(-1, k) - marginal
                rows = len(self.weights)
                gradient = np.stack([np.bincount(used, error[own, j], rows) for j in range(k)], axis=1)
                seen += gradient**2
                self.weights += RATE * gradient / np.sqrt(seen)
                moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - moved
                seen_moves += moves**2
                self.transitions += RATE * moves / np.sqrt(seen_moves)


def fit_field(sample: list[tuple[str, str]], seed: int = 3) -> LanguageField:
    """A field fitted to (lang, text) pairs."""
    by_lang: dict[str, list[list[bytes]]] = {}
    for lang, text in sorted(sample):
        if words := text.encode().lower().split():
            by_lang.setdefault(lang, []).append(words)
    langs = sorted(by_lang)
    common = [{w for w, _ in Counter(w for t in by_lang[g] for w in t).most_common(LEXICON)} for g in langs]
    shared = Counter(w for words in common for w in words)
    lexicon = {w: k for k, words in enumerate(common) for w in words if shared[w] == 1}
    field = LanguageField(langs, lexicon)
    if len(langs) < 2:
        return field

    rng = np.random.default_rng(seed)

    def run(lang: int, size: int) -> list[bytes]:
        words = by_lang[langs[lang]][rng.integers(len(by_lang[langs[lang]]))]
        start = rng.integers(max(1, len(words) - size))
        return [words[(start + i) % len(words)] for i in range(size)]

    lines, states = [], np.empty((LINES, LINE_WORDS), dtype=np.int64)
    for i in range(LINES):
        first, second = rng.integers(len(langs), size=2)
        cut = int(rng.integers(1, LINE_WORDS)) if rng.random() < SWITCH else LINE_WORDS
        lines.append(run(first, cut) + run(second, LINE_WORDS - cut))
        states[i] = np.where(np.arange(LINE_WORDS) < cut, first, second)
    field.fit(lines, states)
    return field


def _label_chunk(field: LanguageField, texts: list[list[bytes]]) -> list[tuple[str, float, int]]:
    """(language, score, switches) of texts with at least one word each."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    found = field.marginals(field.evidence([w for i in order for w in texts[i]]), lengths)
    starts = np.cumsum(lengths) - lengths
    profile = np.add.reduceat(found, starts) / lengths[:, None]
    likeliest = found.argmax(axis=1)
    change = np.concatenate(([0], likeliest[1:] != likeliest[:-1]))
    change[starts] = 0
    switches = np.add.reduceat(change, starts)
    out: list = [None] * len(texts)
    for i, shares, n in zip(order, profile, switches):
        best = int(shares.argmax())
        out[i] = field.langs[best], min(1.0, float(shares[best])), int(n)
    return out


def _label_batches(field: LanguageField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, float, int]] = [(UNDETERMINED, 0.0, 0)] * batch.num_rows
            held: dict[int, list[bytes]] = {}
            size = 0
            for row, text in enumerate(utf8(batch.column("text"))):
                if field.langs and any(c.isalpha() for c in text.decode()):
                    held[row] = text.lower().split()
                    size += len(held[row])
                if size >= CHUNK_WORDS:
                    for at, label in zip(held, _label_chunk(field, list(held.values()))):
                        found[at] = label
                    held, size = {}, 0
            if held:
                for at, label in zip(held, _label_chunk(field, list(held.values()))):
                    found[at] = label
            langs, scores, switches = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "held_out")),
                    pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(switches, pa.int64()),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "switches"],
            )

    return run


def draw_sample(known: DataFrame, texts_per_lang: int) -> list[tuple[str, str]]:
    """About ``texts_per_lang`` whole texts of each language, drawn by a hash of
    their ids."""
    sizes = known.groupBy("lang").count().collect()  # one row per language
    chosen = F.lit(False)
    for row in sizes:
        share = min(1.0, texts_per_lang / row["count"])
        chosen |= (F.col("lang") == row["lang"]) & drawn(share)
    rows = known.where(chosen).limit(2 * texts_per_lang * max(1, len(sizes))).collect()
    return [(row["lang"], row["text"]) for row in rows]


def predict_language(docs: DataFrame, held_out: Column, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """doc_id, held_out, lang_pred, score and switches of every row of ``docs``.

    Rows with ``held_out`` are never learned from; of the others with a language,
    a sample of about ``sample_texts`` texts per language is. ``lang_pred`` is one
    of their languages, or ``und`` with score 0 if the text is null or has no
    letter, or if there was nothing to learn from. ``score`` is the predicted
    language's mean probability over the words, and ``switches`` counts the
    changes of the likeliest language from word to word.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string"), F.col("lang").cast("string"),
    )
    known = rows.where("not held_out and lang is not null and text is not null").select("doc_id", "lang", "text")
    field = fit_field(draw_sample(known, sample_texts))
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        _label_batches(field), "doc_id long, held_out boolean, lang_pred string, score double, switches long"
    )
