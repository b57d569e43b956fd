"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts of the whole training corpus come first; every word's probability
rests on them. A small gated recurrent network, fitted by truncated backpropagation,
then says which kind of word comes next. It starts on the driver with a few hundred
stretches of text. Then every task trains a copy of its own on all its training
documents, each to the last word, and the copies' mean is the model. Its output softmax is factored into classes: common words are grouped by
frequency, and the network also picks the word within the class; all other words
are grouped by their endings, and within such a class the corpus counts decide.
Documents are read in windows with the state carried from one to the next, so a
text of any length is scored to its last word.

Words outside the tables that every task holds (the TABLE_WORDS most frequent)
are looked up by a join on their hashes, one row per document and distinct word.
"""

from __future__ import annotations

import copy
import heapq
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import drawn, frequent, utf8
from stemtally.operators.materialize import materialized

TABLE_WORDS = 200_000
GROUP = 32  # words in a class of common words
COMMON_GROUPS = 32
ENDINGS = 32  # classes of other words
VOCABULARY = GROUP * COMMON_GROUPS
STATE = 32
LANES = 128
WINDOW = 64
# The network's training: texts for its start, and how texts are gone through.
SAMPLE_TEXTS = 600
STRETCH = 1_000  # words that the start takes of a text at most
EPOCHS = 3
MIN_STEPS = 300  # a small sample is gone through more often
TRAIN_LANES = 64
TASK_LANES = 512  # tasks have more text to read side by side
TRAIN_WINDOW = 24
RATE = 0.004

CHUNK_WORDS = 1_000_000
SLICE_ROWS = 2_500  # texts whose words are numbered together
SAFE_SCORE = 40  # exponentials of scores up to here can be added up as they are
END = b""  # no word is empty
START = VOCABULARY + ENDINGS  # input before a document's first word


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def numbered(texts: pa.Array | pa.ChunkedArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of all texts, the number of each token in turn, and how
    many each text has. The tokens are those of ``tokens``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    none, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    text = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), none)))
    # With a space after its last word, a text splits into its words and an empty one, the END.
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(text, none), text, pc.binary_join_element_wise(text, none, space)))
    found = split.flatten().dictionary_encode()
    return (
        found.dictionary.cast(pa.large_binary()).to_pylist(), found.indices.to_numpy(),
        pc.list_value_length(split).to_numpy().astype(np.int64),
    )


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def endings(words: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(w.rstrip(b".,;:!?|")[-2:]) % ENDINGS for w in words], dtype=np.int64)


@dataclass
class Corpus:
    """Counts of the training corpus: of its most frequent words, sorted by
    hash, with their ranks; and each ending's total over the words that the
    network doesn't name."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    ending_mass: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, count (-1 if not in the table) and symbol of each word; a
        symbol is a rank below VOCABULARY, or VOCABULARY plus the ending."""
        hashes = word_hashes(words)
        symbols = VOCABULARY + endings(words)
        if not len(self.hashes):
            return hashes, np.full(len(words), -1), symbols
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        named = found & (self.ranks[at] < VOCABULARY)
        return hashes, np.where(found, self.counts[at], -1), np.where(named, self.ranks[at], symbols)


def softmax(x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of scores: the log-share of the ``own`` one, and all scores' exponentials
    with their totals. ``x`` is overwritten."""
    if len(x) and max(x.max(), -x.min()) > SAFE_SCORE:
        x -= x.max(axis=1, keepdims=True)
    found = x[np.arange(len(x)), own]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    return found - np.log(total), x, total


def softmax_error(shares: np.ndarray, total: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The loss's gradient with respect to the scores that ``softmax`` was given."""
    shares /= total[:, None]
    shares[np.arange(len(shares)), own] -= 1
    return shares


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Computed in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """Gated recurrent unit over symbols, with class-factored output."""

    def __init__(self, end: int, seed: int = 1) -> None:
        self.end = end  # symbol of a document's end
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        classes = COMMON_GROUPS + ENDINGS
        self.weights = {
            "input": small(START + 1, 3 * STATE),
            "state": small(STATE, 3 * STATE),
            "class": small(STATE + 1, classes),
            "word": small(COMMON_GROUPS, STATE + 1, GROUP),
        }

    def step(self, symbol: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, then the gates (update, reset), the fresh state and what the
        reset gate let through of."""
        given, kept = self.weights["input"].take(symbol, axis=0), state @ self.weights["state"]
        gates = sigmoid(given[:, : 2 * STATE] + kept[:, : 2 * STATE])
        kept = kept[:, 2 * STATE :]
        fresh = gates[:, STATE:] * kept
        fresh += given[:, 2 * STATE :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= gates[:, :STATE]
        after += fresh
        return after, gates, fresh, kept

    def log_probability(self, states: np.ndarray, symbol: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log-probability of each symbol after each state. With
        ``gradient``, the loss's gradients are added there, "states" included."""
        group = np.where(symbol < VOCABULARY, symbol // GROUP, COMMON_GROUPS + symbol - VOCABULARY).astype(np.uint8)
        # By group, so that the words of each are together.
        order = np.argsort(group, kind="stable")
        group, within = group[order], symbol[order] % GROUP
        seen = np.ones((len(states), STATE + 1), dtype=np.float32)
        seen[:, :STATE] = states[order]
        found, shares, total = softmax(seen @ self.weights["class"], group)
        if gradient is not None:
            error = softmax_error(shares, total, group)
            gradient["class"] += seen.T @ error
            back = error @ self.weights["class"].T
        bounds = np.searchsorted(group, np.arange(COMMON_GROUPS + 1))
        for g in range(COMMON_GROUPS):
            at = slice(bounds[g], bounds[g + 1])
            if at.start < at.stop:
                chosen, shares, total = softmax(seen[at] @ self.weights["word"][g], within[at])
                found[at] += chosen
                if gradient is not None:
                    error = softmax_error(shares, total, within[at])
                    gradient["word"][g] += seen[at].T @ error
                    back[at] += error @ self.weights["word"][g].T
        if gradient is not None:
            gradient["states"] = np.empty_like(states)
            gradient["states"][order] = back[:, :STATE]
        out = np.empty_like(found)
        out[order] = found
        return out

    def window_gradient(self, given: np.ndarray, target: np.ndarray, first: np.ndarray, state: np.ndarray):
        """Gradients over one window (step, lane) and the state after it. The
        state is reset where a document is at its ``first`` word."""
        gradient = {name: np.zeros_like(w) for name, w in self.weights.items()}
        befores, states = (np.empty((*given.shape, STATE), dtype=np.float32) for _ in range(2))
        trace = []
        for t, symbol in enumerate(given):
            befores[t] = state
            befores[t][first[t]] = 0
            state, *gates = self.step(symbol, befores[t])
            trace.append(gates)
            states[t] = state
        self.log_probability(states.reshape(-1, STATE), target.ravel(), gradient)
        from_output = gradient.pop("states").reshape(states.shape)
        # What the update gate, the reset gate and the fresh state should change by, as
        # seen from the kept state and from the input.
        to_state, to_input = (np.empty((*given.shape, 3 * STATE), dtype=np.float32) for _ in range(2))
        back, later = np.ascontiguousarray(self.weights["state"].T), np.zeros_like(state)
        for t in range(len(given) - 1, -1, -1):
            gates, fresh, kept = trace[t]
            update, reset = gates[:, :STATE], gates[:, STATE:]
            change = from_output[t]
            change += later
            passed = change * update
            to_gates = to_state[t][:, : 2 * STATE]
            np.subtract(befores[t], fresh, out=to_gates[:, :STATE])
            to_gates[:, :STATE] *= change
            change -= passed
            fresh *= fresh
            fresh *= change
            change -= fresh  # now the fresh state's
            np.multiply(change, kept, out=to_gates[:, STATE:])
            to_gates *= gates
            np.multiply(change, reset, out=to_state[t][:, 2 * STATE :])
            np.subtract(1, gates, out=gates)
            to_gates *= gates
            to_input[t][:, : 2 * STATE] = to_gates
            to_input[t][:, 2 * STATE :] = change
            later = to_state[t] @ back
            later += passed
            later[first[t]] = 0
        gradient["state"] = befores.reshape(-1, STATE).T @ to_state.reshape(-1, 3 * STATE)
        order = np.argsort(given.ravel().astype(np.int16), kind="stable")
        symbols, starts = np.unique(given.ravel()[order], return_index=True)
        gradient["input"][symbols] = np.add.reduceat(to_input.reshape(-1, 3 * STATE)[order], starts)
        return gradient, state

    def fit(self, texts: list[np.ndarray], seed: int = 2, rate: float = RATE, least_steps: int = MIN_STEPS, epochs: int = EPOCHS, lanes: int = TRAIN_LANES) -> None:
        """Truncated backpropagation with adaptive steps (Adam). Every word is learned
        from; the first ones come again where they fill up the last lane."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        steps = 0
        length = math.ceil(sum(map(len, texts)) / lanes)
        windows = math.ceil(length / TRAIN_WINDOW)
        epochs = max(epochs, math.ceil(least_steps / max(1, windows)))
        for _ in range(epochs):
            target = np.resize(np.concatenate([texts[i] for i in rng.permutation(len(texts))]), length * lanes)
            given = np.concatenate(([START], target[:-1]))
            given[1:][target[:-1] == self.end] = START
            read = [x.reshape(lanes, length).T for x in (given, target)]
            state = np.zeros((lanes, STATE), dtype=np.float32)
            for t in range(0, length, TRAIN_WINDOW):
                now, then = (x[t : t + TRAIN_WINDOW] for x in read)
                gradient, state = self.window_gradient(now, then, now == START, state)
                steps += 1
                pace = rate * 0.1 ** (steps / (epochs * windows)) * math.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                for name, weight in self.weights.items():
                    g = gradient[name] / now.size
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g**2 - square[name])
                    weight -= pace * mean[name] / (np.sqrt(square[name]) + 1e-8)

    def score(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text; ``symbols`` has them joined.

        Texts are dealt to lanes of about equal length and read side by side.
        """
        starts = np.cumsum(lengths) - lengths
        heap = [(0, lane) for lane in range(min(LANES, len(lengths)))]
        lanes: list[list[int]] = [[] for _ in heap]
        for text in np.argsort(-lengths, kind="stable"):
            load, lane = heapq.heappop(heap)
            lanes[lane].append(text)
            heapq.heappush(heap, (load + int(lengths[text]), lane))
        lanes.sort(key=lambda texts: -lengths[texts].sum())
        loads = np.array([lengths[texts].sum() for texts in lanes])
        # All texts in the lanes' order; a lane is read from its first word on.
        order = np.concatenate(lanes)
        sizes = lengths[order]
        owner = np.repeat(order, sizes)
        target = symbols[np.arange(len(owner)) + np.repeat(starts[order] - np.cumsum(sizes) + sizes, sizes)]
        given = np.concatenate(([START], target[:-1]))
        given[np.cumsum(sizes) - sizes] = START
        first = np.cumsum(loads) - loads
        total = np.zeros(len(lengths))
        state = np.zeros((len(lanes), STATE), dtype=np.float32)
        for t in range(0, loads[0], WINDOW):
            open_ = int((loads > t).sum())
            steps = np.arange(t, min(t + WINDOW, loads[0]))[:, None]
            real = steps < loads[:open_]
            at = np.where(real, first[:open_] + steps, first[:open_])
            now, state, states = given[at], state[:open_], []
            begins = now == START
            for symbol, fresh, any_fresh in zip(now, begins, begins.any(axis=1)):
                if any_fresh:
                    state = np.where(fresh[:, None], np.float32(0), state)
                state = self.step(symbol, state)[0]
                states.append(state)
            at = at[real]
            found = self.log_probability(np.concatenate(states)[real.ravel()], target[at])
            np.add.at(total, owner[at], found)
        return total


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, ending, n) of the distinct words of each batch."""
    for batch in batches:
        if batch.num_rows:
            words, at, _ = numbered(batch.column("text"))
            columns = [pa.array(c) for c in (word_hashes(words), endings(words), np.bincount(at))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "ending", "n"])


def _score_batches(corpus: Corpus, network: GatedNetwork):
    rare_type = pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64())]))

    def score(looked_up: tuple[np.ndarray, ...], at: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
        starts = np.cumsum(lengths) - lengths
        hashes, counts, symbols = looked_up
        in_table = counts >= 0
        own_log = np.where(in_table, np.log10(np.maximum(counts, 0) + 0.5), 0.0)
        base = own_log - math.log10(corpus.tokens + 0.5 * (corpus.distinct + 1))
        tail = symbols >= VOCABULARY
        mass = np.log10(corpus.ending_mass)[np.where(tail, symbols - VOCABULARY, 0)]
        rest = np.where(tail, own_log - mass, 0.0)
        found = network.score(symbols[at], lengths) / math.log(10) + np.add.reduceat(rest[at], starts)
        rare = np.nonzero(~in_table[at])[0]
        text_of = np.repeat(np.arange(len(lengths)), lengths)[rare]
        pair, n = np.unique(text_of * len(hashes) + at[rare], return_counts=True)
        offsets = np.searchsorted(pair // len(hashes), np.arange(len(lengths) + 1)).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(hashes[pair % len(hashes)]), pa.array(n)], ["hash", "n"])
        return [
            pa.array(lengths), pa.array(np.add.reduceat(in_table[at].astype(np.int64), starts)),
            pa.array(np.add.reduceat(base[at], starts)), pa.array(found),
            pa.ListArray.from_arrays(pa.array(offsets), struct).cast(rare_type),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
        for batch in _slices(batches):
            words, at, lengths = numbered(batch.column("text"))
            looked_up, ends = corpus.look_up(words), np.cumsum(lengths)
            begin, read = 0, 0
            while begin < len(lengths):
                # Texts of CHUNK_WORDS together, or one that is longer.
                end = max(begin + 1, int(np.searchsorted(ends, read + CHUNK_WORDS, side="right")))
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"),
                    *score(looked_up, at[read : ends[end - 1]], lengths[begin:end]),
                ], names)
                begin, read = end, int(ends[end - 1])

    return run


def count_corpus(training: DataFrame) -> tuple[DataFrame, Corpus]:
    """(hash, ending, n) of every word of the texts, and the tables from it."""
    counts = materialized(
        training.select("text").mapInArrow(_count_batches, "hash long, ending long, n long")
        .groupBy("hash").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
    )
    total = counts.agg(F.sum("n"), F.count("*")).first()
    table = frequent(counts, "n", TABLE_WORDS).sort_values(["n", "hash"], ascending=[False, True])
    mass = np.full(ENDINGS, 0.5)  # for the words that training never saw
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row["ending"]] += row["mass"]
    named = table.head(VOCABULARY)
    np.subtract.at(mass, named["ending"].to_numpy(dtype=np.int64), named["n"].to_numpy(dtype=float) + 0.5)
    order = np.argsort(table["hash"].to_numpy(dtype=np.int64))
    columns = [table[c].to_numpy(dtype=np.int64)[order] for c in ("hash", "n")]
    return counts, Corpus(*columns, order, np.maximum(mass, 0.5), total[0] or 0, total[1])


def stretch(text: bytes) -> list[bytes]:
    """A text's tokens, or STRETCH of them from a place that hangs on the text."""
    words = tokens(text)
    start = zlib.crc32(text) % max(1, len(words) - STRETCH + 1)
    return words[start : start + STRETCH]


def _symbols(corpus: Corpus, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    words, at, lengths = numbered(texts)
    return np.split(corpus.look_up(words)[2][at], np.cumsum(lengths)[:-1])


def _chunks(corpus: Corpus, batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The symbols of all texts, about CHUNK_WORDS at a time."""
    held: list[np.ndarray] = []
    size = 0
    for batch in _slices(batches):
        for text in _symbols(corpus, batch.column("text")):
            held.append(text)
            size += len(text)
            if size >= CHUNK_WORDS:
                yield held
                held, size = [], 0
    if held:
        yield held


WEIGHTS = "weights binary, words double"


def _train_batches(corpus: Corpus, network: GatedNetwork):
    """The weights of a copy trained on a task's texts, times its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = copy.deepcopy(network), 0
        for texts in _chunks(corpus, batches):
            own.fit(texts, rate=RATE / 10, least_steps=1, epochs=1, lanes=TASK_LANES)
            size += sum(map(len, texts))
        if size:
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64) * size
            yield pa.RecordBatch.from_pydict({"weights": [flat.tobytes()], "words": [float(size)]})

    return run


def _add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, size = 0.0, 0.0
    for batch in batches:
        for weights, words in zip(batch.column("weights"), batch.column("words")):
            total, size = total + np.frombuffer(weights.as_py()), size + words.as_py()
    if size:
        yield pa.RecordBatch.from_pydict({"weights": [total.tobytes()], "words": [size]})


def fit_network(training: DataFrame, corpus: Corpus) -> GatedNetwork:
    """A network that starts from about SAMPLE_TEXTS texts, drawn by a hash of their
    ids, and then learns from all."""
    network = GatedNetwork(end=int(corpus.look_up([END])[2][0]))
    share = min(1.0, SAMPLE_TEXTS / max(1, training.count()))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b" ".join(stretch(t)).decode() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])

    rows = training.where(drawn(share, "sample")).select("text").limit(2 * SAMPLE_TEXTS).mapInArrow(stretches, "text string")
    texts = [row["text"] for row in rows.collect()]
    if not texts:
        return network
    network.fit(_symbols(corpus, pa.array(texts, pa.string())))
    trained = training.select("text").mapInArrow(_train_batches(corpus, network), WEIGHTS)
    # Added up in two steps, so that the driver gets few of them.
    parts = math.isqrt(training.rdd.getNumPartitions()) + 1
    sums = trained.repartition(parts).mapInArrow(_add_batches, WEIGHTS).collect()
    if sums:
        mean = sum(np.frombuffer(row["weights"]) for row in sums) / sum(row["words"] for row in sums)
        for name, weight in network.weights.items():
            network.weights[name], mean = mean[: weight.size].reshape(weight.shape).astype(np.float32), mean[weight.size :]
    return network


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.

    Rows with ``held_out`` are never learned from. A document's tokens are its
    lower-cased words and one end; a null text is the end alone. ``n_known``
    counts the tokens seen in training, ``base_score`` is the log10 probability
    under smoothed word counts alone, and ``score`` under the model.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string")
    )
    training = rows.where("not held_out")
    counts, corpus = count_corpus(training)
    network = fit_network(training, corpus)
    scored = materialized(
        rows.mapInArrow(
            _score_batches(corpus, network),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
            "rare array<struct<hash:long,n:long>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    c = F.coalesce(counts["n"], F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("word")).select("row", "word.hash", F.col("word.n").alias("times"))
        .join(counts, "hash", "left")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(c + 0.5)).alias("rest"), F.sum(F.when(c > 0, F.col("times"))).alias("known"))
    )
    rest = F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + rest).alias("base_score"), (F.col("score") + rest).alias("score"),
    )
