"""Operators on texts, compared with plain Python on small tables.

All texts, ids and credentials here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stemtally.llm.language_crf import LanguageField, predict_language
from stemtally.llm import language_model
from stemtally.llm.language_model import STRETCH, score_documents, stretch
from stemtally.llm.line_dedup import drop_shared_lines
from stemtally.llm.mixing import allowed_shares, label_domains, mix, mixing_rates
from stemtally.llm.packing import Sequences, pack, tokenizer_definition
from stemtally.llm.quality_rules import keep_good, quality_verdicts
from stemtally.llm.rule_ensemble import score_quality
from stemtally.llm.secrets import find_secrets
from stemtally.llm.simhash import fingerprint, one_of_each_group, simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, Lost string, side int"
STEMS = {"en": "the of and river stone walk", "de": "der und nicht haus straße über", "es": "el los niño casa año pero"}


def made_up_rows(n: int = 240) -> list[tuple]:
    """Texts in three languages, with copies, shared lines and odd rows."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(STEMS))
        stems = STEMS[lang].split()
        words = ["".join(rng.choices(stems, k=rng.randint(1, 2))) for _ in range(rng.randint(30, 90))]
        lines = [" ".join(words[k : k + 12]).capitalize() for k in range(0, len(words), 12)]
        if i % 5 == 0:
            lines.insert(1, " All rights are reserved by the AUTHORS.\t")
        if i % 9 == 0:
            lines = [" ".join(["Spam $$$"] * 30)]
        rows.append((i, "\n".join(lines), lang, f"s{i % 3}"))
    rows += [(n + k, rows[4][1] + " end" * (k % 2), "en", "s0") for k in range(12)]
    rows += [(n + 20, None, None, None), (n + 21, "", "en", None), (n + 22, " \n\t", None, "s1")]
    rows += [(n + 23, "ab " * 30_000, "en", "s1"), (n + 24, "?! 12\x0b34", "en", "s1"), rows[7], rows[7], (None, "no id", "en", "s1")]
    return [(*row, len(row[1] or ""), "x", "y", 7) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, rows, empty):
    texts = {row[0]: row[1] or "" for row in rows}
    for row in quality_verdicts(docs).collect():
        text = texts[row.doc_id]
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row[1:6] == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered),
        )
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.where("text like 'Spam%'").count() == 0 and kept.count() > 180
    assert quality_verdicts(empty).count() == keep_good(empty).count() == 0


def test_quality_limits_follow_the_corpus(spark):
    """A source full of symbols can't raise its limit, and usual symbols pass."""
    rng = random.Random(6)

    def text(symbols: int) -> str:
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(200)]
        return " ".join(words) + "#" * symbols

    def kept(usual: int) -> dict[int, float]:
        rows = [(i, text(usual), "en", f"s{i % 3}") for i in range(900)]
        rows += [(1000 + i, text(600), "en", "s0") for i in range(120)]  # over a quarter of s0
        rows += [(2000 + i, text(usual + 45), "en", "s1") for i in range(10)]
        found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        part = F.floor(F.col("doc_id") / 1000).alias("part")
        return dict(found.groupBy(part).agg(F.avg(F.col("kept").cast("int"))).collect())

    assert kept(0) == {0: 1.0, 1: 0.0, 2: 0.0}
    assert kept(80) == {0: 1.0, 1: 0.0, 2: 0.0}


def test_shared_lines_stay_in_the_largest_document(docs, rows, empty):
    def key(line: str) -> str:
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    held = collections.defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            held[key(line)].add(-1 if row[0] is None else row[0])
    expected = collections.Counter()
    for row in rows:
        own = -1 if row[0] is None else row[0]
        lines = (row[1] or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == own]
        expected[row[0], "\n".join(left)] += 1
    got = drop_shared_lines(docs, 20, 3)
    assert got.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text or "") for r in got.collect()) == expected
    assert drop_shared_lines(empty).count() == 0


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    prints = {row[0]: fingerprint((row[1] or "").encode(), 3) for row in rows if row[0] is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    for row in simhash_groups(docs, 3).where("doc_id is not null").collect():
        assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], group[row.doc_id])
    left = [r.doc_id for r in one_of_each_group(docs, 3).collect()]
    assert sorted(i for i in left if i is not None) == sorted(set(group.values()))
    assert simhash_groups(empty, 3).count() == 0


def test_simhash_keys_find_every_pair_within_three_bits():
    from stemtally.llm.simhash import golay_keys

    rng = np.random.default_rng(0)
    one = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    other = one.copy()
    for i in range(len(one)):
        for bit in rng.choice(64, rng.integers(1, 4), replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [collections.defaultdict(set) for _ in range(2)]
    for found, prints in zip(keys, (one, other)):
        for row, key in zip(*golay_keys(prints)):
            found[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(one)))


def test_packing_is_a_round_trip(docs, rows, empty):
    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    pieces = pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), definition, 256).toPandas()
    sizes = []
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        sizes.append(int(sequence.length.sum()))
    tasks = (pieces.sequence_id // 2**36).nunique()
    assert max(sizes) <= 256 and sum(size < 256 for size in sizes) <= tasks
    texts = {row[0]: row[1] or "" for row in rows}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert set(own.doc_tokens) == {len(ids)} and own.length.sum() == len(ids)
        for start, length, crc in zip(own.start, own.length, own.ids_crc32):
            assert zlib.crc32(ids[start : start + length].tobytes()) == crc
    assert pack(empty, definition).count() == 0


def test_documents_that_fit_stay_whole_unless_they_fill_gaps():
    rng = random.Random(8)
    sequences, rows, sizes = Sequences(0, 4096), [], {}
    for doc in range(5000):
        sizes[doc] = max(1, int(rng.lognormvariate(6, 1)))
        rows += sequences.add(doc, b"\0\0\0\0" * sizes[doc])
    rows += sequences.rest()
    pieces, filled = collections.defaultdict(list), collections.Counter()
    for doc, start, length, _, _, sequence, _ in rows:
        pieces[doc].append((start, length))
        filled[sequence] += length
    for doc, size in sizes.items():
        ends = [0, *(start + length for start, length in sorted(pieces[doc]))]
        assert [start for start, _ in sorted(pieces[doc])] == ends[:-1] and ends[-1] == size
    assert sum(len(own) > 1 for own in pieces.values()) < 0.1 * len(sizes)
    assert sum(4096 - n for n in filled.values()) < 4096 and min(filled.values()) > 16


def test_transition_gradient_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    field = LanguageField(["a", "b", "c"], {})
    field.transitions = rng.normal(size=(3, 3))
    evidence = rng.normal(size=(2 * 4, 3))
    nodes, moves = np.zeros((8, 3)), np.zeros((3, 3))
    for line in range(2):
        own, total = evidence[4 * line : 4 * line + 4], 0.0
        found_nodes, found_moves = np.zeros((4, 3)), np.zeros((3, 3))
        for states in itertools.product(range(3), repeat=4):
            weight = np.exp(sum(own[range(4), states]) + sum(field.transitions[a, b] for a, b in itertools.pairwise(states)))
            total += weight
            found_nodes[range(4), states] += weight
            for a, b in itertools.pairwise(states):
                found_moves[a, b] += weight
        nodes[4 * line : 4 * line + 4] = found_nodes / total
        moves += found_moves / total
    marginals, expected = field.expected(evidence, 4)
    assert marginals == pytest.approx(nodes, abs=1e-6) and expected == pytest.approx(moves, abs=1e-6)


def test_language_of_held_out_texts(docs, rows, empty):
    truth = {row[0]: row[2] for row in rows}
    found = predict_language(docs, F.col("doc_id") % 4 == 2).where("doc_id < 240 and doc_id % 9 <> 0").collect()
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found if r.held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in predict_language(docs, F.lit(False)).where("doc_id >= 260").collect()}
    assert [odd[i] for i in (260, 261, 262, 264)] == ["und"] * 4 and odd[263] != "und"
    assert predict_language(empty, F.lit(False)).count() == 0


def test_language_model_learns_from_every_word(spark):
    texts = spark.range(40).select(F.repeat(F.concat(F.lit("word"), F.col("id") % 9, F.lit(" ")), 50).alias("text"))
    texts = texts.union(spark.range(1).select(F.repeat(F.lit("long "), 3 * STRETCH)))
    _, corpus = language_model.count_corpus(texts)
    network = language_model.GatedNetwork(end=int(corpus.look_up([language_model.END])[2][0]))
    learned = texts.mapInArrow(language_model._train_batches(corpus, network), language_model.WEIGHTS)
    assert learned.agg(F.sum("words")).first()[0] == corpus.tokens == 40 * 51 + 3 * STRETCH + 1


def test_tokens_are_numbered_text_by_text():
    texts = ["a b", "  A b ", "a\n\n b\t", "", " \n ", None, "É b\x0b\x0cC", "\x1ca  x"]
    words, at, lengths = language_model.numbered(pa.array(texts))
    ends = np.cumsum(lengths)
    found = [[words[i] for i in at[end - n : end]] for end, n in zip(ends, lengths)]
    assert found == [language_model.tokens((text or "").encode()) for text in texts] and len(set(words)) == len(words)


def test_network_follows_its_gradient():
    network = language_model.GatedNetwork(end=0)
    given, target = np.random.default_rng(0).integers(0, language_model.START, (2, 6, 5))
    given[0] = given[3, 2] = language_model.START
    first, state = given == language_model.START, np.zeros((5, language_model.STATE), dtype=np.float32)

    def loss() -> float:
        now, states = state, []
        for symbol, begins in zip(given, first):
            now = network.step(symbol, np.where(begins[:, None], np.float32(0), now))[0]
            states.append(now)
        return -float(network.log_probability(np.concatenate(states), target.ravel()).astype(float).sum())

    gradient, _ = network.window_gradient(given, target, first, state)
    for name, weight in network.weights.items():
        place = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        around = []
        for change in (0.01, -0.01):
            weight[place] += change
            around.append(loss())
            weight[place] -= change
        assert (around[0] - around[1]) / 0.02 == pytest.approx(gradient[name][place], rel=0.02)


def test_likelihood_beats_word_counts(docs, empty):
    found = score_documents(docs, F.col("doc_id") % 5 == 1).toPandas()
    held = found[found.held_out & (found.doc_id < 240)]
    assert held.score.sum() > held.base_score.sum()
    assert (found.n_known <= found.n_tokens).all() and found.train_tokens.nunique() == 1
    assert found[found.doc_id == 260].n_tokens.item() == 1
    assert score_documents(empty, F.lit(False)).count() == 0


def test_quality_scores_and_mixing(spark, docs, rows, empty):
    labels = spark.createDataFrame(
        [(r[0], int("Spam" not in (r[1] or "")), int(r[0] % 7 == 0)) for r in rows[:240]],
        "doc_id long, quality int, toxic int",
    )
    found = score_quality(docs, labels, F.col("doc_id") % 5 == 0).join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality)[found.held_out].mean() > 0.95
    assert set(score_quality(docs, labels.limit(0), F.lit(False)).toPandas().score) == {0.5}
    assert score_quality(empty, labels, F.lit(False)).count() == 0

    domains = label_domains(labels)
    targets = {"clean": 0.8, "poor": 0.1, "toxic": 0.1}
    rates = mixing_rates(docs.where("doc_id < 240"), domains, targets).toPandas()
    for name, share in targets.items():
        got = (rates.rate * rates.n_words * rates[f"share_{name}"]).sum() / rates.n_words.sum()
        assert got == pytest.approx(share, abs=0.02)
    assert (rates.rate >= 0).all()
    assert mix(docs, domains).columns == docs.columns
    assert mix(empty, domains).count() == mixing_rates(empty, domains).count() == 0


def test_mixing_keeps_clean_documents(spark):
    kinds = {"clean": "river stone walk hill", "poor": "buy buy click $$$", "toxic": "vile hate rage spite"}
    rng, rows = random.Random(5), []
    for i in range(1500):
        kind = "poor" if i % 150 == 0 else "toxic" if i % 10 == 1 and i < 750 else "clean"
        rows.append((i, " ".join(rng.choices(kinds[kind].split(), k=40)), kind))
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing_rates(made.drop("domain"), made.select("doc_id", "domain")).toPandas().set_index("doc_id")
    kind = pd.Series({i: k for i, _, k in rows})
    assert (found.rate[kind == "clean"] >= 1).all() and (found.rate[kind != "clean"] <= 1 + 1e-9).all()
    # The same least squares by plain projected steps on one small table.
    shares = found[["share_clean", "share_poor", "share_toxic"]].to_numpy()
    weight = found.n_words.to_numpy() / found.n_words.sum()
    wanted = allowed_shares((weight @ shares).tolist(), [1.0, 0.03, 0.11])
    free, rate, total = shares.argmax(axis=1) == 0, np.ones(len(found)), np.zeros(3)
    inverse = np.linalg.pinv((shares * weight[:, None]).T @ shares, rcond=1e-9)
    for _ in range(300):
        total += inverse @ ((weight * rate) @ shares - wanted)
        rate = 1 - shares @ total
        rate = np.where(free, np.maximum(rate, 1), np.clip(rate, 0, 1))
    assert found.rate.to_numpy() == pytest.approx(rate, abs=1e-3)
    assert allowed_shares([0.5, 0.5], [1.0, 0.2]) == pytest.approx([0.5, 0.125])


def test_a_long_text_gives_one_stretch():
    assert len(stretch(b"word " * 50_000)) == STRETCH and stretch(b"two words") == [b"two", b"words", b""]


def test_credentials_by_ownership(spark):
    # Made-up credentials.
    own, shared = "Zx81Qw77Er55Ty33Ui99Op11", "Aa12Bb34Cc56Dd78Ee90Ff12"
    texts = [f"é {own} Password: 'abc123abc123' token=short", *[f"see {shared} AKIA{'Q7' * 8}"] * 4, None, "deadbeef" * 2]
    rows = [(i, t, f"owner{i}") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].spans == "key:2:26,assign:27:50" or found[0].spans.startswith("key:2:26,assign:27:")
    assert (found[0].n_assign, found[0].n_live, found[0].n_copied) == (1, 2, 0)
    assert found[1].spans == "access:29:49" and found[1].n_copied == 1  # the shared key is an example
    assert found[5].spans == "" and found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[6].spans == "hex:0:16"


def test_example_credential_of_one_owner(spark):
    # Made-up credentials: an example in many documents of one source, and a key in one.
    example, own = "Aa12Bb34Cc56Dd78Ee90Ff12", "Zx81Qw77Er55Ty33Ui99Op11"
    rows = [(i, f"see {example} secret={'q7' * 8}", "manuals") for i in range(40)] + [(40, own, "manuals")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for row in found:
        expected = ("key:0:24", 1, 0) if row.doc_id == 40 else ("assign:29:52", 0, 1)
        assert (row.spans, row.n_live, row.n_copied) == expected
    assert len(found) == 41


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
