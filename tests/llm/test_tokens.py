"""Token counts and the alignment of two tokenizers, against the tokenizer
libraries and plain Python. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stemtally.llm.byte_pairs import BytePairs
from stemtally.llm.packing import BYTE_NAMES, tokenizer_definition
from stemtally.llm.token_alignment import Aligner, alignment_statistics, token_links
from stemtally.llm.token_counts import count_tokens, token_counts

SCHEMA = "doc_id long, text string, n_bytes string, n_tokens string"
PARTS = ["a", "'s", "'LL", " ", "  ", "\n", "\t", ".", ",", "é", "中", "。", "1", "<|endoftext|>", "<|", "_", "　", "Hello", "the "]


def odd_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(200))) for _ in range(n)]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    return [*odd_texts(300), None, "", " \n", "word " * 60_000, "x" * 250_000, "中文" * 60_000, "same", "same"]


def test_ids_equal_the_tokenizer_library(definition):
    encoder, library = BytePairs(definition), Tokenizer.from_str(definition)
    for text in odd_texts(300):
        assert encoder.with_special(text) == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    for text in odd_texts(300):
        assert encoder.plain(text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 2), (40, 20)])
def test_spliced_chunks_count_like_the_whole_text(definition, chunk, overlap):
    encoder = BytePairs(definition)
    for text in odd_texts(400, seed=chunk):
        assert count_tokens(encoder, text, chunk, overlap) == len(encoder.with_special(text))


def test_token_counts(spark, definition, texts):
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {row.doc_id: row[1:] for row in token_counts(docs, definition).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts(docs.limit(0), definition).collect() == []


def test_a_tokenizer_that_changes_texts_is_refused():
    with pytest.raises(ValueError):
        BytePairs(tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def aligned_by_hand(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """(a ids, b ids, links, groups) of one text, from each token's bytes."""
    byte_of = {chr(BYTE_NAMES.get(x, x)): x for x in range(256)}
    ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
    ids_b = b.encode(text or "")
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [
        bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in ids_b
    ]
    if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {b" " + text.encode()}:
        return [], [], [], []
    spans = []
    for tokens in (bytes_a, bytes_b):
        ends = list(itertools.accumulate(map(len, tokens)))
        spans.append(list(zip([0, *ends], ends)))
    links = [
        (i, j, min(x[1], y[1]) - max(x[0], y[0]))
        for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]
    ]
    common = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups = [
        [[i for i, x in zip(ids, own) if begin < x[1] <= end] for ids, own in zip((ids_a, ids_b), spans)]
        for begin, end in zip([0, *common], common)
    ]
    return ids_a, ids_b, links, groups


def test_alignment_against_plain_python(spark, definition, model):
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    texts = [*odd_texts(60), None, "", " ", "▁ changes", "a <s> b</s> <0x41>", "same words here", "same words here", "😀é́ ﬁ\x00"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    by_hand = [aligned_by_hand(t, a, b) for t in texts]
    counts = collections.Counter(p for x, y, links, _ in by_hand for p in {(x[i], y[j]) for i, j, _ in links})
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for table_pairs in (1_000_000, 5, 0):  # with the rare pairs joined, too
        found = {r.doc_id: r for r in alignment_statistics(docs, definition, model, table_pairs).collect()}
        assert len(found) == len(texts)
        for i, (x, y, links, groups) in enumerate(by_hand):
            pairs = [(x[k], y[m]) for k, m, _ in links]
            spelled = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
            assert found[i][1:] == (
                len(x), len(y), len(groups), len(links), sum(counts[p] == best[p[0]] for p in pairs),
                sum(counts[p] for p in pairs), hashlib.sha256(spelled.encode()).hexdigest() if x else "",
                sum(len(left) * len(right) for left, right in groups),
            )
    rows = {(r.doc_id, r.token_a, r.token_b, r.n_bytes) for r in token_links(docs, definition, model).collect()}
    assert rows == {(i, *link) for i, (_, _, links, _) in enumerate(by_hand) for link in links}
    assert alignment_statistics(docs.limit(0), definition, model).collect() == []


def test_links_of_long_texts_and_of_groups(definition, model):
    aligner = Aligner(definition, model)
    text = " ".join(odd_texts(300)) + "x" * 600_000
    found = aligner.align(["one", text, "", "two words"])
    left, right, size = found.links()
    assert size.sum() == found.ends_a[-1] == found.ends_b[-1]
    starts_a, starts_b = (np.concatenate(([0], ends[:-1])) for ends in (found.ends_a, found.ends_b))
    overlap = np.minimum(found.ends_a[left], found.ends_b[right]) - np.maximum(starts_a[left], starts_b[right])
    assert (overlap == size).all() and (size > 0).all()
    short = aligner.align(odd_texts(20))
    group_a, group_b = (np.searchsorted(short.common, ends) for ends in (short.ends_a, short.ends_b))
    assert set(zip(*(x.tolist() for x in short.group_links()))) == {
        (i, j) for i, x in enumerate(group_a) for j, y in enumerate(group_b) if x == y
    }
