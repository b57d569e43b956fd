"""SimHash near-duplicate groups found through Golay-code keys.

Each text gets a 64-bit fingerprint over its word shingles. Two texts are
linked when their fingerprints differ in at most three bits, and a group is a
connected component of links. No pair of documents is ever listed:

* equal fingerprints collapse to one node, named by its smallest document id;
* a node is filed under a few dozen keys such that any two nodes within three
  bits share one. The 64 bits are cut into segments of 23, 23 and 18 bits. The
  binary Golay code (23, 12, 7) is perfect: every 23-bit word has exactly one
  codeword within three bits. Decoding a segment together with its 23
  one-bit neighbours gives one or six codeword indices, and two segments
  within two bits of each other always have an index in common;
* three errors leave either a whole segment untouched (key: that segment as it
  is, and an index of the next one, which then holds at most two errors unless
  the third segment is untouched as well), or one error in each segment (key:
  an untouched half of the second and of the third, and an index of the
  first);
* the nodes under one key are compared bit by bit, and each contributes at most
  one link to its group's tree. Keys held by very many nodes are compared in
  blocks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.llm.blocks import spread_crowded, whole_keys
from stemtally.llm.components import component_labels, join_rows
from stemtally.llm.text import utf8
from stemtally.operators.materialize import materialized

MAX_BITS = 3
SEED = 42
# Nodes compared at once; keys with more are compared block against block.
BLOCK_NODES = 8192

# Generator polynomial of the binary Golay code, x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY_POLYNOMIAL = 0b101011100011
SEGMENT = 23
MASK = np.uint64((1 << SEGMENT) - 1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the hashes of a text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[len(words) - n :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, stops)), dtype="<u8", count=n
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@cache
def golay_indices() -> np.ndarray:
    """For each 23-bit word, the index (0..4095) of its nearest codeword."""
    codewords = np.zeros(1, dtype=np.uint32)
    for shift in range(12):
        codewords = np.concatenate((codewords, codewords ^ np.uint32(GOLAY_POLYNOMIAL << shift)))
    ones = np.uint32(1) << np.arange(SEGMENT, dtype=np.uint32)
    errors = {0}
    for _ in range(3):
        errors |= {e ^ int(one) for e in errors for one in ones}
    nearest = np.empty(1 << SEGMENT, dtype=np.uint16)
    index = np.arange(4096, dtype=np.uint16)
    for error in errors:
        nearest[codewords ^ np.uint32(error)] = index
    return nearest


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword index) of every codeword index near each 23-bit word."""
    flips = np.concatenate(([0], 1 << np.arange(SEGMENT))).astype(np.uint32)
    found = np.sort(golay_indices()[words.astype(np.uint32)[:, None] ^ flips], axis=1)
    first = np.ones(found.shape, dtype=bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(first)[0], found[first].astype(np.uint64)


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) such that fingerprints within three bits share a key."""
    a, b, c = fingerprints & MASK, (fingerprints >> np.uint64(23)) & MASK, fingerprints >> np.uint64(46)
    rows, keys = [], []

    def file_under(table: int, row: np.ndarray, index: np.ndarray, exact: np.ndarray) -> None:
        rows.append(row)
        keys.append((np.uint64(table) << np.uint64(56)) | (exact[row] << np.uint64(12)) | index)

    near = {name: nearby_indices(segment) for name, segment in (("a", a), ("b", b), ("c", c))}
    file_under(0, *near["b"], a)
    file_under(1, *near["c"], b)
    file_under(2, *near["a"], c)
    half_b = (b & np.uint64(0xFFF), (b >> np.uint64(12)) | np.uint64(1 << 12))
    half_c = (c & np.uint64(0x1FF), (c >> np.uint64(9)) | np.uint64(1 << 9))
    for i, x in enumerate(half_b):
        for j, y in enumerate(half_c):
            file_under(3 + 2 * i + j, *near["a"], (x << np.uint64(10)) | y)
    return np.concatenate(rows), np.concatenate(keys)


def link_runs(key: np.ndarray, fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Root row of each row, joining rows that share a key (rows are sorted by
    it) and lie within ``max_bits``; rows already joined aren't compared."""
    root = np.arange(len(key))
    left, step = root[:-1], 1
    while len(left):
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        open_ = left[root[left] != root[left + step]]
        close = open_[np.bitwise_count(fingerprints[open_] ^ fingerprints[open_ + step]) <= max_bits]
        join_rows(root, close, close + step)
        step += 1
    return root


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in utf8(batch.column("text"))]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return run


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for at in range(0, len(prints), 16384):
            row, key = golay_keys(prints[at : at + 16384])
            rows = batch.slice(at, 16384).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *rows.columns], ["key", "fingerprint", "node"])


def _link_batches(max_bits: int):
    """Tree links of each run of equal keys in a partition sorted by key."""

    def links(table: pa.Table) -> pa.RecordBatch:
        key, prints, node = (table.column(c).to_numpy() for c in ("key", "fingerprint", "node"))
        root = link_runs(key, prints.view(np.uint64), max_bits)
        own = np.nonzero(root != np.arange(len(root)))[0]
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["a", "b"])

    return lambda batches: map(links, whole_keys(batches))


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 lowercase hex digits. ``component_id`` is the
    smallest doc_id reachable over links of at most ``max_bits`` (0 to 3)
    differing bits, the document itself included. Null and blank texts have
    fingerprint zero and are linked like any other; a text of fewer words than
    a shingle is one shingle. Rows that repeat an id count as one document. A
    row without an id takes the component of the documents with its very
    fingerprint, and null if none has an id.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys cover 0 to {MAX_BITS} differing bits, not {max_bits}")
    prints = materialized(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _fingerprint_batches(shingle_words), "doc_id long, fingerprint long"
        )
    )
    nodes = materialized(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    keyed = nodes.where("node is not null").mapInArrow(_key_batches, "key long, fingerprint long, node long")

    cells = spread_crowded(keyed, BLOCK_NODES, "fingerprint")
    links = cells.repartition("key").sortWithinPartitions("key").mapInArrow(_link_batches(max_bits), "a long, b long")
    labels = component_labels(links)
    named = nodes.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("label", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near copies: of each group the document with the
    smallest id stays, once if its row is repeated. Rows without an id have no
    place in that order and all stay."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(
        docs.where(F.col("doc_id").isNull())
    )
