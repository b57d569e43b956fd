"""Near-duplicate vectors through randomised-rotation binary codes.

Vectors are scaled to length one, padded with zeros and turned by a random
rotation. The signs of the result are the vector's code; the inner product of
code and vector is stored as its correction factor. With it, the code gives an
unbiased estimate of the cosine with any other vector, and a bound that the
estimate's error almost never exceeds. Only pairs whose estimate could still
reach the threshold are computed exactly, in double precision, and only the
exact value decides.

Which pairs are looked at follows from the codes as well: a vector is filed
under several keys, each a few bits of its code, and compared with the vectors
under the same key. Key length and number of keys follow from the number of
vectors, so that the wanted share of links is found. Links are counted where
they are found (a pair that shares several keys counts under the first), and
each vector passes on at most one link per key, never all of its pairs.

Equal vectors are compared as one that counts as often as it occurs. Vectors of
different lengths have rotations and keys of their own and never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.llm.blocks import spread_crowded, whole_keys
from stemtally.llm.components import component_labels, join_rows
from stemtally.operators.materialize import materialized

MIN_COSINE = 0.9
# Share of the pairs exactly at the threshold that share a key; closer pairs
# are found more often.
RECALL = 0.97
CODE_BITS = 256
ERROR_DEVIATIONS = 4.0
KEY_VECTORS = 16  # unrelated vectors expected under a key
BLOCK_VECTORS = 2048


@dataclass(frozen=True)
class Codes:
    """Rotation and keys for vectors of ``dims`` numbers."""

    dims: int
    key_bits: int
    n_keys: int
    first_key: int = 0
    seed: int = 11

    @classmethod
    def plan(cls, dims: int, vectors: int, min_cosine: float, first_key: int = 0) -> Codes:
        key_bits = max(4, round(math.log2(max(vectors, 1) / KEY_VECTORS + 1)))
        same = (1 - math.acos(min_cosine) / math.pi) ** key_bits
        return cls(dims, key_bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same)), first_key)

    @property
    def end_key(self) -> int:
        return self.first_key + (self.n_keys << self.key_bits)

    @cached_property
    def rotation(self) -> np.ndarray:
        size = max(CODE_BITS, 8 * math.ceil(self.dims / 8))
        square = np.random.default_rng(self.seed).normal(size=(size, size))
        return np.linalg.qr(square)[0][: self.dims].astype(np.float32)

    @cached_property
    def chosen_bits(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed + 1)
        size = self.rotation.shape[1]
        return np.stack([rng.choice(size, self.key_bits, replace=False) for _ in range(self.n_keys)])

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """(vector, table) keys of 0/1 codes."""
        places = np.int64(1) << np.arange(self.key_bits)
        found = [(signs[:, bits] @ places) * self.n_keys + i for i, bits in enumerate(self.chosen_bits)]
        return self.first_key + np.stack(found, axis=1)


def unit_rows(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """The rows of each length of vector, in their order."""
    lengths = pc.list_value_length(rows.column("embedding"))
    for length in pc.unique(lengths).to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _code_batches(plans: dict[int, Codes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                for length, part in by_length(batch.slice(at, 2048)):
                    codes = plans[length]
                    turned = unit_rows(part.column("embedding"), length).astype(np.float32) @ codes.rotation
                    signs = (turned > 0).astype(np.uint8)
                    factor = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
                    packed = pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary())
                    keys = codes.keys(signs)
                    rows = pa.array(np.repeat(np.arange(part.num_rows), codes.n_keys))
                    filed = pa.RecordBatch.from_arrays(
                        [*part.columns, packed, pa.array(factor)], [*part.schema.names, "code", "factor"]
                    ).take(rows)
                    places = np.tile(np.arange(codes.n_keys), part.num_rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), pa.array(places), *filed.columns], ["key", "place", *filed.schema.names]
                    )

    return run


def _links(table: pa.Table, codes: Codes, min_cosine: float) -> pa.RecordBatch:
    vector, first, copies, key, place, side = (
        table.column(c).to_numpy() for c in ("vector", "first", "copies", "key", "place", "side")
    )
    exact = unit_rows(table.column("embedding"), codes.dims)
    turned = exact.astype(np.float32) @ codes.rotation
    packed = np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.uint8).reshape(len(key), -1)
    signs = np.unpackbits(packed, axis=1)
    filed = codes.keys(signs)
    width = turned.shape[1]
    factor = table.column("factor").to_numpy()[:, None]
    code = (2.0 * signs - 1).astype(np.float32) / math.sqrt(width) / factor
    slack = ERROR_DEVIATIONS * np.sqrt(np.maximum(0, 1 / factor**2 - 1) / (width - 1))
    starts = np.concatenate(([0], np.nonzero(key[1:] != key[:-1])[0] + 1, [len(key)]))
    n_links = np.zeros(len(key), dtype=np.int64)
    root = np.arange(len(key))
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a < 2:
            continue
        possible = code[a:b] @ turned[a:b].T + slack[a:b] >= min_cosine
        split = side[a:b].any()
        left, right = np.nonzero(possible & (side[a:b, None] < side[a:b]) if split else np.triu(possible, 1))
        left, right = left + a, right + a
        close = np.einsum("ij,ij->i", exact[left], exact[right]) >= min_cosine
        left, right = left[close], right[close]
        if not len(left):
            continue
        join_rows(root, left, right)
        earlier = np.zeros(len(left), dtype=bool)  # counted under a key before
        for i in range(place[a]):
            earlier |= filed[left, i] == filed[right, i]
        for end, other in ((left, right), (right, left)):
            np.add.at(n_links, end[~earlier], copies[other[~earlier]])
    out = np.nonzero((n_links > 0) | (root != np.arange(len(key))))[0]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (vector[out], n_links[out], first[out], first[root[out]])],
        ["vector", "n_links", "first", "other"],
    )


def _link_batches(plans: dict[int, Codes], min_cosine: float):
    """(vector, n_links, first, other) of every vector that has links under a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            for length, part in by_length(table):
                yield _links(part, plans[length], min_cosine)

    return run


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest vec_id reachable over such
    links, itself included, and ``kept`` says that it is the row's own. Only
    vectors of equal length are compared. Those that are null, empty, zero, or
    hold a null or non-finite number link with nothing, nor do rows without an
    id. Rows that repeat an id and its vector count as one.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    # Two hashes of 64 bits stand for a vector.
    digest = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit("again"), "embedding").alias("hash2")]
    good = vectors.where(usable).select(F.col("vec_id").cast("long"), "embedding", *digest)
    different = materialized(
        good.groupBy("hash", "hash2", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id())
    )
    plans: dict[int, Codes] = {}
    end = 0
    for length, n in different.groupBy(F.size("embedding")).count().where("count > 1").collect():
        plans[length] = Codes.plan(length, n, min_cosine, end)
        end = plans[length].end_key
    kind = different.schema["embedding"].dataType.simpleString()
    filed = different.where(F.size("embedding").isin(list(plans))).select("vector", "first", "copies", "embedding").mapInArrow(
        _code_batches(plans),
        f"key long, place long, vector long, first long, copies long, embedding {kind}, code binary, factor float",
    )
    found = materialized(
        spread_crowded(filed, BLOCK_VECTORS, "vector").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_link_batches(plans, min_cosine), "vector long, n_links long, first long, other long")
    )
    linked = found.groupBy("vector").agg(F.sum("n_links").alias("linked"))
    all_links = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    per_vector = materialized(different.join(linked, "vector", "left").select("hash", "hash2", "first", all_links))
    members = materialized(
        good.select("vec_id", "hash", "hash2").distinct().join(per_vector, ["hash", "hash2"])
        .select("vec_id", "first", "n_links")
    )
    n_links = members.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    labels = component_labels(
        found.selectExpr("first as a", "other as b").union(members.selectExpr("vec_id as a", "first as b"))
    )
    component = F.coalesce("label", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long")).join(n_links, "vec_id", "left")
        .join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )
