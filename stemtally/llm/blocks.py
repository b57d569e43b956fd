"""Comparing the rows that share a key, without a task that holds all of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized


def spread_crowded(keyed: DataFrame, block_rows: int, by: str) -> DataFrame:
    """``keyed`` with a column ``side``, ready to be compared key by key.

    The rows of a key held by more than ``block_rows`` rows are dealt into
    blocks by their column ``by``, and each pair of blocks gets a key of its
    own. There ``side`` is 0 or 1 by block, and only rows of different sides are
    to be compared; elsewhere it is 0 and all rows are.
    """
    crowded = materialized(
        keyed.groupBy("key").count().where(F.col("count") > block_rows)
        .select("key", F.ceil(F.col("count") / block_rows).alias("blocks"))
    )
    plain = keyed.withColumn("side", F.lit(0))
    if crowded.isEmpty():
        return plain
    low, high = F.least("own", "other"), F.greatest("own", "other")
    pairs = (
        keyed.join(crowded, "key")
        .withColumn("own", F.pmod(F.xxhash64(by), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("side", ((low < high) & (F.col("own") == high)).cast("int"))
        .withColumn("key", F.xxhash64("key", low, high))
    )
    return plain.join(crowded, "key", "left_anti").union(pairs.select(plain.columns))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a partition sorted by ``key``, regrouped so that no key's
    rows are in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        last = int(key.searchsorted(key[-1]))  # this key may go on in the next batch
        if held and (last or held[-1].column("key")[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
