"""Text conventions shared by the corpus operators.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
``bytes.split`` and ``bytes.lower`` follow exactly this ASCII rule, so the
Arrow-side functions work on UTF-8 bytes. A null text has no words.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def words(text: Column) -> Column:
    """The words of a text, in order; empty for null or blank texts."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def bucket(doc_id: Column, parts: int) -> Column:
    """Stable part of a document in 0..parts-1, from the crc32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def drawn(share: float, salt: str = "") -> Column:
    """Whether a document is in a sample of the given share, by a hash of its id."""
    place = F.xxhash64("doc_id", F.lit(salt)).cast("double") / 2.0**64 + 0.5
    return place < share


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts of an Arrow column as UTF-8 bytes, nulls as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each n in ``lengths``, joined."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often the
    body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def frequent(counts: DataFrame, n: str, at_most: int) -> pd.DataFrame:
    """The rows of ``counts`` with the largest values of ``n`` (1 or more), on the
    driver: all from a limit on, which is set so that they are ``at_most``.

    The limit comes from a small table of how many rows have which magnitude, so
    no task sends rows that are dropped later.
    """
    magnitude = F.floor(16 * F.log2(n)).cast("int")
    sizes = counts.groupBy(magnitude.alias("magnitude")).count().orderBy(F.col("magnitude").desc()).collect()
    room, limit = at_most, None
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        limit = row["magnitude"]
    return counts.where(magnitude >= limit if limit is not None else F.lit(False)).toPandas()
