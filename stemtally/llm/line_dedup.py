"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case. A long enough key that occurs in enough documents keeps its lines only in
the document with the largest id; every other line stays.

The search works without the texts. Each line becomes a 128-bit hash with its
document and position, and the hashes are range-partitioned by (hash, document)
and sorted, largest document first. The first document of a hash is thus the one
that keeps it, and a line that a third of all documents hold spreads over many
partitions. Each partition is read as a stream. A hash inside one partition is
decided there; the hashes at a partition's two ends may go on next door, so they
wait for totals over all partitions. What comes back per document is a compressed
bitmap of the lines to keep, which is joined to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

from stemtally.llm.text import free_name, utf8
from stemtally.operators.materialize import materialized

MIN_CHARS = 20
MIN_DOCS = 3
NO_ID = -(2**63)  # Stands for a missing document id; below every other id.

LINE_SCHEMA = "hash binary, doc_id long, text_key long, position int"
DROP_SCHEMA = "doc_id long, text_key long, position int, open_hash binary, new_doc int"


def _line_batches(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, positions = [], [], []
            for row, text in enumerate(utf8(batch.column("text"))):
                for position, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars:
                        key = line.strip(b" \t\n\x0b\x0c\r").lower()
                        if len(key.decode()) >= min_chars:
                            hashes.append(xxhash.xxh3_128_digest(key))
                            rows.append(row)
                            positions.append(position)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes, pa.binary()),
                    batch.column("doc_id").take(at),
                    batch.column("text_key").take(at),
                    pa.array(positions, pa.int32()),
                ],
                ["hash", "doc_id", "text_key", "position"],
            )

    return run


def _decide_batches(min_docs: int):
    """Rows to drop of one sorted partition, decided batch by batch.

    The partition's first hash may have begun next door: all its rows go out
    with the hash, to be decided by totals. Of any other hash the first document
    is the one that keeps it, and only the rows of the next few documents wait
    until ``min_docs`` have come. The last hash may go on next door: its keeper
    goes out with the number of documents seen, and so do rows still waiting.
    """

    def found(rows: pa.Table, open_hash: pa.Array, new_doc: np.ndarray) -> list[pa.RecordBatch]:
        out = rows.select(["doc_id", "text_key", "position"]).append_column("open_hash", open_hash)
        return out.append_column("new_doc", pa.array(new_doc.astype(np.int32))).to_batches()

    def settled(rows: pa.Table) -> list[pa.RecordBatch]:
        return found(rows, pa.nulls(rows.num_rows, pa.binary()), np.zeros(rows.num_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None  # the partition's first hash, and that of the last row
        keeper = last_doc = seen = 0  # of the last row's hash
        waiting: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            text = batch.column("hash").cast(pa.binary(16))
            halves = np.frombuffer(text.buffers()[1], "<u8", 2 * len(text), 16 * text.offset).reshape(-1, 2)
            doc = batch.column("doc_id").to_numpy()
            begins = text[0].as_py() != last
            new_hash = np.concatenate(([begins], (halves[1:] != halves[:-1]).any(axis=1)))
            new_doc = new_hash | np.concatenate(([doc[0] != last_doc], doc[1:] != doc[:-1]))
            # Run 0 is the hash of the batch before; it has no rows here if that one ended.
            run_of = np.cumsum(new_hash)
            docs = np.bincount(run_of, weights=new_doc).astype(np.int64)
            docs[0] += seen
            keepers = np.concatenate(([keeper], doc[new_hash]))
            if first is None:
                first, first_run = text[0].as_py(), 1
            else:
                first_run = 0 if last == first else -1

            is_open = run_of == first_run
            if is_open.any():
                at = pa.array(np.nonzero(is_open)[0])
                yield from found(rows.take(at), batch.column("hash").take(at), new_doc[is_open])
            if docs[0] >= min_docs:
                for held in waiting:
                    yield from settled(held)
                waiting = []
            other = ~is_open & (doc != keepers[run_of])
            yield from settled(rows.take(pa.array(np.nonzero(other & (docs[run_of] >= min_docs))[0])))
            if len(docs) > 1:
                waiting = []
            if docs[-1] < min_docs:
                waiting.append(rows.take(pa.array(np.nonzero(other & (run_of == len(docs) - 1))[0])))
            last, last_doc, seen, keeper = text[-1].as_py(), doc[-1], docs[-1], keepers[-1]
        if last != first:
            ends = {"doc_id": [keeper], "text_key": [0], "position": [0]}
            schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("position", pa.int32())])
            yield from found(pa.table(ends, schema), pa.array([last], pa.binary()), np.array([seen]))
            for held in waiting:
                yield from found(held, held.column("hash"), np.zeros(held.num_rows))

    return run


@pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def one(positions: np.ndarray) -> bytes:
        keep = np.ones(8 * (int(max(positions)) // 8 + 1), dtype=bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(one)


@pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def one(whole: str | None, packed: bytes | None) -> str | None:
        if whole is None or packed is None:
            return None
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))
        return "\n".join(
            line for i, line in enumerate(whole.split("\n")) if i >= len(keep) or keep[i]
        )

    return pd.Series([one(*pair) for pair in zip(text, bitmap)], dtype=object)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, text_key, bitmap, n_dropped) of every document that loses lines.

    ``bitmap`` is zlib-compressed and has one bit per line, most significant
    bit first, 1 for a line that stays; lines beyond its end stay.
    ``text_key`` tells apart rows that repeat an id with different texts; they
    count as one document. A missing id is -2**63.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_hash = (F.col("hash"), F.col("doc_id").desc())
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        _text_key(F.col("text")).alias("text_key"),
    ).mapInArrow(_line_batches(min_chars), LINE_SCHEMA)
    found = materialized(
        lines.repartitionByRange(parts, *by_hash)
        .sortWithinPartitions(*by_hash, "position")
        .mapInArrow(_decide_batches(min_docs), DROP_SCHEMA)
    )
    waiting = found.where("open_hash is not null")
    totals = (
        waiting.groupBy("open_hash").agg(F.sum("new_doc").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    columns = ["doc_id", "text_key", "position"]
    # At most two hashes per partition are open, so their totals are small.
    late = waiting.join(F.broadcast(totals), "open_hash").where("doc_id <> keeper").select(columns)
    dropped = found.where("open_hash is null").select(columns).union(late)
    return (
        dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("dropped"))
        .select("doc_id", "text_key", _bitmap("dropped").alias("bitmap"), F.size("dropped").alias("n_dropped"))
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, count_as: str | None = None
) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, all rows and columns
    kept. ``n_chars``, if there, follows the new text. ``count_as`` names an
    added column with the number of dropped lines. A text that loses nothing is
    returned as it is (null stays null); one that loses every line is empty.
    """
    found = line_bitmaps(docs, min_chars, min_docs)
    lost = free_name(docs, "lost")
    doc = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
    same = (doc == found["doc_id"]) & (_text_key(docs["text"].cast("string")) == found["text_key"])
    joined = docs.join(found, same, "left").select(
        *[docs[c] for c in docs.columns], F.struct(found["bitmap"], found["n_dropped"]).alias(lost)
    )
    bitmap = F.col(f"{lost}.bitmap")
    cut = _kept_lines(F.when(bitmap.isNotNull(), F.col("text")), bitmap)
    out = joined.withColumn("text", F.when(bitmap.isNotNull(), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn(
            "n_chars", F.when(bitmap.isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        )
    if count_as:
        out = out.withColumn(count_as, F.coalesce(F.col(f"{lost}.n_dropped"), F.lit(0)).cast("long"))
    return out.drop(lost)
