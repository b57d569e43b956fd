"""Decisions on shared lines, taken batch by batch over sorted partitions."""

from __future__ import annotations

import collections
import random

import pyarrow as pa

from stemtally.llm.line_dedup import _decide_batches

SCHEMA = pa.schema([("hash", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("position", pa.int32())])


def batches(rows: list[tuple], size: int) -> list[pa.RecordBatch]:
    cuts = [rows[i : i + size] for i in range(0, len(rows), size)]
    return [pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row)) for row in cut], SCHEMA) for cut in cuts]


def test_streamed_decisions_equal_those_over_all_rows():
    rng = random.Random(5)
    for trial in range(300):
        min_docs = rng.randint(2, 4)
        rows = [
            (bytes([rng.randint(1, 6)]) * 16, rng.randint(0, rng.choice((3, 30))), 0, position)
            for position in range(rng.randint(1, 60))
        ]
        rows.sort(key=lambda row: (row[0], -row[1], row[3]))
        held = collections.defaultdict(set)
        for row in rows:
            held[row[0]].add(row[1])
        wanted = sorted(row[3] for row in rows if len(held[row[0]]) >= min_docs and row[1] != max(held[row[0]]))

        # Partitions may end within a hash, but not within one document's rows of it.
        ends = [i for i in range(1, len(rows)) if rows[i][:2] != rows[i - 1][:2]]
        cuts = [0, *sorted(rng.sample(ends, min(len(ends), rng.randint(0, 3)))), len(rows)]
        dropped, waiting = [], []
        for start, end in zip(cuts, cuts[1:]):
            for out in _decide_batches(min_docs)(iter(batches(rows[start:end], rng.randint(1, 9)))):
                for row in out.to_pylist():
                    (dropped if row["open_hash"] is None else waiting).append(row)
        docs, keeper = collections.Counter(), {}
        for row in waiting:
            docs[row["open_hash"]] += row["new_doc"]
            keeper[row["open_hash"]] = max(row["doc_id"], keeper.get(row["open_hash"], -1))
        dropped += [
            row for row in waiting
            if docs[row["open_hash"]] >= min_docs and row["doc_id"] != keeper[row["open_hash"]]
        ]
        assert sorted(row["position"] for row in dropped) == wanted, trial


def test_an_empty_partition_decides_nothing():
    assert list(_decide_batches(3)(iter([]))) == []
