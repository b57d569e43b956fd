"""Credential spans, judged by how many owners and repositories share them.

Base spans are assignments (``password = ...``), access keys (``AKIA...``) and
long hexadecimal runs. Further candidates are long tokens that mix digits with
upper- and lower-case letters. A real credential belongs to one owner, while an
example from a manual turns up with many. So every candidate is hashed and
counted over the corpus by distinct repositories and owners. Candidates that
few owners hold in few repositories are added to the spans as ``key``; of the base spans, which
always stay, the counts tell live-looking ones from copied ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized

KINDS = ("assign", "access", "hex", "key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEY = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MIN_VALUE = 12
# A secret held by more owners than this is taken for a copied example.
MAX_OWNERS = 2
# Likewise for repositories: an owner may keep a credential in several, but not
# in ever more of them.
MAX_REPOSITORIES = 10

CANDIDATE = "struct<kind:int,start:int,end:int,hash:binary>"
FOUND_SCHEMA = (
    "doc_id long, owner string, repository string, n_assign long, n_access long, n_hex long, "
    f"base_sha256 string, candidates array<{CANDIDATE}>"
)


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) of the base spans, by start and kind; kind is
    a position in ``KINDS``, offsets are code points."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


def key_spans(text: str, base: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long mixed tokens that no base span touches."""

    def mixed(token: str) -> bool:
        digits = sum(c.isdigit() for c in token)
        return digits >= 3 and token.lower() != token != token.upper() and len(set(token)) >= 12

    return [
        (m.start(), 3, m.end(), m[0])
        for m in KEY.finditer(text)
        if mixed(m[0]) and all(m.end() <= start or end <= m.start() for start, _, end, _ in base)
    ]


def spans_text(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("hash", pa.binary())])
    for batch in batches:
        counts: tuple[list[int], ...] = ([], [], [])
        digests, candidates = [], []
        for text in batch.column("text"):
            whole = text.as_py() or ""
            base = base_spans(whole)
            for kind, column in enumerate(counts):
                column.append(sum(span[1] == kind for span in base))
            digests.append(hashlib.sha256(spans_text(base).encode()).hexdigest())
            candidates.append(
                [
                    {"kind": kind, "start": start, "end": end, "hash": xxhash.xxh3_128_digest(secret)}
                    for start, kind, end, secret in sorted(base + key_spans(whole, base))
                ]
            )
        columns = [batch.column(c) for c in ("doc_id", "owner", "repository")]
        columns += [pa.array(c, pa.int64()) for c in counts]
        columns += [pa.array(digests), pa.array(candidates, pa.list_(schema))]
        yield pa.RecordBatch.from_arrays(
            columns,
            ["doc_id", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "candidates"],
        )


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the base spans as text), ``spans`` (all spans, as
    ``kind:start:end`` joined by commas), and n_live and n_copied, which count
    the spans by whether at most ``max_owners`` owners hold the secret, in at most
    ``max_repositories`` repositories.

    A null text has no spans. Rows without an owner belong to one nameless
    owner; likewise for repositories.
    """
    found = materialized(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("text").cast("string").alias("text"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        )
        .mapInArrow(_find_batches, FOUND_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    each = found.select("row", "owner", "repository", F.explode("candidates").alias("span"))
    holders = each.groupBy(F.col("span.hash").alias("hash")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    holders = materialized(holders)
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("span.kind") + 1)
    label = F.concat_ws(":", kind, F.col("span.start"), F.col("span.end"))
    place = F.struct(F.col("span.start"), F.col("span.kind"), label.alias("label"))
    is_base = F.col("span.kind") < KINDS.index("key")
    judged = (
        each.withColumn("hash", F.col("span.hash")).join(holders, "hash")
        .where(is_base | live)
        .groupBy("row")
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(place)), lambda x: x["label"]), ",").alias("spans"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_copied"),
        )
    )
    return found.join(judged, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce("spans", F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_copied")],
    )
