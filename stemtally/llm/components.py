"""Connected components of a link table, by alternating star contractions.

Every round hangs each node's larger neighbours on its smallest one, then each
node's smaller neighbours and itself on the smallest of them (the large-star
and small-star steps of Kiveris et al., 2014). The table never grows, and it
ends as one star per component after a logarithmic number of rounds. A hub's
rows are spread: its minimum comes from a pre-aggregated group, and that small
table is joined back from a checkpoint, so that adaptive execution may split
the hub's side of the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized


def join_rows(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left`` and ``right`` rows, pair by pair. ``root``
    holds each row's group, named by its first row, and is updated."""
    while len(left):
        one, two = root[left], root[right]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]


def _least(links: DataFrame) -> DataFrame:
    """(node, least): the smallest of each node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return materialized(least.select("node", F.least("node", "least").alias("least")))


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node
    reachable. Self links and repeated links do no harm; nulls are left out."""
    edges = materialized(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        both = edges.selectExpr("a as node", "b as other").union(edges.selectExpr("b as node", "a as other"))
        larger = both.join(_least(both), "node").where("other > node")
        smaller = materialized(larger.selectExpr("other as node", "least as other").distinct())
        least = _least(smaller)
        moved = smaller.join(least, "node").selectExpr("other as a", "least as b")
        edges = materialized(moved.union(least.toDF("a", "b")).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.selectExpr("a as node", "b as label").union(
        edges.selectExpr("b as node", "b as label").distinct()
    )
