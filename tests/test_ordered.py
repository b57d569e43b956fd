"""Range-sliced order statistics equal the one-task window and aggregate they replace.

Coalescing is switched off and the partition count raised so that the large
group of each test spans several slices, which is the case the slicing exists for.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stemtally.operators import scaling
from stemtally.operators.ordered import ordered_lag
from stemtally.operators.scaling import exact_quartiles, quartile_table, robust_scale


@pytest.fixture()
def many_slices(spark):
    old = {
        k: spark.conf.get(k)
        for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group with most rows, repeated values and nulls; small groups
    # with one value, two values and only nulls.
    for i in range(3000):
        v = None if i % 97 == 0 else float(rnd.randint(0, 400)) / 4.0
        rows.append(("hot", 1, i, v))
    for i in range(5):
        rows.append(("small", 2, i, float(i * i)))
    rows.append(("one", 3, 0, 2.5))
    rows.append(("two", 4, 0, -1.0))
    rows.append(("two", 4, 1, 3.0))
    rows.append(("nulls", 5, 0, None))
    return rows


@pytest.mark.parametrize("margin", [0.001, 0.00001])
def test_exact_quartiles_match_percentile(many_slices, workspace, margin):
    spark = many_slices
    rows = spark.createDataFrame(_rows(), "g string, k int, seq int, v double")
    # Large groups: one value in a third of the rows, distinct values, very few kinds.
    x = F.col("id").cast("double")
    large = spark.range(60_000).select(
        F.concat(F.lit("large"), F.col("id") % 2).alias("g"), F.lit(6).alias("k"), F.col("id").cast("int").alias("seq"),
        F.when(F.col("id") % 3 == 0, 7.5).otherwise(F.sin(x) * 1000).alias("v"),
    )
    rows = rows.union(large).withColumn("w", F.pmod(F.xxhash64("seq"), F.lit(5)).cast("double")).withColumn("u", -F.col("seq") / 7)
    columns, quarters = ["v", "w", "u"], [0.25, 0.5, 0.75]
    got = {(r.g, r.k): r for r in exact_quartiles(rows.repartition(9), columns, ["g", "k"], margin).collect()}
    wanted = rows.groupBy("g", "k").agg(
        *[F.count(c).alias(f"n_{c}") for c in columns], *[F.percentile(c, quarters).alias(c) for c in columns]
    ).collect()
    assert len(got) == len(wanted)
    for row in wanted:
        for c in columns:
            found = got[row.g, row.k]
            assert found[f"_n_{c}"] == row[f"n_{c}"]
            assert found[f"_q_{c}"] == (row[c] and pytest.approx(row[c], rel=1e-12, abs=1e-12))


def test_quartiles_move_less_than_the_rows_hold(spark, workspace):
    rows = spark.range(200_000).select((F.col("id") % 20).alias("g"), F.rand(3).alias("v"), F.rand(4).alias("w"))
    moved: list[int] = []
    kept = scaling.materialized

    def counted(df):
        out = kept(df)
        plan = df._jdf.queryExecution().executedPlan()
        stack = [plan]
        while stack:
            node = stack.pop()
            name = node.nodeName()
            if name == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
                continue
            if name.endswith("QueryStage"):
                stack.append(node.plan())
                continue
            if name == "Exchange":
                moved.append(node.metrics().apply("shuffleRecordsWritten").value())
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
        return out

    scaling.materialized = counted
    try:
        exact_quartiles(rows, ["v", "w"], ["g"]).collect()
    finally:
        scaling.materialized = kept
    assert moved and sum(moved) < 200_000 / 5


def test_hot_group_spans_slices(many_slices, workspace):
    spark = many_slices
    df = spark.createDataFrame(_rows(), "g string, k int, seq int, v double")
    parts = df.repartitionByRange("g", "k", "v").withColumn("p", F.spark_partition_id())
    hot_parts = parts.where(F.col("g") == "hot").select("p").distinct().count()
    assert hot_parts > 1


def test_ordered_lag_matches_window(many_slices, workspace):
    spark = many_slices
    rnd = random.Random(3)
    rows = [("a", i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(2500)]
    rows += [("b", 1, 4), ("c", None, 9), ("c", 2, None), ("c", 5, 1)]
    df = spark.createDataFrame(rows, "g string, o int, x int")
    got = {
        (r["g"], r["o"]): (None if r["_prev"] is None else (r["_prev"]["o"], r["_prev"]["x"]))
        for r in ordered_lag(df, ["g"], "o", ["x"]).collect()
    }
    w = Window.partitionBy("g").orderBy("o")
    exp = {}
    for r in df.select(
        "g", "o", F.lag("o").over(w).alias("po"), F.lag("x").over(w).alias("px"),
        F.row_number().over(w).alias("n"),
    ).collect():
        exp[(r["g"], r["o"])] = None if r["n"] == 1 else (r["po"], r["px"])
    assert got == exp


def test_large_groups_scale_like_small_ones(spark, monkeypatch):
    """A group too large to be sorted whole gets the same scaled values and the same fit."""
    rows = spark.range(900).select(
        F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("g"), "id",
        F.when(F.col("id") % 7 > 0, F.sin("id") * 100).alias("v"), F.lit(4.0).alias("same"),
        F.lit(None).cast("double").alias("none"),
    )
    sizes = rows.groupBy("g").agg(F.count("*").alias("n_rows"))
    columns = ["v", "same", "none"]

    def results():
        scaled = robust_scale(rows, columns, ["g"], sizes).select("g", "id", *columns)
        fit = quartile_table(rows, columns, ["g"], sizes)
        return sorted(scaled.collect()), sorted(fit.collect(), key=lambda r: (r["g"], r["feature"]))

    whole = results()
    monkeypatch.setattr(scaling, "WHOLE_ROWS", 400)  # only group a is larger
    assert results() == whole
    q25, median, q75 = np.percentile([r["v"] for r in rows.where("g = 'a' and v is not null").collect()], [25, 50, 75])
    got = next(r for r in whole[1] if r["g"] == "a" and r["feature"] == "v")
    assert [got["q25"], got["median"], got["q75"]] == pytest.approx([q25, median, q75])
