"""The forest: its splits, and that its trees depend on rows and seed alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from stemtally.operators.forest import BinnedForest
from stemtally.operators.model import ForestScorer

ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Class 1 lies above 0.7 of x in nine of ten rows; y tells nothing."""
    x, y = F.rand(1), F.rand(2)
    table = spark.range(ROWS, numPartitions=3).select(x.alias("x"), y.alias("y"), (F.rand(3) < 0.1).alias("odd"))
    return table.select("x", "y", ((F.col("x") > 0.7) != F.col("odd")).cast("double").alias("label")).localCheckpoint()


def fitted(rows, **settings):
    return BinnedForest(inputCols=["x", "y"], featuresPerSplit=2, seed=7, **settings).fit(rows)


def test_the_first_split_leaves_the_least_impurity(rows):
    model = fitted(rows, numTrees=5, maxDepth=1)
    assert (model.feature[:, 1] == 0).all() and model.threshold[:, 1] == pytest.approx(0.7, abs=1 / 32)
    assert model.share[:, 0] == pytest.approx(0.1, abs=0.05) and model.share[:, 1] == pytest.approx(0.9, abs=0.05)
    low = model.transform(rows).where("x < 0.6").select("share").distinct().collect()
    assert [row.share for row in low] == [pytest.approx(model.share[:, 0].mean())]


def test_trees_are_the_same_together_or_one_at_a_time(rows):
    together, alone = fitted(rows, numTrees=4, maxDepth=6), fitted(rows, numTrees=4, maxDepth=6, maxCounts=1)
    for name in ("feature", "threshold", "share"):
        assert np.array_equal(getattr(together, name), getattr(alone, name))
    assert len({tree.tobytes() for tree in together.share}) == 4


def test_a_pure_node_is_a_leaf(spark):
    rows = spark.range(200).select(F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"), (F.col("id") > 99).cast("double").alias("label"))
    model = fitted(rows, numTrees=3, maxDepth=8)
    assert np.isinf(model.threshold[:, 64:]).all()
    wrong = model.transform(rows).where((F.col("share") > 0.5) != (F.col("label") == 1)).count()
    assert wrong <= 200 / 32


def test_missing_values_are_refused(spark):
    rows = spark.createDataFrame([(1.0, None, 0.0), (2.0, 1.0, 1.0)], "x double, y double, label double")
    with pytest.raises(Exception, match="without missing"):
        fitted(rows)


def test_saved_spark_ml_forests_are_still_served(rows, tmp_path):
    stages = [VectorAssembler(inputCols=["x", "y"], outputCol="v"), RandomForestClassifier(featuresCol="v", numTrees=3, maxDepth=2, seed=1)]
    Pipeline(stages=stages).fit(rows).write().save(str(tmp_path / "model"))
    scored = ForestScorer.load(str(tmp_path / "model"))(rows)
    assert scored.columns == ["x", "y", "label", "y_pred"]
    assert scored.where(F.col("y_pred") == (F.col("label") == 1)).count() > 0.8 * ROWS
