"""The classifier: a Spark ML random forest over the 12 features, and scorers.

A scorer is any ``DataFrame -> DataFrame`` that adds a boolean ``y_pred``
column and keeps every input row. Two kinds exist:

* ``RuleScorer``: a registered stand-in that predicts positive when one scaled
  feature exceeds a cut-off (strictly);
* ``ForestScorer``: a fitted ``PipelineModel`` with the forest, saved and loaded with
  Spark ML persistence. Models saved with Spark ML's own forests are served too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.config import (
    FEATURES,
    FOREST_DEPTH,
    FOREST_FEATURES_PER_SPLIT,
    FOREST_MAX_BINS,
    FOREST_TREES,
    SEED,
)
from stemtally.operators.forest import BinnedForest, BinnedForestModel

# Counts that a core hands on in one job while trees grow.
CELLS_PER_CORE = 100_000_000


@dataclass(frozen=True)
class RuleScorer:
    feature: str
    cutoff: float

    def __call__(self, rows: DataFrame) -> DataFrame:
        pred = F.coalesce(F.col(self.feature) > F.lit(float(self.cutoff)), F.lit(False))
        return rows.withColumn("y_pred", pred)


@dataclass(frozen=True)
class ForestScorer:
    model: PipelineModel

    @property
    def forests(self) -> list[BinnedForestModel | RandomForestClassificationModel]:
        return [s for s in self.model.stages if isinstance(s, (BinnedForestModel, RandomForestClassificationModel))]

    def __call__(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(rows)
        extra = [c for c in out.columns if c not in rows.columns]
        if isinstance(self.forests[0], BinnedForestModel):
            return out.withColumn("y_pred", F.col(self.forests[0].getOutputCol()) > 0.5).drop(*extra)
        # A forest's raw prediction sums its trees' class shares.
        votes = [vector_to_array(forest.getRawPredictionCol()) for forest in self.forests]
        negative, positive = (sum((v[k] for v in votes), F.lit(0.0)) for k in (0, 1))
        return out.withColumn("y_pred", positive > negative).drop(*extra)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "ForestScorer":
        return ForestScorer(PipelineModel.load(path))


def forest_pipeline(
    features: Sequence[str] = FEATURES,
    n_trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    features_per_split: str = FOREST_FEATURES_PER_SPLIT,
    max_bins: int = FOREST_MAX_BINS,
    seed: int = SEED,
    weighted: bool = True,
) -> Pipeline:
    """The forest: bootstrap samples, 3 of 12 features per split, leaf size 1, Gini
    impurity, fixed seed; both classes weigh the same when ``weighted``."""
    forest = BinnedForest(
        inputCols=list(features), outputCol="_share", labelCol="_label", seed=seed, numTrees=n_trees, maxDepth=max_depth,
        featuresPerSplit=int(features_per_split), maxBins=max_bins, maxCounts=CELLS_PER_CORE, balanced=weighted,
    )
    return Pipeline(stages=[forest])


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in equal parts, one for each core. At every level of the trees all tasks
    wait for the slowest, and rows that come grouped by recording are in very unequal parts."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def fit_forest(rows: DataFrame, pipeline: Pipeline | None = None, label: str = "ground_truth") -> ForestScorer:
    """Fit the forest on labelled feature rows; class weights come from the rows
    themselves (all 1 after balancing)."""
    pipeline = pipeline or forest_pipeline()
    return ForestScorer(pipeline.fit(rows.withColumn("_label", F.col(label).cast("double"))))


def forest_settings(scorer: ForestScorer) -> dict:
    return {
        "n_trees": sum(int(forest.getNumTrees) for forest in scorer.forests),
        "max_depth": int(scorer.forests[0].getOrDefault("maxDepth")),
        "features": list(scorer.model.stages[0].getInputCols()),
    }
