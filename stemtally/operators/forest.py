"""A random forest for two classes whose trees grow level by level, as a Spark ML stage.

The rows are stored once with every feature value replaced by its bin. One job per level
then counts, in every part of the rows and for every tree, which bins the labels fall
into at the nodes that are still open. The counts of a tree meet in one task, which
chooses the best split of each node; only these splits reach the driver.

A row's node in a tree is not stored but followed again from the root, and how often the
row is in the tree's bootstrap sample comes from a seed. So the memory for a fit depends
on the size of the trees, not on rows times trees.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized
from stemtally.operators.sampling import class_weights

# Rows that are counted together; their bins and nodes stay in a core's cache.
BLOCK_ROWS = 100_000
# Error of the bins' limits, as a share of all rows.
BIN_ERROR = 0.001
# No value has a bin as high, so all rows go left.
NO_SPLIT = 255
# How often a row is drawn, for each of 65,536 equally likely numbers: Poisson with mean 1.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
DRAWS = np.searchsorted(_AT_MOST, (np.arange(65536) + 0.5) / 65536).astype(np.uint8)

SPLITS = "tree int, node int, feature int, bin int, left double, right double, left_open boolean, right_open boolean"


def _followed(values: np.ndarray, rows: np.ndarray, feature: np.ndarray, limit: np.ndarray, levels: int) -> np.ndarray:
    """The nodes that rows reach after some levels of a tree. The root is node 1, and the
    children of node i are 2 i (values up to the limit) and 2 i + 1. ``values`` has a line
    per feature."""
    start, flat = feature.astype(np.int64) * values.shape[1], values.reshape(-1)
    node = np.ones(len(rows), np.int64)
    for _ in range(levels):
        right = ~(flat.take(start.take(node) + rows) <= limit.take(node))
        node += node
        node += right
    return node


def _tried_features(seed: int, tree: int, level: int, n_features: int, n_tried: int) -> np.ndarray:
    """The features that each node of a level may split on."""
    draws = np.random.default_rng((seed, tree, level)).random((2**level, n_features))
    return np.argsort(draws, axis=1)[:, :n_tried]


def _best_splits(counts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node, the tried feature and bin that leave the least Gini impurity, whether that
    is an improvement, and the rows of each class left and right of it. ``counts`` has the
    axes tried feature, node, bin and class."""
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left

    def impurity(side: np.ndarray) -> np.ndarray:
        negative, positive = side[..., 0] * weights[0], side[..., 1] * weights[1]
        return negative * positive / np.maximum(negative + positive, 1e-300)

    rest = impurity(left) + impurity(right)
    rest[(left.sum(axis=3) == 0) | (right.sum(axis=3) == 0)] = np.inf
    n_bins, nodes = counts.shape[2], np.arange(counts.shape[1])
    best = rest.transpose(1, 0, 2).reshape(len(nodes), -1).argmin(axis=1)
    tried, split = best // n_bins, best % n_bins
    better = rest[tried, nodes, split] < impurity(left[0, :, -1]) * (1 - 1e-12)
    return tried, split, better, left[tried, nodes, split], right[tried, nodes, split]


class _ForestParams(HasInputCols, HasOutputCol, HasLabelCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt)


class BinnedForest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``numTrees`` trees, each on a bootstrap sample of all rows. A node tries
    ``featuresPerSplit`` features and splits where the Gini impurity falls most. Labels are
    0 and 1; if ``balanced``, both weigh the same in all. A level that needs more than
    ``maxCounts`` counts takes several jobs, each for some of the trees."""

    featuresPerSplit = Param(Params._dummy(), "featuresPerSplit", "features tried per split", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins per feature, up to 127", TypeConverters.toInt)
    maxCounts = Param(Params._dummy(), "maxCounts", "counts that a part of the rows hands on in a job", TypeConverters.toInt)
    balanced = Param(Params._dummy(), "balanced", "whether both classes weigh the same", TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self, *, inputCols=None, outputCol="share", labelCol="label", seed=0, numTrees=20, maxDepth=5, featuresPerSplit=1,
        maxBins=32, maxCounts=100_000_000, balanced=False,
    ):
        super().__init__()
        self._setDefault(outputCol="share", labelCol="label", seed=0, numTrees=20, maxDepth=5, featuresPerSplit=1,
                         maxBins=32, maxCounts=100_000_000, balanced=False)
        self._set(**self._input_kwargs)

    def _binned(self, rows: DataFrame, limits: list[np.ndarray]) -> DataFrame:
        """Blocks of rows. A value is twice its bin, plus the row's label."""
        names, label = self.getInputCols(), self.getLabelCol()

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, n_blocks, held, n_held = TaskContext.get().partitionId(), 0, [], 0

            def block() -> pa.RecordBatch:
                values = np.concatenate(held, axis=1).tobytes()
                return pa.RecordBatch.from_pydict({"part": [part], "block": [n_blocks], "bins": [values]})

            for batch in batches:
                if any(column.null_count for column in batch.columns):
                    raise ValueError("a forest needs rows without missing features or labels")
                found = [np.searchsorted(limits[i], batch[c].to_numpy()) for i, c in enumerate(names)]
                held.append((2 * np.array(found) + batch[label].to_numpy().astype(int)).astype(np.uint8))
                n_held += batch.num_rows
                if n_held >= BLOCK_ROWS:
                    yield block()
                    n_blocks, held, n_held = n_blocks + 1, [], 0
            if n_held:
                yield block()

        columns = [F.col(c).cast("double").alias(c) for c in (*names, label)]
        return materialized(rows.select(*columns).mapInArrow(blocks, "part long, block long, bins binary"))

    def _fit(self, dataset: DataFrame) -> "BinnedForestModel":
        n_bins = self.getOrDefault("maxBins")
        shares = [i / n_bins for i in range(1, n_bins)]
        found = dataset.approxQuantile(self.getInputCols(), shares, BIN_ERROR)
        limits = [np.unique(np.array(q, float)) for q in found]
        blocks, weights = self._binned(dataset, limits), np.ones(2)
        if self.getOrDefault("balanced"):
            for row in class_weights(dataset, self.getLabelCol()).collect():  # two rows
                weights[int(row[self.getLabelCol()])] = row["weight"]
        feature, split, share = self._grown(blocks, weights)
        table = np.full((len(limits), NO_SPLIT + 1), np.inf)
        for i, values in enumerate(limits):
            table[i, :len(values)] = values
        model = BinnedForestModel(feature, table[feature, split], share)
        return self._copyValues(model._resetUid(self.uid))

    def _grown(self, blocks: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each tree's features and bins to split on by node, and the share of class 1 in its leaves."""
        depth, n_trees = self.getOrDefault("maxDepth"), self.getOrDefault("numTrees")
        feature = np.zeros((n_trees, 2**depth), np.uint8)
        split = np.full((n_trees, 2**depth), NO_SPLIT, np.uint8)
        share, is_open = np.full((n_trees, 1), 0.5), np.ones((n_trees, 1), bool)
        for level in range(depth):
            found = [self._splits(blocks, weights, feature, split, is_open, trees, level) for trees in self._together(is_open)]
            share, is_open = np.repeat(share, 2, axis=1), np.zeros((n_trees, 2 ** (level + 1)), bool)
            for tree, node, *chosen in found:
                feature[tree, node], split[tree, node] = chosen[:2]
                for side in (0, 1):
                    child = 2 * node + side - 2 ** (level + 1)
                    share[tree, child], is_open[tree, child] = chosen[2 + side], chosen[4 + side]
        return feature, split, share

    def _together(self, is_open: np.ndarray) -> Iterator[range]:
        """The trees with open nodes, as many together as ``maxCounts`` allows."""
        counts = is_open.sum(axis=1) * self.getOrDefault("featuresPerSplit") * self.getOrDefault("maxBins") * 2
        first, total = 0, 0
        for tree, n in enumerate(counts):
            if total and total + n > self.getOrDefault("maxCounts"):
                yield range(first, tree)
                first, total = tree, 0
            total += int(n)
        if total:
            yield range(first, len(counts))

    def _splits(self, blocks, weights, feature, split, is_open, trees: range, level: int) -> list[np.ndarray]:
        """The columns of ``SPLITS`` for the open nodes of some trees."""
        own, seed, n_bins = slice(trees.start, trees.stop), self.getSeed(), self.getOrDefault("maxBins")
        n_features, n_tried = len(self.getInputCols()), self.getOrDefault("featuresPerSplit")
        count = _level_counter(feature[own], split[own], is_open[own], trees, level, seed, n_features, n_tried, n_bins)
        choose = _split_chooser(is_open[own], trees, level, seed, n_features, n_tried, n_bins, weights)
        counts = blocks.mapInArrow(count, "tree int, counts binary")
        found = counts.groupBy("tree").applyInArrow(choose, SPLITS).toArrow()
        return [found[name].to_numpy() for name in found.column_names]


def _level_counter(feature, split, is_open, trees, level, seed, n_features, n_tried, n_bins):
    """Counts the drawn rows of a part by tree, tried feature, open node, bin and class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            (row["part"], row["block"], np.frombuffer(row["bins"], np.uint8).reshape(n_features, -1))
            for batch in batches for row in batch.to_pylist()
        ]
        for i, tree in enumerate(trees):
            n_open = int(is_open[i].sum())
            if not n_open or not blocks:
                continue
            place = np.where(is_open[i], np.cumsum(is_open[i]) - 1, -1)
            tried = _tried_features(seed, tree, level, n_features, n_tried)[is_open[i]].T
            limit = np.where(split[i] == NO_SPLIT, NO_SPLIT, 2 * split[i] + 1).astype(np.uint8)
            cells = 2 * n_bins * n_open
            counts = np.zeros((n_tried, cells))
            for part, number, values in blocks:
                random = np.random.default_rng((seed, tree, part, number)).bytes(2 * values.shape[1])
                drawn = DRAWS.take(np.frombuffer(random, np.uint16))
                rows = np.flatnonzero(drawn > 0)
                at = place.take(_followed(values, rows, feature[i], limit, level) - 2**level)
                if n_open < len(place):
                    kept = np.flatnonzero(at >= 0)
                    rows, at = rows.take(kept), at.take(kept)
                times, cell, flat = drawn.take(rows).astype(float), 2 * n_bins * at, values.reshape(-1)
                for k in range(n_tried):
                    value = flat.take((tried[k] * values.shape[1]).take(at) + rows)
                    counts[k] += np.bincount(cell + value, times, cells)
            # As few bytes a count as the largest one needs.
            packed = counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": [packed]})

    return count


def _split_chooser(is_open, trees, level, seed, n_features, n_tried, n_bins, weights):
    """Adds up the counts of a tree's parts and chooses the splits of its open nodes."""

    def choose(parts: pa.Table) -> pa.Table:
        tree = parts["tree"][0].as_py()
        nodes = np.flatnonzero(is_open[tree - trees.start])
        shape = (n_tried, len(nodes), n_bins, 2)
        counts = np.zeros(math.prod(shape))
        for part in parts["counts"]:
            packed = part.as_py()
            counts += np.frombuffer(packed, f"u{len(packed) // len(counts)}")
        tried, split, better, left, right = _best_splits(counts.reshape(shape), weights)
        feature = _tried_features(seed, tree, level, n_features, n_tried)[nodes, tried]
        made = {"tree": np.full(len(nodes), tree), "node": nodes + 2**level, "feature": feature, "bin": split}
        for name, side in (("left", left * weights), ("right", right * weights)):
            made[name] = side[:, 1] / np.maximum(side.sum(axis=1), 1e-300)
        made |= {"left_open": left.min(axis=1) > 0, "right_open": right.min(axis=1) > 0}
        types = {"tree": pa.int32(), "node": pa.int32(), "feature": pa.int32(), "bin": pa.int32()}
        return pa.table({name: pa.array(values[better], types.get(name)) for name, values in made.items()})

    return choose


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        names = ("feature", "threshold", "share")
        trees = {name: getattr(self.instance, name).tolist() for name in names}
        table = pa.table({"tree": range(len(trees["share"])), **trees})
        SparkSession.active().createDataFrame(table).coalesce(1).write.parquet(os.path.join(path, "trees"))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "BinnedForestModel":
        model = super().load(path)
        trees = SparkSession.active().read.parquet(os.path.join(path, "trees")).orderBy("tree").toArrow()
        model.feature, model.threshold, model.share = (
            np.array(trees[name].to_pylist()) for name in ("feature", "threshold", "share")
        )
        return model


class BinnedForestModel(Model, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """The trees of a forest, a line each: by node the feature and the threshold up to which
    rows go left, and by leaf the share of class 1. A row's output is the mean share of the
    leaves that it reaches."""

    def __init__(self, feature: np.ndarray | None = None, threshold: np.ndarray | None = None, share: np.ndarray | None = None):
        super().__init__()
        self.feature, self.threshold, self.share = feature, threshold, share

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault("numTrees")

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)

    def mean_share(self) -> Column:
        feature, threshold, share = self.feature, self.threshold, self.share
        levels = self.getOrDefault("maxDepth")

        @F.pandas_udf("double")
        def mean(columns: pd.DataFrame) -> pd.Series:
            values = np.ascontiguousarray(columns.to_numpy(float).T)
            rows, total = np.arange(len(columns)), np.zeros(len(columns))
            for tree in range(len(share)):
                total += share[tree].take(_followed(values, rows, feature[tree], threshold[tree], levels) - 2**levels)
            return pd.Series(total / len(share))

        return mean(F.struct(*self.getInputCols()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.mean_share())
