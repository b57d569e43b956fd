"""Making models: from CSV folders and an empty registry, and by comparing depths.

The recordings are those of the smallest tables, written as files.
"""

from __future__ import annotations

import os
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from stemtally.operators import model
from stemtally.plans import lifecycle
from stemtally.sources.tables import read_detections, read_recordings

from conftest import tables_dir

TABLES = "sf0.001"


def test_training_rows_are_stored_in_equal_parts(spark, workspace, tmp_path):
    features = lifecycle.merged_features(read_detections(spark, tables_dir(TABLES)))
    training = lifecycle.train_model(features, str(tmp_path / "model"), n_trees=1)
    parts = [row["count"] for row in training.balanced.groupBy(F.input_file_name()).count().collect()]
    assert len(parts) == spark.sparkContext.defaultParallelism and max(parts) < 1.2 * min(parts)
    assert training.scored.count() == training.balanced.count()
