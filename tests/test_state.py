"""Stateful pieces: metrics sink, archive store, registry, forest."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stemtally.config import FEATURES
from stemtally.operators.model import ForestScorer, fit_forest, forest_pipeline
from stemtally.plans.registry import Registry

from conftest import tables_dir


def _rec(run_id, logged, status="FINISHED", err=1.0):
    return (run_id, "ModelMonitoring", 1, datetime(2026, 1, 1), logged, status, err, err, 0.0, 0.0, 15)


def test_registry_moves_alias_and_registers_once(spark, tmp_path):
    seed = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "model_versions.parquet"))
    reg = Registry(spark, str(tmp_path / "registry"), seed)
    prod = int(reg.production()["version"])
    v = reg.register("stem_filter", "run-1", str(tmp_path / "m"), 20, 10)
    assert v == max(int(r["version"]) for r in seed.collect()) + 1
    assert reg.register("stem_filter", "run-1", str(tmp_path / "m"), 20, 10) == v
    reg.set_alias("production", v)
    assert int(reg.production()["version"]) == v
    assert reg.versions().where(F.col("alias") == "production").count() == 1
    assert prod != v


def _write_csv(path, rows):
    with open(path, "w") as fh:
        fh.write("id,x,y,ar,area,frame,score,counted,gt\n")
        for r in rows:
            fh.write(",".join(str(v) for v in r) + "\n")


def _recording(n, shift=0.0):
    out = []
    for i in range(n):
        oid = 1 + i % 3
        out.append((oid, 100 + 7 * i + shift, 50 + i, 1.0 + (i % 4) / 10, 10 + i, 2 * i, 0.3 + (i % 7) / 10,
                    "True" if i % 5 else "1", "True Positive" if oid != 2 else "False Positive"))
    return out


def test_forest_saves_and_reloads_with_same_predictions(spark, tmp_path):
    rows = spark.range(400).select(
        *[(F.sin(F.col("id") * (k + 1)) + (F.col("id") % 2) * (0.5 if k < 4 else 0.0)).alias(c)
          for k, c in enumerate(FEATURES)],
        ((F.col("id") % 2) == 1).alias("ground_truth"),
    )
    scorer = fit_forest(rows, forest_pipeline(n_trees=10, max_depth=4))
    path = str(tmp_path / "model")
    scorer.save(path)
    again = ForestScorer.load(path)
    a = [r.y_pred for r in scorer(rows).orderBy(*FEATURES).collect()]
    b = [r.y_pred for r in again(rows).orderBy(*FEATURES).collect()]
    assert a == b
    acc = sum(p == (i % 2 == 1) for i, p in enumerate(r.y_pred for r in scorer(rows).collect())) / 400
    assert acc > 0.5
    stages = again.model.stages
    assert list(stages[0].getInputCols()) == list(FEATURES)
    assert stages[-1].getNumTrees == 10
