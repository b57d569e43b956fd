"""Intermediate results are given back once a job's result is written."""

from __future__ import annotations

import os

import pytest

from stemtally.operators.materialize import materialized, released
from stemtally.plans import jobs

from conftest import tables_dir


def stored(spark) -> set[str]:
    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("rdd-")}


def test_a_job_leaves_no_checkpoints(spark, workspace, tmp_path):
    kept = materialized(spark.range(5))
    before = stored(spark)
    with released(spark):
        jobs.evaluate_model(spark, tables_dir("sf0.001")).write.parquet(str(tmp_path / "report"))
        assert len(stored(spark)) > len(before)
    assert stored(spark) == before
    assert kept.count() == 5 and spark.read.parquet(str(tmp_path / "report")).count() > 0


def test_a_failed_job_leaves_none_either(spark, workspace):
    materialized(spark.range(1))
    before = stored(spark)
    with pytest.raises(ValueError), released(spark):
        materialized(spark.range(5))
        raise ValueError
    assert stored(spark) == before
