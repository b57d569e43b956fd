"""Readers for the landed tables of a deployment.

A deployment keeps four tables side by side in one folder:

* ``detections``: one row per data line of a recording file, with its folder,
  file name and line number (``row_seq``);
* ``recordings``: the listing of the files in both folders;
* ``model_versions``: the registered classifier versions;
* ``metric_runs``: metrics logged by earlier runs.

Every reader selects only what the callers need, so the Parquet scan prunes
columns and receives the pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DETECTIONS = "detections"
RECORDINGS = "recordings"
MODEL_VERSIONS = "model_versions"
METRIC_RUNS = "metric_runs"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DETECTIONS)


def read_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDINGS)


def read_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_VERSIONS)


def read_metric_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METRIC_RUNS)
