"""Shared fixtures: one local Spark session, the tables folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("detections", "recordings", "model_versions", "metric_runs")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stemtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.csv.parser.columnPruning.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="stemtally-tests-")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("stemtally.workspace", os.path.join(scratch, "workspace"))
    yield session
    session.stop()


@pytest.fixture()
def workspace(spark):
    """A fresh working folder for one test."""
    path = tempfile.mkdtemp(prefix="stemtally-ws-")
    old = spark.conf.get("stemtally.workspace")
    spark.conf.set("stemtally.workspace", path)
    yield path
    spark.conf.set("stemtally.workspace", old)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    d = tables_dir(scale)
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{d}/{t}.parquet'")
    return con
