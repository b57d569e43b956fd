"""Review jobs compared with plain pandas over the rows they are built on."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stemtally.config import FEATURES
from stemtally.operators.sampling import number_rows
from stemtally.plans import jobs, reviews
from stemtally.plans.features import counted_unscaled_features
from stemtally.sources.scan import scan_recordings
from stemtally.sources.tables import read_detections, read_recordings

from conftest import tables_dir

TABLES = "sf0.001"


def test_miscount_breakdown_adds_up(spark, workspace):
    got = reviews.miscount_breakdown(spark, tables_dir(TABLES)).toPandas()
    rows = jobs.model_score(spark, tables_dir(TABLES)).toPandas()
    objects = rows.groupby(["folder", "file_id", "object_id"])[["ground_truth", "y_pred"]].mean().gt(0.5).reset_index()
    listed = read_recordings(spark, tables_dir(TABLES)).select("folder", "file_id", "site", "camera").toPandas()
    objects = objects.merge(listed, how="left", on=["folder", "file_id"])
    for dimension, found in got.groupby("dimension"):
        assert found.n_objects.sum() == len(objects)
        for row in found.itertuples():
            own = objects[objects[dimension].isna() if row.value is None else objects[dimension] == row.value]
            hits, missed = (own.ground_truth & own.y_pred).sum(), (own.ground_truth & ~own.y_pred).sum()
            false = (~own.ground_truth & own.y_pred).sum()
            assert (row.found, row.missed, row.false_alarms, row.n_files) == (hits, missed, false, own[["folder", "file_id"]].drop_duplicates().shape[0])
            assert math.isnan(row.recall) if hits + missed == 0 else row.recall == pytest.approx(hits / (hits + missed))
    assert set(got.dimension) == {"folder", "site", "camera"}


def test_backtest_of_the_serving_version_matches_its_report(spark, workspace):
    got = reviews.version_backtest(spark, tables_dir(TABLES)).toPandas()
    months = got.groupby("version").apply(lambda g: sorted(zip(g.month.astype(str), g.n_names)), include_groups=False)
    assert all(m == months.iloc[0] for m in months)
    assert len(months) == jobs.model_versions(spark, tables_dir(TABLES)).count()
    report = jobs.file_count_error(spark, tables_dir(TABLES)).toPandas()
    production = jobs.model_versions(spark, tables_dir(TABLES)).where("alias = 'production'").first().version
    own = got[got.version == production]
    assert own.n_names.sum() == len(report)
    assert (own.mean_diff * own.n_names).sum() == pytest.approx(report["diff"].abs().sum())


def test_drift_quartiles_keep_their_rank_bound(spark, workspace):
    got = reviews.model_drift_quantiles(spark, tables_dir(TABLES)).toPandas()
    rows = counted_unscaled_features(scan_recordings(read_detections(spark, tables_dir(TABLES)))).toPandas()

    def near(value: float, values: pd.Series, q: float) -> bool:
        """Whether the value's ranks come within one percent of the wanted one."""
        low, high = (values < value).mean(), (values <= value).mean()
        return low - 0.01 - 1 / len(values) <= q <= high + 0.01 + 1 / len(values)

    history = rows[rows.folder == "history"]
    for row in got.itertuples():
        own = rows[(rows.folder == "pending") & (rows.file_id == row.file_id)][row.feature].dropna()
        assert row.n_values == len(own)
        assert not len(own) or near(row.median, own, 0.5)
        assert near(row.history_q75, history[row.feature].dropna(), 0.75)
        assert row.drifted == (row.median < row.history_q25 or row.median > row.history_q75)
    assert len(got) == got.file_id.nunique() * len(FEATURES)
    assert (got.groupby("file_id").drifted.transform("sum") == got.n_drifted).all()


def test_numbering_follows_the_order_across_partitions(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 < 9, "hot").otherwise("other").alias("file_id"), (F.col("id") * 7919 % 5000).alias("row_seq")
    )
    got = number_rows(rows, ["file_id", "row_seq"]).orderBy("neg_index").collect()
    assert [r.neg_index for r in got] == list(range(5000))
    keys = [(r.file_id, r.row_seq) for r in got]
    assert keys == sorted(keys)


def test_stem_count_estimate_corrects_by_history(spark, workspace):
    got = reviews.stem_count_estimate(spark, tables_dir(TABLES)).toPandas().set_index("name")
    counts = jobs.file_counts(spark, tables_dir(TABLES)).toPandas().astype({"y": float, "y_pred": float})
    past = counts[counts.folder == "history"]
    ratios = (past.y / past.y_pred)[past.y_pred > 0]
    factors = {"n_stems": past.y.sum() / past.y_pred.sum(), "low": ratios.quantile(0.05), "high": ratios.quantile(0.95)}
    detected = counts[counts.folder == "pending"].set_index("name").y_pred
    names = set(jobs.csv_folder_scan(spark, tables_dir(TABLES), "pending").toPandas().name)
    assert set(got.index) == names and got.index.is_unique
    for name, row in got.iterrows():
        assert row.n_detected == detected.get(name, 0.0)
        for column, factor in factors.items():
            assert math.isclose(row[column], row.n_detected * factor, abs_tol=1e-9)
