"""Edge cases of the scan, the flags, the features and the decisions, on small
rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stemtally.functions.expressions import counted_flag, label_flag, recording_name
from stemtally.operators.sampling import ClassMissingError, balance_classes
from stemtally.plans.features import prepare_features
from stemtally.plans.lifecycle import promote_decision, retrain_decision
from stemtally.sources.scan import scan_recordings

COLS = ("folder string, file_id string, row_seq bigint, object_id bigint, centroids_x double, "
        "centroids_y double, aspect_ratio double, area double, frames bigint, scores double, "
        "counted string, ground_truth string")


def _rows(spark, data):
    return scan_recordings(spark.createDataFrame(data, COLS))


def _line(folder, file_id, seq, oid, x, frame, counted="True", gt="True Positive", area=10.0, score=0.5):
    return (folder, file_id, seq, oid, x, 50.0 + seq, 1.0 + (seq % 3) / 10, area + seq, frame, score + seq / 100, counted, gt)


def test_flags(spark):
    df = spark.createDataFrame(
        [("True",), (" True",), ("1.0",), ("FALSE",), (None,), ("",), ("true",), ("0",)], "c string")
    assert [r[0] for r in df.select(counted_flag("c")).collect()] == [True, True, True, False, False, False, True, False]
    gt = spark.createDataFrame(
        [("False Positive",), ("0",), ("0.0",), ("false positive",), ("False Positive ",), (None,), ("",),
         ("True Positve",), ("1",)], "g string")
    assert [r[0] for r in gt.select(label_flag("g")).collect()] == [False, False, False, True, True, True, True, True, True]


def test_names(spark):
    df = spark.createDataFrame([("x.1.csv",), ("my run+1.csv",), ("Hang_süd.csv",), ("plain",)], "f string")
    assert [r[0] for r in df.select(recording_name("f")).collect()] == ["x", "my run+1", "Hang_süd", "plain"]


def test_scan_skips_misnamed_and_nan_is_null(spark):
    data = [
        ("pending", "a.csv", 1, 1, float("nan"), 1, "True", "True Positive"),
        ("pending", "B.CSV", 1, 1, 1.0, 1, "True", "True Positive"),
        ("pending", "rejected/c.csv", 1, 1, 1.0, 1, "True", "True Positive"),
        ("pending", "d.txt", 1, 1, 1.0, 1, "True", "True Positive"),
    ]
    df = spark.createDataFrame(
        [(f, n, s, o, x, 1.0, 1.0, 1.0, fr, 0.5, c, g) for f, n, s, o, x, fr, c, g in data], COLS)
    got = scan_recordings(df).collect()
    assert [r.file_id for r in got] == ["a.csv"] and got[0].centroids_x is None


def test_repeated_frame_gives_no_velocity_and_row_drops(spark):
    data = [
        _line("pending", "r.csv", 1, 1, 100.0, 1),
        _line("pending", "r.csv", 2, 1, 110.0, 2),
        _line("pending", "r.csv", 3, 1, 110.0, 2),   # written twice: repeated frame
        _line("pending", "r.csv", 4, 1, 130.0, 4),
        _line("pending", "r.csv", 5, 2, 300.0, 3),
        _line("pending", "r.csv", 6, 2, 310.0, 5),
    ]
    got = {r.row_seq for r in prepare_features(_rows(spark, data)).collect()}
    assert got == {2, 4, 6}


def test_files_are_independent(spark):
    one = [_line("pending", "one.csv", s, 1 + s % 3, 5.0 * s + (s % 2), s * 2) for s in range(1, 13)]
    two = [_line("pending", "two.csv", s, 1 + s % 2, -3.0 * s, s * 3, area=40.0) for s in range(1, 9)]
    alone = prepare_features(_rows(spark, one)).orderBy("row_seq").collect()
    together = prepare_features(_rows(spark, one + two)).where(F.col("file_id") == "one.csv").orderBy("row_seq").collect()
    assert alone == together


def test_no_counted_rows_give_no_rows(spark):
    data = [_line("pending", "n.csv", s, 1, float(s), s, counted="False") for s in range(1, 5)]
    assert prepare_features(_rows(spark, data)).count() == 0


def test_balance_needs_both_classes(spark):
    rows = spark.createDataFrame(
        [("f.csv", 1, "f", 1, True, *[0.0] * 12)],
        "file_id string, row_seq bigint, name string, object_id bigint, ground_truth boolean, "
        + ", ".join(f"{c} double" for c in ("centroids_x", "centroids_y", "aspect_ratio", "area", "frames",
                                              "scores", "velocity", "mean_velocity_fps", "std_area",
                                              "adj_std_area", "dist_between_apps", "adjusted_frames")))
    with pytest.raises(ClassMissingError):
        balance_classes(rows)


def test_balance_counts_and_partitioning(spark):
    feats = ("centroids_x", "centroids_y", "aspect_ratio", "area", "frames", "scores", "velocity",
             "mean_velocity_fps", "std_area", "adj_std_area", "dist_between_apps", "adjusted_frames")
    data = [(f"f{i % 3}.csv", i, "f", i % 5, i % 4 != 0, *[float(i)] * 12) for i in range(1, 41)]
    schema = ("file_id string, row_seq bigint, name string, object_id bigint, ground_truth boolean, "
              + ", ".join(f"{c} double" for c in feats))
    rows = spark.createDataFrame(data, schema)
    a = balance_classes(rows)
    b = balance_classes(rows.repartition(7))
    counts = {r.ground_truth: r["count"] for r in a.groupBy("ground_truth").count().collect()}
    assert counts == {True: 30, False: 30}
    key = ["file_id", "row_seq", "draw_id"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


@pytest.mark.parametrize("err,due", [(10.0, False), (9.99, False), (10.01, True), (None, True),
                                     (float("nan"), True), (float("inf"), True)])
def test_retrain_rule(err, due):
    assert retrain_decision(err) is due


@pytest.mark.parametrize("new,old,promote", [(5.0, 5.0, False), (4.0, 5.0, True), (None, 5.0, False),
                                             (5.0, float("inf"), True), (float("inf"), float("inf"), False),
                                             (float("nan"), 5.0, False)])
def test_promotion_rule(new, old, promote):
    assert promote_decision(new, old) is promote
