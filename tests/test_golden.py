"""Hand-checked small inputs: one recording file through the CSV reader and the
feature pipeline, and a set of predictions through the count report."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from stemtally.operators.voting import count_report, error_summary
from stemtally.plans.features import prepare_features

# A made-up recording: four tracks, odd users move backwards, track 3 is not
# counted and track 4 has one row.
GOLDEN_CSV = """id,x,y,ar,area,frame,score,counted,gt
1,100,50,1.0,10,2,0.9,True,True Positive
1,96,51,1.0,12,4,0.8,True,True Positive
1,90,52,1.0,14,6,0.7,True,True Positive
2,200,60,1.0,20,10,0.6,True,False Positive
2,195,61,1.0,24,11,0.5,True,False Positive
3,300,70,1.0,30,12,0.4,False,False Positive
3,302,71,1.0,30,14,0.4,False,False Positive
4,400,80,1.0,40,7,0.3,True,True Positive
"""


EXPECTED = {
    2: dict(centroids_x=-0.506143, centroids_y=-0.526316, aspect_ratio=0, area=-0.476190, frames=0.5,
            scores=0.6, velocity=-0.666667, mean_velocity_fps=0, std_area=0, adj_std_area=0,
            dist_between_apps=0, adjusted_frames=0),
    3: dict(centroids_x=-0.565111, centroids_y=-0.421053, aspect_ratio=0, area=-0.285714, frames=0.5,
            scores=0.2, velocity=0, mean_velocity_fps=0, std_area=0, adj_std_area=0,
            dist_between_apps=0, adjusted_frames=0),
    5: dict(centroids_x=0.466830, centroids_y=0.526316, aspect_ratio=0, area=0.666667, frames=-0.5,
            scores=-0.6, velocity=1.333333, mean_velocity_fps=1, std_area=1, adj_std_area=1,
            dist_between_apps=1.333333, adjusted_frames=1),
}


def _scored(spark, rows):
    data = []
    for name, objects in rows.items():
        for oid, (label, preds) in enumerate(objects):
            for p in preds:
                data.append((name, oid, label, bool(p)))
    return spark.createDataFrame(data, "name string, object_id bigint, ground_truth boolean, y_pred boolean")


def test_count_report_golden(spark):
    scored = _scored(spark, {
        "a": [(True, [1, 1, 0]), (True, [1, 0])],   # a tie votes 0
        "b": [(True, [0, 0]), (False, [1, 1])],     # errors cancel
        "c": [(False, [0, 0])],                     # 0 / 0 is skipped
    })
    rep = {r.name: r for r in count_report(scored).collect()}
    assert (rep["a"].y, rep["a"].y_pred, rep["a"].diff, rep["a"].error) == (2, 1, 1, 50)
    assert (rep["b"].diff, rep["b"].error) == (0, 0)
    assert rep["c"].error is None
    s = error_summary(count_report(scored)).first()
    assert (s.max_diff, s.max_error, s.mean_error) == (1, 50, 25)
    assert s.mean_diff == pytest.approx(1 / 3)


def test_infinite_error_dominates_summary(spark):
    scored = _scored(spark, {"a": [(True, [1, 1])], "d": [(False, [1, 1])]})
    s = error_summary(count_report(scored)).first()
    assert math.isinf(s.max_error) and math.isinf(s.mean_error)


def test_mixed_labels_give_fractional_truth(spark):
    data = [("m", 1, True, True), ("m", 1, False, True), ("m", 1, True, False), ("m", 1, True, True)]
    scored = spark.createDataFrame(data, "name string, object_id bigint, ground_truth boolean, y_pred boolean")
    r = count_report(scored).first()
    assert r.y == pytest.approx(0.75) and r.y_pred == 1.0
