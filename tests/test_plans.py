"""Plan shape: the detection rows cross the network once.

With broadcast joins ruled out, as they are when both sides are large, the
per-track table must join back onto the velocity rows without a second
exchange of the rows.
"""

from __future__ import annotations

import pytest

from stemtally.config import FEATURES
from stemtally.operators import scaling
from stemtally.plans import jobs
from stemtally.plans.features import counted_unscaled_features, feature_quartiles, prepare_features, scaled_features
from stemtally.sources.scan import scan_recordings
from stemtally.sources.tables import read_detections

from conftest import tables_dir


def test_track_join_keeps_rows_in_place(spark, workspace):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        rows = scan_recordings(read_detections(spark, tables_dir("sf0.001")))
        u = counted_unscaled_features(rows)
        u.collect()
        final = u._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # The last join's row side reads the checkpointed rows directly: the line
    # following the join is the per-row projection, not an exchange.
    lines = [ln.strip() for ln in final.splitlines()]
    join_at = next(i for i, ln in enumerate(lines) if "SortMergeJoin" in ln)
    row_side = lines[join_at + 1 : join_at + 4]
    assert not any("Exchange" in ln or "ShuffleQueryStage" in ln for ln in row_side), "\n".join(lines[:12])


@pytest.mark.parametrize("job", [jobs.csv_folder_scan, jobs.positional_schema, jobs.counted_filter, jobs.label_normalize, jobs.union_all])
def test_scans_move_no_rows(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_whole_files_are_prepared_in_one_pass(spark):
    rows = scan_recordings(read_detections(spark, tables_dir("sf0.001")))
    for job in (prepare_features, feature_quartiles):
        plan = job(rows)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
        assert "SortMergeJoin" not in plan


def test_large_files_give_the_same_features(spark, monkeypatch):
    rows = scan_recordings(read_detections(spark, tables_dir("sf0.001")))
    key = ["folder", "file_id", "row_seq"]
    whole = prepare_features(rows).toPandas().sort_values(key)
    monkeypatch.setattr(scaling, "WHOLE_ROWS", 100)  # the smallest files stay whole
    spread = prepare_features(rows).toPandas().sort_values(key)
    columns = [*key, "name", "object_id", "ground_truth"]
    assert len(whole) and whole[columns].values.tolist() == spread[columns].values.tolist()
    assert whole[list(FEATURES)].to_numpy() == pytest.approx(spread[list(FEATURES)].to_numpy(), abs=1e-9)


def test_whole_files_take_one_window(spark):
    rows = scan_recordings(read_detections(spark, tables_dir("sf0.001")))
    for job in (prepare_features, feature_quartiles):
        assert job(rows)._jdf.queryExecution().executedPlan().toString().count("Window [") == 1


def test_missing_values_in_whole_files(spark, workspace, monkeypatch):
    """Made-up tracks: equal areas, no areas, no frames, one row, none counted."""
    def row(track, i):
        area = {1: 0.1, 2: None}.get(track, 3.0 + i * i * track)
        frame = None if track == 3 else 10 * track + i
        counted = "false" if track == 5 or i == 1 else "True"
        return ("history", "a.csv", "a", 10 * track + i, track, 7.0 - i * track, 1.0, 0.5, area, frame, 0.9, counted, "1")

    rows = spark.createDataFrame(
        [row(track, i) for track in range(1, 9) for i in range(1 if track == 4 else 5)],
        "folder string, file_id string, name string, row_seq long, object_id long, centroids_x double, centroids_y double, "
        "aspect_ratio double, area double, frames long, scores double, counted string, ground_truth string",
    )
    whole = scaled_features(rows).orderBy("row_seq").collect()
    monkeypatch.setattr(scaling, "WHOLE_ROWS", 0)
    spread = scaled_features(rows).orderBy("row_seq").collect()
    assert len(whole) == len(spread) == 6 * 4 + 1
    for a, b in zip(whole, spread):
        assert a.asDict() == {k: v if v is None or isinstance(v, (str, bool)) else pytest.approx(v, abs=1e-9) for k, v in b.asDict().items()}


def test_merged_rows_move_once_after_the_merge(spark):
    plan = jobs.prepare_features(spark, tables_dir("sf0.001"), "merged")._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Union")[0].count("Exchange hashpartitioning") == 1
