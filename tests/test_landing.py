"""The landing stream: restarts, files delivered again, skipped names, tied times.

The recordings are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stemtally.plans import jobs
from stemtally.plans.features import prepare_features
from stemtally.streaming import jobs as streaming
from stemtally.streaming import landing

from conftest import tables_dir
from test_state import _recording, _write_csv


def deliver(folder, name: str, rows: int, at: int, shift: float = 0.0) -> None:
    _write_csv(folder / name, _recording(rows, shift))
    os.utime(folder / name, (at, at))


@pytest.fixture()
def folder(tmp_path):
    made = tmp_path / "landing"
    (made / "rejected").mkdir(parents=True)
    return made


def stream_of(spark, folder, tmp_path, files_per_batch: int = 2) -> landing.LandingStream:
    return landing.LandingStream(spark, landing.FolderLanding(spark, str(folder)), str(tmp_path / "state"), files_per_batch)


def rows_per_file(rows) -> dict[str, int]:
    return dict(Counter(row.file_id for row in rows.collect()))


def test_a_file_delivered_again_replaces_its_rows_after_a_restart(spark, folder, tmp_path):
    for k in range(3):
        deliver(folder, f"rec +{k}.csv", 12 + k, 1_700_000_000 + k)
    assert rows_per_file(landing.ingest(stream_of(spark, folder, tmp_path))) == {f"rec +{k}.csv": 12 + k for k in range(3)}
    deliver(folder, "rec +1.csv", 5, 1_700_000_100)
    deliver(folder, "rec +2.csv", 0, 1_700_000_100)
    deliver(folder, "old.csv", 7, 1_500_000_000)  # dated long before the others
    again = landing.ingest(stream_of(spark, folder, tmp_path))
    assert rows_per_file(again) == {"rec +0.csv": 12, "rec +1.csv": 5, "old.csv": 7}
    assert rows_per_file(landing.ingest(stream_of(spark, folder, tmp_path))) == rows_per_file(again)
    assert stream_of(spark, folder, tmp_path).files("rows").count() == 4


def test_many_deliveries_come_in_few_batches(spark, folder, tmp_path):
    for k in range(16):
        deliver(folder, f"{k}.csv", 1, 1_700_000_000 + k)
    stream = stream_of(spark, folder, tmp_path, files_per_batch=1)
    stream.announce()
    announced = spark.read.parquet(stream.announced)
    assert announced.count() == 16 and len(announced.inputFiles()) == 5


def test_skipped_names_are_reported(spark, folder, tmp_path):
    deliver(folder, "a.csv", 3, 1_700_000_000)
    deliver(folder, "b.CSV", 4, 1_700_000_000)
    deliver(folder, "rejected/c.csv", 5, 1_700_000_000)
    stream = stream_of(spark, folder, tmp_path)
    assert rows_per_file(landing.ingest(stream)) == {"a.csv": 3}
    found = {(row.path, row.file_id, row.reason, row.n_rows) for row in stream.skipped().collect()}
    assert found == {("pending/b.CSV", "b.CSV", "extension", 4), ("pending/rejected/c.csv", "rejected/c.csv", "subfolder", 5)}


def test_tied_landing_times_share_their_count(spark, folder, tmp_path):
    for k, at in enumerate((5, 5, 5, 9, 1)):
        deliver(folder, f"{k}.csv", 1, 1_700_000_000 + at)
    found = landing.count_pending(stream_of(spark, folder, tmp_path), min_files=4).collect()
    assert {row.path: (row.n_pending, row.ready) for row in found} == {
        "pending/4.csv": (1, False), "pending/3.csv": (5, True), **{f"pending/{k}.csv": (4, True) for k in range(3)}
    }


def test_streams_over_tables_agree_with_the_batch_jobs(spark, workspace):
    tables = tables_dir("sf0.001")
    got = streaming.landing_stream_ingest(spark, tables).drop("landed_at")
    wanted = jobs.typed_detections(spark, tables).where(F.col("folder") == "pending")
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.select(*got.columns).collect()))
    counts = streaming.streaming_pending_count(spark, tables).collect()
    assert max(row.n_pending for row in counts) == jobs.batch_ready_gate(spark, tables).first().n_files == len(counts)
    monitored, batch = streaming.incremental_monitor(spark, tables).first(), jobs.monitor_batch(spark, tables).first()
    assert (monitored.n_files, monitored.ready, monitored.retrain) == (batch.n_files, batch.ready, batch.retrain)
    assert monitored.mean_error == pytest.approx(batch.mean_error)


def test_live_report_counts_current_copies(spark, workspace):
    tables = tables_dir("sf0.001")
    got = {row.name: row for row in streaming.live_count_report(spark, tables).collect()}
    listed = jobs.read_recordings(spark, tables).where("file_id like '%.csv' and file_id not like '%/%'").collect()
    current = {}
    for row in sorted(listed, key=lambda r: (r.landed_at, r.folder == "pending")):
        current[row.file_id] = row.folder
    scored = jobs.model_score(spark, tables).toPandas()
    scored = scored[[current.get(f) == folder for f, folder in zip(scored.file_id, scored.folder)]]
    objects = scored.groupby(["name", "object_id"])[["ground_truth", "y_pred"]].mean().reset_index()
    assert {name: row.n_files for name, row in got.items()} == Counter(f.split(".")[0] for f in current)
    for name, row in got.items():
        own = objects[objects.name == name]
        assert (row.n_objects, row.y_pred) == (len(own), (own.y_pred > 0.5).sum())
        assert row.y == pytest.approx(own.ground_truth.sum()) and row["diff"] == pytest.approx(row.y - row.y_pred)
