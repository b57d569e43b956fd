"""Stored results follow their input: removed files and runs go, names stay text."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stemtally.plans import jobs

from conftest import tables_dir

DETECTIONS = (
    "file_id string, folder string, row_seq long, object_id long, centroids_x double, centroids_y double, "
    "aspect_ratio double, area double, frames long, scores double, counted string, ground_truth string"
)
RECORDINGS = (
    "path string, folder string, file_id string, site string, camera string, landed_at timestamp, "
    "modified_at timestamp, size_bytes long, header string"
)


def write_tables(spark, root, files: list[tuple[str, str, int]]) -> str:
    """Tables with ``(folder, file_id, n_rows)`` recordings."""
    day = dt.datetime(2026, 3, 1)
    rows = [
        (name, folder, i, 9007199254740993, 1.0, 2.0, 1.0, 4.0, i, 0.5, "True", "1")
        for folder, name, n in files for i in range(n)
    ]
    listing = [(f"{folder}/{name}", folder, name, None, None, day, day, 10, "h") for folder, name, _ in files]
    spark.createDataFrame(rows, DETECTIONS).write.mode("overwrite").parquet(os.path.join(root, "detections.parquet"))
    spark.createDataFrame(listing, RECORDINGS).write.mode("overwrite").parquet(os.path.join(root, "recordings.parquet"))
    return str(root)


def test_archive_keeps_oddly_named_history(spark, workspace, tmp_path):
    tables = write_tables(
        spark, tmp_path,
        [("history", "a.csv", 2), ("history", "old.txt", 3), ("pending", "a.csv", 4), ("pending", "new.txt", 5)],
    )
    found = jobs.archive_upsert(spark, tables).groupBy("file_id", "source").count().collect()
    assert sorted(map(tuple, found)) == [("a.csv", "pending", 4), ("old.txt", "history", 3)]


def test_archive_follows_changed_tables(spark, workspace, tmp_path):
    files = [("history", "a.csv", 2), ("history", "b.csv", 3), ("pending", "c.csv", 4)]
    tables = write_tables(spark, tmp_path, files)
    assert jobs.archive_upsert(spark, tables).count() == 9
    stored = os.path.join(jobs.job_folder(spark, tables, "archive_upsert"), "history", "rows")
    first = sorted(os.listdir(stored))
    assert jobs.archive_upsert(spark, tables).count() == 9
    assert sorted(os.listdir(stored)) == first
    spark.catalog.clearCache()
    write_tables(spark, tmp_path, [files[0], ("pending", "b.csv", 1), ("pending", "d.csv", 5)])
    found = jobs.archive_upsert(spark, tables).groupBy("file_id", "source").count().collect()
    assert sorted(map(tuple, found)) == [("a.csv", "history", 2), ("b.csv", "pending", 1), ("d.csv", "pending", 5)]


def test_removed_files_leave_the_typed_table(spark, workspace, tmp_path):
    tables = write_tables(spark, tmp_path, [("history", "a.csv", 2), ("pending", "b.csv", 3)])
    assert jobs.typed_detections(spark, tables).count() == 5
    assert jobs.label_quarantine(spark, tables).count() == 0  # every label is known
    spark.catalog.clearCache()
    write_tables(spark, tmp_path, [("history", "a.csv", 2)])
    assert jobs.typed_detections(spark, tables).count() == 2


def test_each_baseline_adds_a_record(spark, workspace):
    tables = tables_dir("sf0.001")
    jobs.baseline_registration(spark, tables)
    for _ in range(2):
        jobs.baseline_registration(spark, tables, run_id="again")
    metrics = os.path.join(jobs.job_folder(spark, tables, "baseline_registration"), "metrics")
    records = spark.read.parquet(metrics).collect()
    files = jobs.csv_folder_scan(spark, tables, "history").select("file_id").distinct().count()
    assert len(records) == 2 and "again" in {r.run_id for r in records}
    assert {r.n_files for r in records} == {files}
