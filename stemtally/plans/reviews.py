"""Jobs that review how models do on recordings, and that put one to use.

Like ``stemtally.plans.jobs``, each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemtally.config import ALIAS_PRODUCTION, FEATURES, HISTORY, PENDING, RAW_FIELDS
from stemtally.functions.expressions import is_recording_name, recording_name, scale_divisor
from stemtally.operators.materialize import materialized
from stemtally.operators.overlap import doubled_tracks
from stemtally.operators.scaling import approx_quartile_table
from stemtally.operators.voting import count_report, error_summary, object_votes
from stemtally.plans import jobs
from stemtally.plans.features import counted_unscaled_features
from stemtally.plans.registry import by_alias, scorer_for
from stemtally.sources.csv_folder import write_recording_files
from stemtally.sources.scan import scan_recordings
from stemtally.sources.tables import read_detections, read_recordings


def clean_recordings(spark: SparkSession, tables_dir: str, folder: str = PENDING) -> DataFrame:
    """The rows of one folder whose object the production model takes for real.

    Objects without a vote (one-row tracks, tracks never counted) go too. Labels
    are not needed. The recordings are also written as CSV files under their own
    names, each run into a new folder below the job's.
    """
    scorer = scorer_for(spark, by_alias(jobs.model_versions(spark, tables_dir), ALIAS_PRODUCTION))
    votes = materialized(object_votes(scorer(jobs.prepare_features(spark, tables_dir, folder))))
    real = votes.where("y_pred = 1").select("name", "object_id")
    rows = jobs.csv_folder_scan(spark, tables_dir, folder)
    kept = materialized(rows.join(real, ["name", "object_id"], "left_semi").select("file_id", "row_seq", *RAW_FIELDS))
    written = os.path.join(jobs.job_folder(spark, tables_dir, "clean_recordings"), f"{folder}-{uuid.uuid4().hex}")
    write_recording_files(kept, written)
    return kept


def miscount_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that the production model finds, misses and falsely reports, by
    folder, site and camera. A counting error hides misses that false alarms
    make up for; these figures don't."""

    def most(flag: str):
        return F.count_if(F.col(flag)) * 2 > F.count(F.lit(1))

    objects = jobs.model_score(spark, tables_dir).groupBy("folder", "file_id", "object_id").agg(
        most("ground_truth").alias("real"), most("y_pred").alias("predicted")
    )
    files = objects.groupBy("folder", "file_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(F.expr("real and predicted")).alias("found"),
        F.count_if(F.expr("real and not predicted")).alias("missed"),
        F.count_if(F.expr("predicted and not real")).alias("false_alarms"),
    )
    listed = read_recordings(spark, tables_dir).groupBy("folder", "file_id").agg(
        F.min("site").alias("site"), F.min("camera").alias("camera")
    )
    sides = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("folder", "site", "camera")
    ]))
    counts = ("n_objects", "found", "missed", "false_alarms")
    return (
        files.join(listed, ["folder", "file_id"], "left").select(sides.alias("side"), *counts)
        .groupBy("side.dimension", "side.value")
        .agg(F.count(F.lit(1)).alias("n_files"), *[F.sum(c).alias(c) for c in counts])
        .withColumn("precision", F.try_divide("found", F.col("found") + F.col("false_alarms")))
        .withColumn("recall", F.try_divide("found", F.col("found") + F.col("missed")))
    )


def version_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting errors of every registered version by landing month: how models
    age, and which one to fall back on. All versions score the rows in one pass."""
    rows = jobs.prepare_features(spark, tables_dir)
    versions = jobs.model_versions(spark, tables_dir).collect()
    for version in versions:
        rows = scorer_for(spark, version)(rows).withColumnRenamed("y_pred", f"y_pred_{version['version']}")
    by_version = F.explode(F.array(*[
        F.struct(F.lit(v["version"]).alias("version"), F.col(f"y_pred_{v['version']}").alias("y_pred")) for v in versions
    ]))
    scored = rows.select("folder", "name", "object_id", "ground_truth", by_version.alias("by")).select("*", "by.*")
    landed = read_recordings(spark, tables_dir).where(is_recording_name("file_id")).groupBy(
        "folder", recording_name("file_id").alias("name")
    ).agg(F.trunc(F.min("landed_at").cast("date"), "month").alias("month"))
    report = count_report(scored, ["version", "folder"]).join(landed, ["folder", "name"], "left")
    return error_summary(report, ["version", "month"]).select(
        "version", "month", "n_names", "mean_diff", "mean_error", "max_error"
    )


def model_drift_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate feature quartiles of each pending recording beside those of all
    history. A median outside history's middle half counts as drift."""
    rows = materialized(counted_unscaled_features(scan_recordings(read_detections(spark, tables_dir))))
    now = approx_quartile_table(rows.where(F.col("folder") == PENDING), FEATURES, ["file_id"])
    past = approx_quartile_table(rows.where(F.col("folder") == HISTORY), FEATURES, []).select(
        "feature", *[F.col(q).alias(f"history_{q}") for q in ("q25", "median", "q75")]
    )
    shift = (F.col("median") - F.col("history_median")) / scale_divisor(F.col("history_q75") - F.col("history_q25"))
    outside = (F.col("median") < F.col("history_q25")) | (F.col("median") > F.col("history_q75"))
    return (
        now.join(past, "feature")
        .withColumn("shift", shift)
        .withColumn("drifted", F.coalesce(outside, F.lit(False)))
        # Twelve rows per file.
        .withColumn("n_drifted", F.count_if(F.col("drifted")).over(Window.partitionBy("file_id")))
        .select("file_id", *[c for c in now.columns if c != "file_id"], *past.columns[1:], "shift", "drifted", "n_drifted")
    )


def double_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tracks that follow one stem at the same time, which inflates a
    recording's count, and whether both were counted."""
    return doubled_tracks(scan_recordings(read_detections(spark, tables_dir)))


def stem_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stems each pending recording really shows, with a likely range.

    The production model's count is corrected by what it missed or made up on all
    history; ``low`` and ``high`` are what it would be in the recordings at the 5th
    and 95th percentile. Labels of pending recordings play no part.
    """
    counts = materialized(jobs.file_counts(spark, tables_dir))
    ratio = F.when(F.col("y_pred") > 0, F.col("y") / F.col("y_pred"))
    # One value per recording of history, equal ones counted together.
    factors = counts.where(F.col("folder") == HISTORY).agg(
        F.when(F.sum("y_pred") > 0, F.sum("y") / F.sum("y_pred")).alias("n_stems"),
        F.percentile(ratio, 0.05).alias("low"), F.percentile(ratio, 0.95).alias("high"),
    )
    detected = counts.where(F.col("folder") == PENDING).select("name", F.col("y_pred").cast("double"))
    names = scan_recordings(read_detections(spark, tables_dir), PENDING).select("name").distinct()
    n_detected = F.coalesce("y_pred", F.lit(0.0))
    return (
        names.join(detected, "name", "left")
        .crossJoin(F.broadcast(factors))  # one row
        .select("name", n_detected.alias("n_detected"), *[(n_detected * F.col(x)).alias(x) for x in factors.columns])
    )
