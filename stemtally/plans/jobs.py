"""Runnable jobs over a deployment's tables folder.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the landed
``detections``, ``recordings``, ``model_versions`` and ``metric_runs``
tables. Jobs return a DataFrame (lazy unless the job must act, e.g. to branch
or to write). Jobs that keep state (metrics, reports, registry, history,
models) write it under the session's working folder (see
``stemtally.session``), in a sub-folder per job and tables folder, so reruns
are idempotent.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemtally.config import (
    ALIAS_CHALLENGER, ALIAS_PRODUCTION, DEFAULT_AS_OF, FEATURES, HISTORY, MIN_FILES, PENDING,
    RAW_FIELDS, RUN_BASELINE, RUN_MONITORING, RUN_RETRAINING,
)
from stemtally.functions.expressions import (
    counted_flag, is_recording_name, label_flag, label_is_known, skip_reason,
)
from stemtally.operators.sampling import balance_classes, class_weights
from stemtally.operators.scaling import approx_quartile_table, minmax_scale
from stemtally.operators.sets import MERGED_COLUMNS, merge_training_set, union_folders
from stemtally.operators.tracks import (
    TRACK_KEY, appearance_gaps, file_directions, mixed_label_tracks as mixed_tracks,
    repeated_frames, track_summary, track_table, with_raw_velocity, with_track_statistics,
)
from stemtally.operators.voting import count_errors, count_report, error_summary as summarize
from stemtally.operators.voting import name_counts, object_votes
from stemtally.plans import lifecycle as lc
from stemtally.operators.materialize import materialized
from stemtally.plans.evaluation import evaluate, with_summary_columns
from stemtally.plans.features import (
    counted_unscaled_features, feature_quartiles, incomplete_rows, prepare_features as features_of,
    scaled_features,
)
from stemtally.plans.registry import Registry, by_alias, latest_version, scorer_for, version_row
from stemtally.plans.sinks import (
    latest_record_per_run, metric_record, write_by_file, write_metrics, write_partitions, write_run_rows,
)
from stemtally.session import REGISTRY_CONF, workspace
from stemtally.sources import fs
from stemtally.sources.scan import positional, scan_recordings
from stemtally.sources.tables import (
    read_detections, read_metric_runs, read_model_versions, read_recordings,
)

NINE = list(RAW_FIELDS)

# Version of the on-disk layout of the job folders.
LAYOUT = "v4"


def job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Working folder of one job over one tables folder."""
    tag = hashlib.md5(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return workspace(spark, "jobs", LAYOUT, job, tag)


def _scan(spark, d, folder=None) -> DataFrame:
    return scan_recordings(read_detections(spark, d), folder)


def shared_registry(spark: SparkSession, tables_dir: str) -> Registry | None:
    """The registry that the session names for all jobs, if it names one."""
    folder = spark.conf.get(REGISTRY_CONF, None)
    return Registry(spark, folder, read_model_versions(spark, tables_dir)) if folder else None


def _registry(spark, d, root) -> Registry:
    own = Registry(spark, os.path.join(root, "registry"), read_model_versions(spark, d))
    return shared_registry(spark, d) or own


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the shared registry, otherwise those of the tables folder."""
    shared = shared_registry(spark, tables_dir)
    return shared.versions() if shared else read_model_versions(spark, tables_dir)


def _production(spark, d) -> tuple:
    row = by_alias(model_versions(spark, d), ALIAS_PRODUCTION)
    return row, scorer_for(spark, row)


def _one_row(spark, row: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([row], schema)


# ------------------------------------------------------------------ scans


def csv_folder_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rows of every recording (*.csv directly in its folder), typed by position,
    tagged with folder, file and recording name."""
    return _scan(spark, tables_dir, folder)


def positional_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows of both folders with the nine fields named and typed by
    position, whatever the header says."""
    return positional(read_detections(spark, tables_dir))


def source_name_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recording file with its name (the file name up to its first dot)."""
    return _scan(spark, tables_dir).select("folder", "file_id", "name").distinct()


def counted_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the tracker's counting logic counted."""
    rows = csv_folder_scan(spark, tables_dir)
    return rows.where(counted_flag("counted")).select("folder", "file_id", "row_seq", "object_id")


def label_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned row's label text and its boolean reading."""
    rows = csv_folder_scan(spark, tables_dir)
    return rows.select(
        "folder", "file_id", "row_seq", F.col("ground_truth").alias("raw"),
        label_flag("ground_truth").alias("ground_truth"),
    )


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both folders' recording rows stacked, a name present in both appearing twice."""
    h = csv_folder_scan(spark, tables_dir, HISTORY)
    p = csv_folder_scan(spark, tables_dir, PENDING)
    return union_folders(h, p).select("folder", "file_id", "row_seq", *NINE)


def typed_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared typed detection table, stored by folder and file: counted and
    label parsed to booleans."""
    rows = csv_folder_scan(spark, tables_dir)
    typed = rows.select(
        "folder", "file_id", "name", "row_seq", "object_id", "centroids_x", "centroids_y",
        "aspect_ratio", "area", "frames", "scores",
        counted_flag("counted").alias("counted"), label_flag("ground_truth").alias("ground_truth"),
    )
    path = os.path.join(job_folder(spark, tables_dir, "typed_detections"), "typed")
    write_by_file(typed, path, ["folder"], whole=True)
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def ignored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files the recording scan skips, with the reason and their row count."""
    rec = read_recordings(spark, tables_dir)
    skipped = rec.where(~is_recording_name("file_id")).select(
        "path", "folder", "file_id", skip_reason("file_id").alias("reason"),
    )
    counts = (
        read_detections(spark, tables_dir)
        .join(skipped.select("folder", "file_id"), ["folder", "file_id"], "left_semi")
        .groupBy("folder", "file_id")
        .agg(F.count_distinct("row_seq").alias("n_rows"))
    )
    return skipped.join(counts, ["folder", "file_id"], "left").select(
        "path", "folder", "file_id", "reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def label_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose label text is none of the known spellings, set aside in a side table."""
    rows = csv_folder_scan(spark, tables_dir)
    q = rows.where(~label_is_known("ground_truth")).select(
        "folder", "file_id", "row_seq", "object_id", F.col("ground_truth").alias("raw")
    )
    path = os.path.join(job_folder(spark, tables_dir, "label_quarantine"), "quarantine")
    write_partitions(q, path, ["folder"], whole=True)
    return spark.read.schema(q.schema).parquet(path).select(*q.columns)


# ------------------------------------------------------------------ track statistics


def track_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw horizontal velocity of each row since the previous row of its track."""
    v = with_raw_velocity(_scan(spark, tables_dir))
    return v.select("folder", "file_id", "row_seq", "object_id", "velocity")


def direction_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocities negated in files whose mean velocity is negative."""
    v = materialized(with_raw_velocity(_scan(spark, tables_dir)))
    d = file_directions(track_summary(v)).select("folder", "file_id", "flipped")
    out = v.join(d, ["folder", "file_id"], "left")
    vel = F.when(F.col("flipped"), -F.col("velocity")).otherwise(F.col("velocity"))
    return out.select("folder", "file_id", "row_seq", vel.alias("velocity"), "flipped")


def file_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, non-null velocities, mean raw velocity and the flip decision."""
    return file_directions(track_summary(with_raw_velocity(_scan(spark, tables_dir))))


def _tracks(spark, d) -> DataFrame:
    return track_table(_scan(spark, d))


def track_frame_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: its rows and its span (last minus first frame number)."""
    return _tracks(spark, tables_dir).select(*TRACK_KEY, "n_rows", "span")


def track_first_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: the smallest frame number."""
    return _tracks(spark, tables_dir).select(*TRACK_KEY, "first_frame")


def track_mean_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: mean direction-corrected velocity."""
    return _tracks(spark, tables_dir).select(*TRACK_KEY, "mean_velocity_fps")


def track_area_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: sample standard deviation of the box area."""
    return _tracks(spark, tables_dir).select(*TRACK_KEY, "std_area")


def span_adjusted_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: area standard deviation per frame of span."""
    return _tracks(spark, tables_dir).select(*TRACK_KEY, "adj_std_area")


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: every unscaled statistic behind the features, and its label share."""
    return _tracks(spark, tables_dir)


def group_stat_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its own track's statistics attached."""
    t = with_track_statistics(_scan(spark, tables_dir))
    return t.select(
        "folder", "file_id", "row_seq", "object_id", "span", "first_frame",
        "mean_velocity_fps", "std_area", "adj_std_area",
    )


def appearance_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted track: frames since the previous counted track of its file appeared."""
    tracks = _tracks(spark, tables_dir).where(F.col("n_counted") > 0).select(*TRACK_KEY, "first_frame")
    return appearance_gaps(tracks)


def repeated_frame_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating the previous frame number of their track."""
    return repeated_frames(_scan(spark, tables_dir))


def mixed_label_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with both true and false labels."""
    return mixed_tracks(csv_folder_scan(spark, tables_dir))


# ------------------------------------------------------------------ scaling and features


def grouped_minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted rows' track mean velocity scaled to [0, 1] per file."""
    t = with_track_statistics(_scan(spark, tables_dir)).where(counted_flag("counted"))
    s = minmax_scale(t, "mean_velocity_fps", ("folder", "file_id"), "normalized_speed")
    return s.select("folder", "file_id", "row_seq", "normalized_speed")


def speed_adjusted_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted rows' span weighted by the normalized speed."""
    u = counted_unscaled_features(_scan(spark, tables_dir))
    return u.select("folder", "file_id", "row_seq", "adjusted_frames")


def grouped_robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted rows' 12 features robust-scaled per file, before the drop."""
    s = scaled_features(_scan(spark, tables_dir))
    return s.select("folder", "file_id", "row_seq", *FEATURES)


def file_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file robust-scaler fit of each feature."""
    return feature_quartiles(_scan(spark, tables_dir))


def approx_file_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based per-file quartiles of each feature, bounded memory per file."""
    u = counted_unscaled_features(_scan(spark, tables_dir))
    return approx_quartile_table(u, FEATURES, ("folder", "file_id"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted, scaled rows dropped for a missing feature, with the first one missing."""
    return incomplete_rows(_scan(spark, tables_dir))


def prepare_features(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The scaled 12-feature rows of one folder ('history', 'pending'), of the
    merged training set ('merged'), or of both folders (default)."""
    if folder == "merged":
        return lc.merged_features(read_detections(spark, tables_dir))
    return features_of(_scan(spark, tables_dir, folder))


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with keys and label apart and the features in the production
    model's registered order."""
    prod, _ = _production(spark, tables_dir)
    order = list(prod["features"])
    f = prepare_features(spark, tables_dir)
    return f.select("folder", "file_id", "row_seq", "name", "object_id", "ground_truth", *order)


def feature_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered input position of the production model against the
    prepared features: present as a double in that place, and its missing count."""
    prod, _ = _production(spark, tables_dir)
    listed = list(prod["features"])
    f = prepare_features(spark, tables_dir)
    feature_cols = [c for c in f.columns if c in FEATURES]
    types = dict(f.dtypes)
    present = [
        i < len(feature_cols) and feature_cols[i] == name and types.get(name) == "double"
        for i, name in enumerate(listed)
    ]
    missing_aggs = [
        F.sum((F.col(n).isNull() | F.isnan(n)).cast("long")).alias(n) if n in types else F.lit(None).alias(n)
        for n in listed
    ]
    missing = f.agg(*missing_aggs).first().asDict()
    rows = [
        {"position": i + 1, "feature": n, "present": present[i], "n_missing": int(missing[n] or 0)}
        for i, n in enumerate(listed)
    ]
    return spark.createDataFrame(rows, "position int, feature string, present boolean, n_missing bigint")


def true_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated objects per folder and name, from the unbalanced feature rows."""
    f = prepare_features(spark, tables_dir)
    objs = f.groupBy("folder", "name", "object_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("ground_truth").cast("double")).alias("y")
    )
    return objs.groupBy("folder", "name").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("n_rows").alias("n_rows"), F.sum("y").alias("y")
    )


# ------------------------------------------------------------------ scoring and reports


def _scored(spark, d) -> DataFrame:
    _, scorer = _production(spark, d)
    return scorer(prepare_features(spark, d))


def model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production model predictions for every feature row of both folders."""
    return _scored(spark, tables_dir).select(
        "folder", "file_id", "row_seq", "name", "object_id", "ground_truth", "y_pred"
    )


def object_majority_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: rows, positive rows and the strict-majority vote."""
    v = object_votes(_scored(spark, tables_dir), ["folder"])
    return v.select("folder", "name", "object_id", "n_rows", "n_positive", "y_pred")


def object_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: mean label and voted prediction."""
    v = object_votes(_scored(spark, tables_dir), ["folder"])
    return v.select("folder", "name", "object_id", "y", F.col("y_pred").cast("double").alias("y_pred"))


def file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and predicted object counts per folder and name."""
    return name_counts(object_votes(_scored(spark, tables_dir), ["folder"]), ["folder"])


def file_count_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting difference and percentage error per folder and name."""
    c = name_counts(object_votes(_scored(spark, tables_dir), ["folder"]), ["folder"])
    return count_errors(c).select("folder", "name", "y", "y_pred", "diff", "error")


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: max and mean absolute difference and percentage error."""
    report = count_report(_scored(spark, tables_dir), ["folder"])
    return summarize(report, ["folder"]).select(
        "folder", "n_names", "max_diff", "mean_diff", "max_error", "mean_error"
    )


# ------------------------------------------------------------------ sampling


def training_set_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus pending, a pending file replacing its history namesake whole."""
    merged = merge_training_set(_scan(spark, tables_dir, [HISTORY, PENDING]))
    return merged.select(*MERGED_COLUMNS)


def _merged_features(spark, d) -> DataFrame:
    return lc.merged_features(read_detections(spark, d))


def balance_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balanced training rows: positives once, negatives redrawn to the same count."""
    return balance_classes(_merged_features(spark, tables_dir))


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class of the unbalanced training rows: count and balancing weight."""
    return class_weights(_merged_features(spark, tables_dir))


def model_input_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input example stored with a new model: the first balanced row."""
    return lc.input_example(balance_classes(_merged_features(spark, tables_dir)))


# ------------------------------------------------------------------ evaluation jobs


def _report_schema_cols(df: DataFrame) -> DataFrame:
    return df.select("name", "y", "y_pred", "diff", "error")


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production model's per-name count report on the pending folder, over
    balanced rows."""
    _, scorer = _production(spark, tables_dir)
    ev = evaluate(prepare_features(spark, tables_dir, PENDING), scorer)
    return _report_schema_cols(ev.report)


def evaluate_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row summary of the production model's pending report."""
    _, scorer = _production(spark, tables_dir)
    return evaluate(prepare_features(spark, tables_dir, PENDING), scorer).summary


def offline_metrics_check(spark: SparkSession, tables_dir: str, folder: str = PENDING) -> DataFrame:
    """Stand-alone check of the highest-numbered version on one folder: the
    report with its max and mean error on every row."""
    row = latest_version(model_versions(spark, tables_dir))
    features = prepare_features(spark, tables_dir, folder)
    if features.isEmpty():
        return spark.createDataFrame(
            [], "name string, y double, y_pred double, diff double, error double, "
                "max_error double, mean_error double")
    ev = evaluate(features, scorer_for(spark, row))
    return with_summary_columns(_report_schema_cols(ev.report))


def baseline_registration(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Score version 1 on history and record its error in the metrics table.

    Each call adds a record; one that repeats a ``run_id`` replaces that run's."""
    root = job_folder(spark, tables_dir, "baseline_registration")
    row = version_row(read_model_versions(spark, tables_dir), 1)
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    ev = evaluate(prepare_features(spark, tables_dir, HISTORY), scorer_for(spark, row))
    fig = ev.figures()
    n_files = _scan(spark, tables_dir, HISTORY).select("file_id").distinct().count()
    rec = metric_record(
        spark, run_id=run_id or uuid.uuid4().hex, run_name=RUN_BASELINE, model_version=1, started_at=started,
        logged_at=datetime.now(timezone.utc).replace(tzinfo=None), status="FINISHED",
        mean_error=fig["mean_error"], max_error=fig["max_error"], mean_diff=fig["mean_diff"],
        max_diff=fig["max_diff"], n_files=n_files,
    )
    write_metrics(rec, os.path.join(root, "metrics"))
    return _one_row(spark, {
        "run_name": RUN_BASELINE, "model_version": 1, "n_names": int(fig["n_names"]),
        "mean_error": fig["mean_error"], "max_error": fig["max_error"],
        "mean_diff": fig["mean_diff"], "max_diff": fig["max_diff"],
    }, "run_name string, model_version bigint, n_names bigint, mean_error double, "
       "max_error double, mean_diff double, max_diff double")


def report_sink(
    spark: SparkSession, tables_dir: str, run_id: str = "report", run_name: str = RUN_MONITORING
) -> DataFrame:
    """Store the production model's pending report under a run id; a rewrite
    replaces only that run's rows."""
    prod, scorer = _production(spark, tables_dir)
    ev = evaluate(prepare_features(spark, tables_dir, PENDING), scorer)
    rows = _report_schema_cols(ev.report).select(
        F.lit(run_id).alias("run_id"), F.lit(run_name).alias("run_name"),
        F.lit(int(prod["version"])).cast("bigint").alias("model_version"), "*",
    )
    path = os.path.join(job_folder(spark, tables_dir, "report_sink"), "reports")
    stored = write_run_rows(rows, path)
    return stored.where(F.col("run_id") == run_id).select(
        "run_id", "run_name", "model_version", "name", "y", "y_pred", "diff", "error"
    )


# ------------------------------------------------------------------ metrics


def metrics_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged record written into a metrics table stored by run id, one
    record per run (a retry replaces its earlier record)."""
    path = os.path.join(job_folder(spark, tables_dir, "metrics_sink"), "metrics")
    return write_metrics(read_metric_runs(spark, tables_dir), path, into_empty=True)


def retrain_due_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retraining rule replayed over the kept monitoring records."""
    kept = latest_record_per_run(read_metric_runs(spark, tables_dir))
    return lc.replay_retraining(kept)


# ------------------------------------------------------------------ file sets and gates


def batch_ready_gate(spark: SparkSession, tables_dir: str, min_files: int = MIN_FILES) -> DataFrame:
    """Pending recording count and whether a cycle may proceed."""
    return lc.batch_gate(read_recordings(spark, tables_dir), min_files)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending recordings not already in history with the same modification time."""
    return lc.still_pending(read_recordings(spark, tables_dir))


def cycle_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pending files a cycle at ``as_of`` works on, with their row counts."""
    return lc.cycle_snapshot(read_recordings(spark, tables_dir), read_detections(spark, tables_dir), as_of)


def monitor_batch(spark: SparkSession, tables_dir: str, min_files: int = MIN_FILES) -> DataFrame:
    """Gate on the pending count, evaluate production on the pending folder, and
    decide whether retraining is due; logs a monitoring record when ready."""
    root = job_folder(spark, tables_dir, "monitor_batch")
    state = lc.CycleState(spark, root, _registry(spark, tables_dir, root))
    n_files = int(lc.batch_gate(read_recordings(spark, tables_dir), min_files).first()["n_files"])
    run_id = lc.run_id_for(os.path.abspath(tables_dir), RUN_MONITORING)
    pending_rows = _scan(spark, tables_dir, PENDING)
    out = lc.monitor(state, pending_rows, n_files, run_id, min_files)
    return _one_row(spark, out, "n_files bigint, ready boolean, model_version bigint, "
                                "mean_error double, max_error double, retrain boolean")


# ------------------------------------------------------------------ comparison


def _balanced_training_rows(spark, d) -> DataFrame:
    return materialized(balance_classes(_merged_features(spark, d)))


def _champion_challenger_rows(spark, d, coded: bool) -> tuple:
    versions = model_versions(spark, d)
    champ, chall = by_alias(versions, ALIAS_PRODUCTION), by_alias(versions, ALIAS_CHALLENGER)
    b = _balanced_training_rows(spark, d)
    cs, hs = scorer_for(spark, champ), scorer_for(spark, chall)
    if coded:
        again = materialized(balance_classes(b, order=("file_id", "row_seq", "draw_id")))
        champion = evaluate(again, cs, balance=False)
        challenger = evaluate(b, hs, balance=False)
    else:
        champion, challenger = lc.compare_on_rows(b, cs, hs)
    comp = lc.Comparison(int(champ["version"]), int(chall["version"]), champion, challenger).decide()
    return comp


def _comparison_row(spark, comp) -> DataFrame:
    return _one_row(spark, {
        "champion_version": comp.champion_version, "challenger_version": comp.challenger_version,
        "champion_mean_error": comp.champion_mean_error,
        "challenger_mean_error": comp.challenger_mean_error, "promote": comp.promote,
    }, "champion_version bigint, challenger_version bigint, champion_mean_error double, "
       "challenger_mean_error double, promote boolean")


def champion_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production and challenger on the same balanced training rows; the
    challenger takes the production alias only when strictly better."""
    root = job_folder(spark, tables_dir, "champion_challenger")
    comp = _champion_challenger_rows(spark, tables_dir, coded=False)
    if comp.promote:
        _registry(spark, tables_dir, root).set_alias(ALIAS_PRODUCTION, comp.challenger_version)
    return _comparison_row(spark, comp)


def champion_challenger_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison with the champion's rows balanced a second time."""
    return _comparison_row(spark, _champion_challenger_rows(spark, tables_dir, coded=True))


def per_file_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, both models' counts and errors on the same balanced rows."""
    comp = _champion_challenger_rows(spark, tables_dir, coded=False)
    return lc.model_comparison_by_name(comp.champion, comp.challenger)


# ------------------------------------------------------------------ training


def _train(spark, d, job: str, n_trees: int | None = None) -> tuple:
    root = job_folder(spark, d, job)
    run_id = lc.run_id_for(os.path.abspath(d), job)
    training = lc.train_model(_merged_features(spark, d), os.path.join(root, "models", run_id), n_trees)
    registry = _registry(spark, d, root)
    version = registry.register(
        "stem_filter", run_id, training.model_path, training.settings["n_trees"],
        training.settings["max_depth"], training.settings["features"],
    )
    return training, version


def forest_train(spark: SparkSession, tables_dir: str, n_trees: int | None = None) -> DataFrame:
    """Fit, save and register the forest on the balanced training rows, and
    report its settings and training accuracy."""
    training, _ = _train(spark, tables_dir, "forest_train", n_trees)
    acc = training.scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y_pred") == F.col("ground_truth")).cast("double")).alias("a")
    ).first()
    s = training.settings
    return _one_row(spark, {
        "n_trees": s["n_trees"], "max_depth": s["max_depth"], "features": s["features"],
        "n_rows": int(acc["n"]), "train_accuracy": float(acc["a"]),
    }, "n_trees bigint, max_depth bigint, features array<string>, n_rows bigint, train_accuracy double")


def train_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new forest on history plus pending, with its in-sample per-name report."""
    training, _ = _train(spark, tables_dir, "train_and_report")
    return _report_schema_cols(training.evaluation.report)


# ------------------------------------------------------------------ archive and feature store


def _history_store(spark, root):
    from stemtally.plans.archive import FileStore
    return FileStore(spark, os.path.join(root, "history"))


def _archive(spark, root: str, history_rows: DataFrame, history_listing: DataFrame,
             moved_rows: DataFrame, moved_listing: DataFrame, afresh: bool = False):
    """Upsert moved files into the history store. The store's files are kept, or,
    on first use and with ``afresh``, the listed history files."""
    from stemtally.plans.archive import delivery_id
    store = _history_store(spark, root)

    def deliveries(listing: DataFrame, folder: str) -> DataFrame:
        delivery = delivery_id(F.lit(folder), "file_id", "size_bytes", "landed_at", "modified_at")
        return listing.select("file_id", delivery.alias("delivery"), "landed_at", "modified_at", "size_bytes")

    current = None if afresh else store.listing()
    moved = deliveries(moved_listing, PENDING)
    held = deliveries(history_listing, HISTORY) if current is None else current.drop("write")
    kept = held.join(moved.select("file_id"), "file_id", "left_anti")
    rows = moved_rows.join(moved.select("file_id", "delivery"), "file_id", "inner")
    if current is None:
        rows = rows.unionByName(history_rows.join(kept.select("file_id", "delivery"), "file_id", "inner"))
    store.replace(rows, kept.unionByName(moved))
    return store


def archive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the pending recordings into history, each replacing whole any history
    file of the same name; pending keeps only the misnamed files, and the file
    listing moves with them."""
    root = job_folder(spark, tables_dir, "archive_upsert")
    rec = read_recordings(spark, tables_dir)
    # Only pending files are picked by name; history keeps whatever it holds.
    landed = positional(read_detections(spark, tables_dir).where(F.col("folder") == HISTORY))
    hist_rows = landed.withColumn("source", F.lit(HISTORY))
    pend_rows = csv_folder_scan(spark, tables_dir, PENDING).withColumn("source", F.lit(PENDING))
    hist_listing = rec.where(F.col("folder") == HISTORY)
    moved_listing = lc.pending_listing(rec)
    cols = ["file_id", "row_seq", "source", *NINE]
    store = _archive(spark, root, hist_rows.select(*cols), hist_listing,
                     pend_rows.select(*cols), moved_listing, afresh=True)
    # The listing of both folders after the move, kept beside the store.
    moved_names = moved_listing.select("file_id", F.lit(True).alias("_moved"))
    listing = (
        rec.join(moved_names, "file_id", "left")
        .where(~((F.col("folder") == HISTORY) & F.col("_moved").isNotNull()))
        .withColumn("folder", F.when(F.col("_moved") & (F.col("folder") == PENDING), F.lit(HISTORY))
                    .otherwise(F.col("folder")))
        .withColumn("path", F.concat_ws("/", "folder", "file_id"))
        .drop("_moved")
    )
    materialized(listing).write.mode("overwrite").parquet(os.path.join(root, "recordings"))
    left = positional(read_detections(spark, tables_dir).where(F.col("folder") == PENDING))
    left = left.where(~is_recording_name("file_id"))
    left.write.mode("overwrite").parquet(os.path.join(root, "pending"))
    return store.rows().select(*cols)


def feature_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a per-file feature table, recomputing only files whose path, size or
    modification time changed, and replacing a changed file's rows whole."""
    from stemtally.plans.archive import FileStore, delivery_id
    root = job_folder(spark, tables_dir, "feature_store_upsert")
    store = FileStore(spark, os.path.join(root, "features"), ("folder",))
    rec = read_recordings(spark, tables_dir).where(is_recording_name("file_id"))
    listing = rec.select(
        "folder", "file_id", delivery_id("path", "size_bytes", "modified_at").alias("delivery"),
    )
    current = store.listing()
    changed = listing if current is None else listing.join(
        current.select("folder", "file_id", "delivery"), ["folder", "file_id", "delivery"], "left_anti"
    )
    if current is None or not changed.isEmpty():
        det = read_detections(spark, tables_dir).join(
            changed.select("folder", "file_id"), ["folder", "file_id"], "left_semi"
        )
        rows = features_of(scan_recordings(det)).join(
            changed.select("folder", "file_id", "delivery"), ["folder", "file_id"], "inner"
        )
        store.replace(rows, listing)
    out = store.rows()
    return out.select("folder", "file_id", "name", "row_seq", "object_id", "ground_truth", *FEATURES)


def approx_track_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder and name: exact row count and a sketch estimate of the number
    of distinct objects (HyperLogLog++, about 1 % relative error)."""
    rows = csv_folder_scan(spark, tables_dir)
    return rows.groupBy("folder", "name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("object_id", 0.01).cast("double").alias("approx_objects"),
    )


# ------------------------------------------------------------------ the scheduled cycle

CYCLE_SCHEMA = (
    "n_files bigint, ready boolean, monitor_mean_error double, retrain boolean, "
    "challenger_mean_error double, champion_mean_error double, promote boolean"
)


CYCLE_SCHEMA_COLUMNS = [c.split()[0] for c in CYCLE_SCHEMA.split(", ")]
DECISION_SCHEMA = CYCLE_SCHEMA + ", production_version bigint, as_of string, cycle_id string"


def _stored_decision(spark, path: str, cycle_id: str) -> dict | None:
    if not fs.has_table(spark, path):
        return None
    found = spark.read.schema(DECISION_SCHEMA).parquet(path).where(F.col("cycle_id") == cycle_id).first()
    return found.asDict() if found else None


def _cycle_files(spark, root: str, rec: DataFrame, det: DataFrame, as_of: str) -> DataFrame:
    """The pending files of a cycle, without those that an earlier promotion moved."""
    files = lc.cycle_snapshot(rec, det, as_of)
    archived = _history_store(spark, root).listing()
    if archived is not None:
        files = files.join(archived.select("file_id", "landed_at"), ["file_id", "landed_at"], "left_anti")
    return materialized(files)


def _rows_of_files(det: DataFrame, files: DataFrame) -> DataFrame:
    return scan_recordings(det, PENDING).join(files.select("file_id"), "file_id", "left_semi")


def _decide_cycle(
    spark, tables_dir: str, root: str, as_of: str, cycle_id: str, history: DataFrame | None, n_trees: int | None
) -> dict:
    """Gate, monitor, log, retrain and compare. Everything written here is stored
    under run ids of the cycle, so doing it again gives the same state."""
    registry = _registry(spark, tables_dir, root)
    state = lc.CycleState(spark, root, registry)
    det, rec = read_detections(spark, tables_dir), read_recordings(spark, tables_dir)
    files = _cycle_files(spark, root, rec, det, as_of)
    n_files = files.count()
    pending_rows = _rows_of_files(det, files)
    production = registry.production()
    out = dict.fromkeys(CYCLE_SCHEMA_COLUMNS)
    mon = lc.monitor(state, pending_rows, n_files, lc.run_id_for(cycle_id, RUN_MONITORING))
    out.update(n_files=n_files, ready=mon["ready"], monitor_mean_error=mon["mean_error"], retrain=mon["retrain"],
               promote=False, production_version=int(production["version"]), as_of=as_of, cycle_id=cycle_id)
    if not mon["retrain"]:
        return out
    if history is None:
        stored = _history_store(spark, root).rows()
        history = (
            stored.where(is_recording_name("file_id")).withColumn("folder", F.lit(HISTORY))
            .withColumn("name", F.substring_index("file_id", ".", 1))
            if stored is not None else scan_recordings(det, HISTORY)
        )
    cols = ["folder", "file_id", "name", "row_seq", *NINE]
    merged = merge_training_set(history.select(*cols).unionByName(pending_rows.select(*cols)))
    run_id = lc.run_id_for(cycle_id, RUN_RETRAINING)
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    training = lc.train_model(features_of(merged.drop("source")), state.model_path(run_id), n_trees)
    figures = training.evaluation.figures()
    state.log(run_id, RUN_RETRAINING, figures, None, n_files, started)
    settings = training.settings
    version = registry.register("stem_filter", run_id, training.model_path, settings["n_trees"],
                                settings["max_depth"], settings["features"])
    champion = evaluate(training.balanced, scorer_for(spark, production, root), balance=False)
    out["challenger_mean_error"] = figures["mean_error"]
    out["champion_mean_error"] = champion.figures()["mean_error"]
    out["promote"] = lc.promote_decision(out["challenger_mean_error"], out["champion_mean_error"])
    if out["promote"]:
        out["production_version"] = version
    return out


def _promote(spark, tables_dir: str, root: str, as_of: str, version: int) -> None:
    """Serve the new version and move the cycle's files into history."""
    _registry(spark, tables_dir, root).set_alias(ALIAS_PRODUCTION, version)
    det, rec = read_detections(spark, tables_dir), read_recordings(spark, tables_dir)
    files = _cycle_files(spark, root, rec, det, as_of)
    if files.isEmpty():  # moved by an attempt that failed later
        return
    cols = ["file_id", "row_seq", "source", *NINE]
    history = positional(det.where(F.col("folder") == HISTORY)).withColumn("source", F.lit(HISTORY))
    moved = _rows_of_files(det, files).withColumn("source", F.lit(PENDING))
    _archive(
        spark, root, history.select(*cols), rec.where(F.col("folder") == HISTORY), moved.select(*cols),
        lc.pending_listing(rec).join(files.select("file_id"), "file_id", "left_semi"),
    )


def run_cycle(
    spark: SparkSession, tables_dir: str, root: str, as_of: str, history: DataFrame | None = None,
    n_trees: int | None = None,
) -> dict:
    """One cycle at ``as_of``: gate, monitor, log, retrain, compare, promote and
    archive, exiting early where a check fails.

    Only pending files landed at or before ``as_of`` take part. The decision is
    stored before it takes effect, under an id made of the time and the listed
    files. A retry reads it and finishes what is left to do; once that is done,
    it changes nothing. ``history`` defaults to the history folder of the tables
    (or the archive once a promotion moved files).
    """
    decisions, finished = os.path.join(root, "decisions"), os.path.join(root, "finished")
    listed = lc.listing_digest(read_recordings(spark, tables_dir), as_of)
    cycle_id = lc.run_id_for(os.path.abspath(tables_dir), "cycle", as_of, listed)
    out = _stored_decision(spark, decisions, cycle_id)
    if out is None:
        out = _decide_cycle(spark, tables_dir, root, as_of, cycle_id, history, n_trees)
        write_partitions(spark.createDataFrame([out], DECISION_SCHEMA), decisions, ["cycle_id"])
    if out["promote"] and _stored_decision(spark, finished, cycle_id) is None:
        _promote(spark, tables_dir, root, as_of, out["production_version"])
        write_partitions(spark.createDataFrame([out], DECISION_SCHEMA), finished, ["cycle_id"])
    return out


def retrain_cycle(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled cycle at ``as_of`` (default 2026-12-20 02:00), as one row."""
    root = job_folder(spark, tables_dir, "retrain_cycle")
    out = run_cycle(spark, tables_dir, root, as_of)
    return _one_row(spark, out, CYCLE_SCHEMA)


def daily_cycle_replay(spark: SparkSession, tables_dir: str, hour: int = 2) -> DataFrame:
    """Replay the daily cycle at ``hour``:00 over the landing period, carrying the
    production model, the pending set and the history from each day's decision
    to the next. One row per day. A day without new files that follows a day
    without promotion has the same inputs, so it repeats that day's decision."""
    root = job_folder(spark, tables_dir, "daily_cycle_replay")
    # The first cycle that sees a file: the next hour:00 at or after its landing.
    late = F.col("landed_at") - F.expr(f"INTERVAL {hour} HOURS") - F.expr("INTERVAL 1 MICROSECOND")
    landing = lc.pending_listing(read_recordings(spark, tables_dir)).select(F.date_add(late.cast("date"), 1).alias("day"))
    busy = {row["day"] for row in landing.distinct().collect()}
    rows: list[dict] = []
    for i in range((max(busy) - min(busy)).days + 1 if busy else 0):
        day = min(busy) + timedelta(days=i)
        as_of = f"{day} {hour:02d}:00:00"
        if day in busy or rows[-1]["promote"]:
            rows.append(run_cycle(spark, tables_dir, root, as_of))
        else:
            rows.append({**rows[-1], "as_of": as_of})
    columns = ["as_of", *CYCLE_SCHEMA_COLUMNS, "production_version"]
    return spark.createDataFrame(rows, DECISION_SCHEMA).select(*columns)
