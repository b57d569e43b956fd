"""The monitoring and retraining cycle.

gate (enough pending files?) -> monitor (production model on the pending
set; retrain when mean error is above the threshold) -> retrain (a new forest
on history plus the pending set) -> compare (champion and challenger on the
same balanced rows) -> promote and archive (only when the challenger is
strictly better). Each step is a Spark job; the driver only branches on
one-row results.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemtally.config import (
    ALIAS_PRODUCTION, ERROR_THRESHOLD, FEATURES, FOREST_DEPTH, FOREST_TREES, HISTORY, MIN_FILES, PENDING,
    RUN_MONITORING, RUN_RETRAINING, SEED,
)
from stemtally.functions.expressions import is_recording_name, retrain_due, strictly_lower
from stemtally.operators.model import dealt_evenly, fit_forest, forest_pipeline, forest_settings
from stemtally.operators.sampling import BALANCED_COLUMNS, balance_classes
from stemtally.operators.sets import merge_training_set
from stemtally.operators.voting import count_report, error_summary
from stemtally.plans.evaluation import Evaluation, evaluate
from stemtally.plans.features import prepare_features
from stemtally.plans.registry import Registry, scorer_for
from stemtally.plans.sinks import metric_record, write_metrics
from stemtally.sources.scan import scan_recordings

# ---------------------------------------------------------------- file sets


def pending_listing(recordings: DataFrame) -> DataFrame:
    """Listing rows of the pending recordings (*.csv directly in the folder)."""
    return recordings.where((F.col("folder") == PENDING) & is_recording_name("file_id"))


def batch_gate(recordings: DataFrame, min_files: int = MIN_FILES) -> DataFrame:
    """One row: n_files pending recordings (header-only ones included), ready."""
    return pending_listing(recordings).agg(F.count(F.lit(1)).alias("n_files")).withColumn(
        "ready", F.col("n_files") >= F.lit(min_files)
    )


def cycle_snapshot(recordings: DataFrame, detections: DataFrame, as_of: str) -> DataFrame:
    """The pending files a cycle works on: landed at or before ``as_of``, with
    their row counts (0 for a header-only file). A file landing later waits."""
    files = pending_listing(recordings).where(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    counts = (
        detections.where(F.col("folder") == PENDING)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return files.join(counts, "file_id", "left").select(
        "path", "file_id", "landed_at", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def listing_digest(recordings: DataFrame, as_of: str) -> str:
    """A digest of the files a cycle at ``as_of`` can see: history, and what has
    landed in pending by then, with sizes and times."""
    seen = (F.col("folder") == HISTORY) | (F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    one = F.xxhash64("path", "size_bytes", "landed_at", "modified_at").cast("decimal(38,0)")
    return str(recordings.where(seen).agg(F.sum(one)).first()[0])


def still_pending(recordings: DataFrame) -> DataFrame:
    """Pending recordings not yet in history under the same name and modification
    time (two nulls equal); ``redelivery`` marks a name that history already has."""
    pending = pending_listing(recordings)
    hist = recordings.where(F.col("folder") == HISTORY).select(
        F.col("file_id").alias("h_file_id"), F.col("modified_at").alias("h_modified_at")
    )
    same = pending.join(
        hist,
        (pending.file_id == hist.h_file_id) & pending.modified_at.eqNullSafe(hist.h_modified_at),
        "left_anti",
    )
    names = hist.select(F.col("h_file_id").alias("file_id")).distinct().withColumn("redelivery", F.lit(True))
    return same.join(names, "file_id", "left").select(
        "path", "file_id", "landed_at", "modified_at",
        F.coalesce(F.col("redelivery"), F.lit(False)).alias("redelivery"),
    )


# ---------------------------------------------------------------- decisions


def retrain_decision(mean_error: float | None, threshold: float = ERROR_THRESHOLD) -> bool:
    """Retraining is due unless the mean error is a number <= threshold."""
    if mean_error is None or mean_error != mean_error:
        return True
    return not (mean_error <= threshold)


def promote_decision(new: float | None, old: float | None) -> bool:
    """Promote only when both errors are numbers and new is strictly lower."""
    if new is None or old is None or new != new or old != old:
        return False
    return new < old


def replay_retraining(records: DataFrame, threshold: float = ERROR_THRESHOLD) -> DataFrame:
    """The retraining rule applied to logged monitoring records."""
    return records.where(F.col("run_name") == RUN_MONITORING).select(
        "run_id", "model_version", "started_at", "mean_error",
        retrain_due(F.col("mean_error"), threshold).alias("retrain_due"),
    )


# ---------------------------------------------------------------- comparison


@dataclass
class Comparison:
    champion_version: int
    challenger_version: int | None
    champion: Evaluation
    challenger: Evaluation
    champion_mean_error: float | None = None
    challenger_mean_error: float | None = None
    promote: bool = False

    def decide(self) -> "Comparison":
        self.champion_mean_error = self.champion.figures()["mean_error"]
        self.challenger_mean_error = self.challenger.figures()["mean_error"]
        self.promote = promote_decision(self.challenger_mean_error, self.champion_mean_error)
        return self


def compare_on_rows(balanced: DataFrame, champion, challenger) -> tuple[Evaluation, Evaluation]:
    """Score both models on the same (already balanced) rows and report each.

    Both scorings read the same persisted rows; the two reports run as one
    grouped aggregation keyed by model.
    """
    a = champion(balanced).withColumn("model", F.lit("champion"))
    b = challenger(balanced).withColumn("model", F.lit("challenger"))
    cols = ["model", "name", "object_id", "ground_truth", "y_pred"]
    report = count_report(a.select(*cols).unionByName(b.select(*cols)), ["model"])
    summary = error_summary(report, ["model"])

    def part(df, m):
        return df.where(F.col("model") == m).drop("model")

    return (
        Evaluation(part(report, "champion"), part(summary, "champion")),
        Evaluation(part(report, "challenger"), part(summary, "challenger")),
    )


def model_comparison_by_name(champion: Evaluation, challenger: Evaluation) -> DataFrame:
    """Per name: y, both predicted counts and errors, and the winner."""
    a = champion.report.select(
        "name", "y", F.col("y_pred").alias("champion_y_pred"), F.col("error").alias("champion_error")
    )
    b = challenger.report.select(
        "name", F.col("y_pred").alias("challenger_y_pred"), F.col("error").alias("challenger_error")
    )
    j = a.join(b, "name", "full_outer")
    ch_better = strictly_lower(F.col("challenger_error"), F.col("champion_error"))
    cp_better = strictly_lower(F.col("champion_error"), F.col("challenger_error"))
    winner = F.when(ch_better, "challenger").when(cp_better, "champion").otherwise("tie")
    return j.select(
        "name", "y", "champion_y_pred", "challenger_y_pred", "champion_error", "challenger_error",
        winner.alias("winner"),
    )


# ---------------------------------------------------------------- training


@dataclass
class Training:
    balanced: DataFrame
    scored: DataFrame
    scorer: object
    evaluation: Evaluation
    example: DataFrame
    model_path: str
    settings: dict = field(default_factory=dict)


def input_example(balanced: DataFrame) -> DataFrame:
    """The first balanced row (the negative with draw_id 0), 12 features only."""
    return balanced.where(F.col("draw_id") == 0).select(*FEATURES)


def training_folder(model_path: str) -> str:
    """Where what a model was trained on is kept: tables balanced, scored, report, summary and example."""
    return f"{model_path.rstrip('/')}.training"


def train_model(
    features: DataFrame, model_path: str, n_trees: int | None = None, seed: int = SEED, max_depth: int = FOREST_DEPTH
) -> Training:
    """Balance the training rows, fit the forest, save it, and report its
    in-sample counting error (there is no holdout). The balanced rows, their predictions,
    the report with its summary, and the example row are stored beside the model."""
    spark, folder = features.sparkSession, training_folder(model_path)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    balanced = stored(dealt_evenly(balance_classes(features, seed=seed)), "balanced")
    pipeline = forest_pipeline(n_trees=n_trees or FOREST_TREES, max_depth=max_depth)
    scorer = fit_forest(balanced, pipeline)
    scorer.save(model_path)
    scored = stored(scorer(balanced).select("name", "object_id", "ground_truth", "y_pred"), "scored")
    report = stored(count_report(scored), "report")
    return Training(
        balanced=balanced, scored=scored, scorer=scorer, evaluation=Evaluation(report, stored(error_summary(report), "summary")),
        example=stored(input_example(balanced), "example"), model_path=model_path, settings=forest_settings(scorer),
    )


def merged_features(detections: DataFrame) -> DataFrame:
    """Feature rows of history plus the pending batch, a pending file replacing
    whole the history file of the same name."""
    merged = merge_training_set(scan_recordings(detections, [HISTORY, PENDING]))
    return prepare_features(merged.drop("source"))


# ---------------------------------------------------------------- the cycle


def run_id_for(*parts: str) -> str:
    return hashlib.md5("|".join(parts).encode()).hexdigest()


@dataclass
class CycleState:
    """Where a deployment keeps its cycle state: registry, metrics, models."""

    spark: SparkSession
    root: str
    registry: Registry

    @property
    def metrics_path(self) -> str:
        return os.path.join(self.root, "metrics")

    @property
    def decisions_path(self) -> str:
        return os.path.join(self.root, "decisions")

    def model_path(self, run_id: str) -> str:
        return os.path.join(self.root, "models", run_id)

    def log(self, run_id: str, run_name: str, figures: dict, model_version, n_files: int, started) -> None:
        rec = metric_record(
            self.spark, run_id=run_id, run_name=run_name, model_version=model_version,
            started_at=started, logged_at=datetime.now(timezone.utc).replace(tzinfo=None),
            status="FINISHED", mean_error=figures.get("mean_error"), max_error=figures.get("max_error"),
            mean_diff=figures.get("mean_diff"), max_diff=figures.get("max_diff"), n_files=n_files,
        )
        write_metrics(rec, self.metrics_path)


def monitor(
    state: CycleState, pending_rows: DataFrame, n_files: int, run_id: str,
    min_files: int = MIN_FILES, threshold: float = ERROR_THRESHOLD,
) -> dict:
    """Gate and monitor: evaluate production on the pending rows once ready,
    log a monitoring record, and decide on retraining."""
    production = state.registry.production()
    out = {"n_files": n_files, "ready": n_files >= min_files, "model_version": int(production["version"]),
           "mean_error": None, "max_error": None, "retrain": False}
    if not out["ready"]:
        return out
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    ev = evaluate(prepare_features(pending_rows), scorer_for(state.spark, production, state.root))
    figures = ev.figures()
    out["mean_error"], out["max_error"] = figures["mean_error"], figures["max_error"]
    out["retrain"] = retrain_decision(figures["mean_error"], threshold)
    state.log(run_id, RUN_MONITORING, figures, out["model_version"], n_files, started)
    return out


__all__ = [
    "ALIAS_PRODUCTION", "BALANCED_COLUMNS", "CycleState", "Comparison", "RUN_RETRAINING",
    "batch_gate", "compare_on_rows", "cycle_snapshot", "input_example", "merged_features",
    "model_comparison_by_name", "monitor", "pending_listing", "promote_decision",
    "replay_retraining", "retrain_decision", "run_id_for", "still_pending", "train_model",
]
