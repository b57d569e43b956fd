"""Structured Streaming of recording deliveries.

A delivery is a file with its size and times, so a file that is delivered again is a
new delivery, which a stream of paths would miss. Each run first lists the landing
place and appends the deliveries it has not seen to a small table, a few per file of
that table. The stream reads this table, one file per micro-batch. A batch reads its
recordings whole and puts what is derived from them into stores in which a later
delivery replaces an earlier one (``stemtally.plans.archive``).

The stream's checkpoint remembers which deliveries were taken. A batch that runs again
after a failure finds its deliveries in the stores and changes nothing. Since the
latest delivery wins wherever it comes, results don't depend on batches or restarts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemtally.config import ERROR_THRESHOLD, MIN_FILES, PENDING, RUN_MONITORING
from stemtally.functions.expressions import counted_flag, is_recording_name, label_flag, skip_reason
from stemtally.operators.materialize import materialized, released
from stemtally.operators.sampling import number_rows
from stemtally.operators.voting import count_errors
from stemtally.plans.archive import FileStore, delivery_id
from stemtally.plans.evaluation import evaluate
from stemtally.plans.features import prepare_features
from stemtally.plans.lifecycle import retrain_decision, run_id_for
from stemtally.plans.registry import scorer_for
from stemtally.plans.sinks import metric_record, write_metrics, write_run_rows
from stemtally.sources import fs
from stemtally.sources.csv_folder import count_lines, list_files, read_recording_files
from stemtally.sources.scan import scan_recordings

# So many deliveries are taken at once, and more where a listing finds many.
FILES_PER_BATCH = 1000
# Announced deliveries are taken however long a stream was stopped.
MAX_AGE = "36500d"

DELIVERY_COLUMNS = ("path", "folder", "file_id", "size_bytes", "modified_at", "landed_at")
TYPED_COLUMNS = (
    "file_id", "name", "row_seq", "landed_at", "object_id", "centroids_x", "centroids_y",
    "aspect_ratio", "area", "frames", "scores", "counted", "ground_truth",
)

# What a store keeps of a recording's rows.
Derive = Callable[[DataFrame], DataFrame] | None


class Landing(Protocol):
    """A place where recordings arrive."""

    def deliveries(self) -> DataFrame:
        """DELIVERY_COLUMNS of all files that are there now, misnamed ones included."""

    def rows(self, files: DataFrame) -> DataFrame:
        """Recording rows of the given deliveries."""

    def row_counts(self, files: DataFrame) -> DataFrame:
        """(path, n_rows) of the given deliveries, whatever their names."""


@dataclass
class FolderLanding:
    """A folder of CSV files. A file lands when it was last modified."""

    spark: SparkSession
    folder: str
    label: str = PENDING

    def deliveries(self) -> DataFrame:
        return list_files(self.spark, self.folder).select(
            F.concat_ws("/", F.lit(self.label), "file_id").alias("path"), F.lit(self.label).alias("folder"), "file_id",
            "size_bytes", "modified_at", F.col("modified_at").alias("landed_at"),
        )

    def _paths(self, files: DataFrame) -> list[str]:
        """File paths of one batch of deliveries, for Spark's file readers."""
        return [os.path.join(self.folder, row["file_id"]) for row in files.select("file_id").collect()]

    def rows(self, files: DataFrame) -> DataFrame:
        return read_recording_files(self.spark, self._paths(files), self.label)

    def row_counts(self, files: DataFrame) -> DataFrame:
        lines = count_lines(self.spark, self.folder, self._paths(files))
        return lines.select(
            F.concat_ws("/", F.lit(self.label), "file_id").alias("path"), F.greatest(F.col("n") - 1, F.lit(0)).alias("n_rows")
        )


@dataclass
class TableLanding:
    """Recordings that a loader puts into the tables ``recordings`` and ``detections``."""

    recordings: DataFrame
    detections: DataFrame

    def deliveries(self) -> DataFrame:
        return self.recordings.select(*DELIVERY_COLUMNS)

    def rows(self, files: DataFrame) -> DataFrame:
        key = ["folder", "file_id"]
        return scan_recordings(self.detections).join(files.select(*key), key, "left_semi")

    def row_counts(self, files: DataFrame) -> DataFrame:
        key = ["folder", "file_id"]
        return self.detections.join(files.select("path", *key), key).groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))


@dataclass
class LandingStream:
    """A stream of one landing place, with its tables under ``root``."""

    spark: SparkSession
    landing: Landing
    root: str
    files_per_batch: int = FILES_PER_BATCH

    @property
    def announced(self) -> str:
        return os.path.join(self.root, "deliveries")

    def store(self, name: str) -> FileStore:
        return FileStore(self.spark, os.path.join(self.root, name))

    def announce(self) -> None:
        """Append the deliveries that are new since the last listing."""
        found = self.landing.deliveries().withColumn(
            "delivery", delivery_id("path", "size_bytes", "modified_at", "landed_at")
        )
        if fs.has_table(self.spark, self.announced):
            known = self.spark.read.parquet(self.announced).select("delivery")
            found = found.join(known, "delivery", "left_anti")
        found = materialized(found)
        if n := found.count():
            # Each batch also looks at all recordings so far, for the report or the monitored
            # error. So twice as many deliveries make one batch more, not twice as many.
            parts = 1 + math.ceil(math.log2(max(1, n / self.files_per_batch)))
            found.repartitionByRange(parts, "landed_at", "path").write.mode("append").parquet(self.announced)

    def run(
        self, derived: dict[str, Derive], after_batch: Callable[[int], None] | None = None
    ) -> None:
        """Take all deliveries up to now, then stop; run again later for newer ones.

        ``derived`` names the stores and what each one keeps of a recording's rows
        (None: only that it was delivered). ``after_batch`` is called with the
        batch's number.
        """
        self.announce()
        if not fs.has_table(self.spark, self.announced):
            return

        def handle(batch: DataFrame, epoch: int) -> None:
            with released(self.spark):
                self.take(batch, derived)
                if after_batch:
                    after_batch(epoch)

        (
            self.spark.readStream.schema(self.spark.read.parquet(self.announced).schema)
            .option("maxFilesPerTrigger", 1).option("maxFileAge", MAX_AGE)
            .parquet(self.announced)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .trigger(availableNow=True).start().awaitTermination()
        )

    def take(self, batch: DataFrame, derived: dict[str, Derive]) -> None:
        """Put the recordings of a batch into the stores, unless a store's copy is as late."""
        files = batch.where(is_recording_name("file_id")).withColumn("held", F.lit(False))
        # The store written last knows which deliveries all stores have.
        current = self.store(list(derived)[-1]).listing()
        if current is not None:
            files = files.unionByName(current.drop("write").withColumn("held", F.lit(True)))
        latest = Window.partitionBy("file_id").orderBy(
            F.desc("landed_at"), F.desc(F.col("folder") == PENDING), F.desc("held"), F.desc("modified_at"), "delivery"
        )
        listing = materialized(files.withColumn("place", F.row_number().over(latest)).where("place = 1").drop("place"))
        fresh = listing.where("not held").drop("held")
        if fresh.isEmpty():
            return
        rows = self.landing.rows(fresh)
        if sum(map(bool, derived.values())) > 1:  # read once for all stores
            rows = materialized(rows)
        taken = fresh.select("file_id", "delivery", "landed_at")
        for name, derive in derived.items():
            self.store(name).replace(derive(rows).join(taken, "file_id") if derive else None, listing.drop("held"))

    def files(self, name: str) -> DataFrame:
        """The deliveries that a store holds, header-only files included."""
        found = self.store(name).listing()
        return found if found is not None else self.landing.deliveries().limit(0)

    def skipped(self) -> DataFrame:
        """Deliveries that were not taken because of their names: path, folder,
        file_id, reason and n_rows."""
        files = self.spark.read.parquet(self.announced).where(~is_recording_name("file_id"))
        files = materialized(files.dropDuplicates(["path"]))
        out = files.select("path", "folder", "file_id", skip_reason("file_id").alias("reason"))
        if files.isEmpty():
            return out.withColumn("n_rows", F.lit(0).cast("bigint"))
        return out.join(self.landing.row_counts(files), "path", "left").fillna(0, ["n_rows"])


def typed_rows(rows: DataFrame) -> DataFrame:
    """Recording rows with the flags read as booleans."""
    return rows.select(
        *[c for c in TYPED_COLUMNS if c not in ("landed_at", "counted", "ground_truth")],
        counted_flag("counted").alias("counted"), label_flag("ground_truth").alias("ground_truth"),
    )


def ingest(stream: LandingStream) -> DataFrame | None:
    """The typed rows of all recordings delivered up to now; None without any. What
    was skipped is in ``stream.skipped()``."""
    stream.run({"rows": typed_rows})
    rows = stream.store("rows").rows()
    return None if rows is None else rows.select(*TYPED_COLUMNS)


def pending_counts(files: DataFrame, min_files: int = MIN_FILES) -> DataFrame:
    """path, landed_at, n_pending (files landed by then, ties included) and ready."""
    files = files.select("path", "landed_at")
    by_then = number_rows(files, ["landed_at", "path"], "place").groupBy("landed_at").agg(
        (F.max("place") + 1).alias("n_pending")
    )
    return files.join(by_then, "landed_at").select(
        "path", "landed_at", "n_pending", (F.col("n_pending") >= min_files).alias("ready")
    )


def count_pending(stream: LandingStream, min_files: int = MIN_FILES) -> DataFrame:
    """How many recordings were pending as each one landed. Only names are read."""
    stream.run({"names": None})
    return pending_counts(stream.files("names"), min_files)


@dataclass
class MonitorResult:
    n_files: int
    ready: bool
    n_rows: int
    mean_error: float | None
    max_error: float | None
    retrain: bool


def incremental_monitor(
    stream: LandingStream, production, metrics_path: str, min_files: int = MIN_FILES, threshold: float = ERROR_THRESHOLD
) -> MonitorResult:
    """Take new recordings and monitor ``production`` (a registry row) once enough are
    pending.

    Features are prepared once per delivery and kept. After each batch that leaves
    enough files pending, the model is evaluated on all of them and a monitoring
    record is written under a run id made from the batch, so a repeated batch
    replaces its own record.
    """
    spark, scorer = stream.spark, scorer_for(stream.spark, production)
    last: dict = {}

    def evaluated() -> dict:
        return evaluate(stream.store("features").rows(), scorer).figures()

    def monitor(epoch: int) -> None:
        n_files = stream.files("features").count()
        last.clear()
        if n_files < min_files:
            return
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        last.update(evaluated())
        write_metrics(metric_record(
            spark, run_id=run_id_for(stream.root, RUN_MONITORING, str(epoch)), run_name=RUN_MONITORING,
            model_version=int(production["version"]), started_at=started,
            logged_at=datetime.now(timezone.utc).replace(tzinfo=None), status="FINISHED", n_files=n_files,
            **{name: last[name] for name in ("mean_error", "max_error", "mean_diff", "max_diff")},
        ), metrics_path)

    stream.run({"rows": typed_rows, "features": prepare_features}, monitor)
    n_files, rows = stream.files("features").count(), stream.store("rows").rows()
    ready = n_files >= min_files
    figures = (last or evaluated()) if ready else {}
    mean_error = figures.get("mean_error")
    return MonitorResult(
        n_files, ready, 0 if rows is None else rows.count(), mean_error, figures.get("max_error"),
        ready and retrain_decision(mean_error, threshold),
    )


def object_counts(scorer) -> Callable[[DataFrame], DataFrame]:
    """Rows, true labels and positive predictions per object of each recording."""

    def count(rows: DataFrame) -> DataFrame:
        return scorer(prepare_features(rows)).groupBy("file_id", "name", "object_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("ground_truth").alias("n_true"),
            F.count_if("y_pred").alias("n_positive"),
        )

    return count


def live_count_report(stream: LandingStream, production) -> DataFrame:
    """The model's counts per recording name, kept current as recordings arrive.

    Each recording is scored once, when it comes, and kept as one small row per
    object; the report adds these up. It is written after every batch.
    """
    path = os.path.join(stream.root, "reports")

    def report() -> DataFrame:
        names = stream.files("objects").groupBy(F.substring_index("file_id", ".", 1).alias("name")).agg(
            F.count(F.lit(1)).alias("n_files"), F.max("landed_at").alias("last_landed_at")
        )
        objects = stream.store("objects").rows()
        if objects is None:
            objects = stream.spark.createDataFrame(
                [], "name string, object_id bigint, n_rows bigint, n_true bigint, n_positive bigint"
            )
        counts = (
            objects.groupBy("name", "object_id").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_true", "n_positive")])
            .groupBy("name").agg(
                F.count(F.lit(1)).alias("n_objects"), F.sum(F.col("n_true") / F.col("n_rows")).alias("y"),
                F.count_if(2 * F.col("n_positive") > F.col("n_rows")).cast("double").alias("y_pred"),
            )
        )
        current = names.join(counts, "name", "left").fillna(0, ["n_objects", "y", "y_pred"])
        errors = count_errors(current)
        return errors.withColumn("error", F.when(F.col("n_objects") > 0, F.col("error"))).select(
            "name", "n_files", "last_landed_at", "n_objects", "y", "y_pred", "diff", "error"
        )

    def write(epoch: int) -> None:
        write_run_rows(report().withColumn("run_id", F.lit(str(epoch))), path)

    stream.run({"objects": object_counts(scorer_for(stream.spark, production))}, write)
    return report()
