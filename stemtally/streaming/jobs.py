"""Streaming jobs over a deployment's tables, taken as the place where recordings land.

Each takes ``(spark, tables_dir)``. ``root`` is the folder of the stream's state: given
again, a later run takes only what was delivered since. By default it is a new one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemtally.config import ALIAS_PRODUCTION, PENDING
from stemtally.plans.jobs import model_versions
from stemtally.plans.registry import by_alias
from stemtally.session import workspace
from stemtally.sources.tables import read_detections, read_recordings
from stemtally.streaming import landing


def _stream(spark: SparkSession, tables_dir: str, root: str | None, folder: str | None = PENDING) -> landing.LandingStream:
    recordings, detections = read_recordings(spark, tables_dir), read_detections(spark, tables_dir)
    if folder:
        recordings = recordings.where(F.col("folder") == folder)
    place = landing.TableLanding(recordings, detections)
    return landing.LandingStream(spark, place, root or workspace(spark, "streams", uuid.uuid4().hex))


def landing_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The typed rows of all pending recordings, taken as they land."""
    return landing.ingest(_stream(spark, tables_dir, root))


def streaming_pending_count(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How many recordings were pending as each one landed, and whether that is
    enough for a cycle."""
    return landing.count_pending(_stream(spark, tables_dir, root))


def incremental_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The production model's error on all pending recordings, kept current as they
    land, and whether it calls for retraining."""
    stream = _stream(spark, tables_dir, root)
    production = by_alias(model_versions(spark, tables_dir), ALIAS_PRODUCTION)
    found = landing.incremental_monitor(stream, production, os.path.join(stream.root, "metrics"))
    return spark.createDataFrame(
        [found.__dict__],
        "n_files bigint, ready boolean, n_rows bigint, mean_error double, max_error double, retrain boolean",
    )


def live_count_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The production model's counts per recording name over both folders, a later
    delivery of a file replacing the earlier one."""
    production = by_alias(model_versions(spark, tables_dir), ALIAS_PRODUCTION)
    return landing.live_count_report(_stream(spark, tables_dir, root, folder=None), production)
