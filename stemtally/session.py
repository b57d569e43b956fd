"""Session settings and the shared working folder of the stateful jobs.

Jobs that write tables (metrics, reports, registry, history, checkpoints)
keep them under one working folder. It is read from the session: the setting
``stemtally.workspace`` if present, otherwise a ``stemtally`` folder inside
the cluster's shared ``spark.checkpoint.dir``. Nothing here invents a local
folder; a session without either setting is refused.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "stemtally.workspace"
# Folder of a model registry that all jobs of the session share.
REGISTRY_CONF = "stemtally.registry"


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    return None


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a folder under the working folder of the stateful jobs."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            raise RuntimeError(
                "no working folder: set spark.checkpoint.dir (a shared folder) "
                f"or {WORKSPACE_CONF} on the session"
            )
        base = os.path.join(ckpt.removeprefix("file:"), "stemtally")
    return os.path.join(base, *parts)


def build_session(
    master: str | None = None, app_name: str = "stemtally", driver_memory: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution
    (partition coalescing, skew-join splitting, runtime broadcast of small
    per-file tables), UTC time, exact CSV width checks.

    The coalesced-partition floor is lowered so that small but compute-heavy
    stages (per-track and per-file tables) keep several tasks; shuffles large
    enough to fill every core are unaffected."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        b = b.config("spark.driver.memory", driver_memory)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.csv.parser.columnPruning.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
