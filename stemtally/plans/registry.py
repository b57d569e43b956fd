"""The model registry: registered versions, their aliases, and their scorers.

The registry is a small metadata table (one row per version). It starts from
a seed table of versions and is kept as numbered Parquet snapshots under its
folder, so an alias move or a new version never overwrites the snapshot that
is being read. Only this bounded table is ever collected to the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stemtally.config import ALIAS_CHALLENGER, ALIAS_PRODUCTION, FEATURES
from stemtally.operators.model import ForestScorer, RuleScorer
from stemtally.sources import fs

SNAPSHOT = "snapshot="

REGISTRY_SCHEMA = (
    "version bigint, model_name string, registered_at timestamp, alias string, run_id string, "
    "artifact_path string, n_trees bigint, max_depth bigint, features array<string>, "
    "rule_feature string, rule_cutoff double"
)


def by_alias(versions: DataFrame, alias: str) -> Row:
    rows = versions.where(F.col("alias") == alias).collect()
    if len(rows) != 1:
        raise LookupError(f"expected one version with alias {alias!r}, found {len(rows)}")
    return rows[0]


def latest_version(versions: DataFrame) -> Row:
    row = versions.orderBy(F.col("version").desc()).first()
    if row is None:
        raise LookupError("the registry holds no version")
    return row


def version_row(versions: DataFrame, version: int) -> Row:
    rows = versions.where(F.col("version") == version).collect()
    if len(rows) != 1:
        raise LookupError(f"no registered version {version}")
    return rows[0]


def scorer_for(spark: SparkSession, row: Row, model_root: str | None = None):
    """The scorer of a registered version: its saved forest when the artifact is
    a saved Spark ML model, otherwise its registered stand-in rule."""
    path = row["artifact_path"]
    if path and model_root and not path.startswith(("/", "file:", "hdfs:", "s3")):
        path = os.path.join(model_root, path)
    if path and fs.exists(spark, os.path.join(path, "stages")):
        return ForestScorer.load(path)
    if row["rule_feature"] is None:
        raise LookupError(f"version {row['version']} has neither a saved model nor a rule")
    return RuleScorer(row["rule_feature"], float(row["rule_cutoff"]))


@dataclass
class Registry:
    """Versions and aliases kept under ``root``, seeded from ``seed`` or empty at first."""

    spark: SparkSession
    root: str
    seed: DataFrame | None = None

    def _snapshots(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith(SNAPSHOT) and fs.has_table(self.spark, os.path.join(self.root, name)):
                out.append(int(name[len(SNAPSHOT):]))
        return sorted(out)

    def versions(self) -> DataFrame:
        snaps = self._snapshots()
        if not snaps and self.seed is None:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        if not snaps:
            return self.seed.select(*[c.split()[0] for c in REGISTRY_SCHEMA.split(", ")])
        return self.spark.read.parquet(os.path.join(self.root, f"{SNAPSHOT}{snaps[-1]}"))

    def _write(self, rows: list[dict]) -> None:
        snaps = self._snapshots()
        nxt = (snaps[-1] + 1) if snaps else 1
        df = self.spark.createDataFrame(rows, REGISTRY_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.root, f"{SNAPSHOT}{nxt}"))

    def _rows(self) -> list[dict]:
        return [r.asDict() for r in self.versions().orderBy("version").collect()]

    def production(self) -> Row:
        return by_alias(self.versions(), ALIAS_PRODUCTION)

    def challenger(self) -> Row:
        return by_alias(self.versions(), ALIAS_CHALLENGER)

    def register(
        self, model_name: str, run_id: str, artifact_path: str, n_trees: int, max_depth: int,
        features=FEATURES, alias: str | None = None,
    ) -> int:
        """Add a version for a saved model; a re-registration of the same run
        returns the existing version."""
        rows = self._rows()
        for r in rows:
            if r["run_id"] == run_id and r["artifact_path"] == artifact_path:
                return int(r["version"])
        version = max((int(r["version"]) for r in rows), default=0) + 1
        rows.append({
            "version": version, "model_name": model_name,
            "registered_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "alias": None, "run_id": run_id, "artifact_path": artifact_path,
            "n_trees": int(n_trees), "max_depth": int(max_depth), "features": list(features),
            "rule_feature": None, "rule_cutoff": None,
        })
        if alias:
            rows = _moved(rows, alias, version)
        self._write(rows)
        return version

    def set_alias(self, alias: str, version: int) -> None:
        rows = self._rows()
        if not any(int(r["version"]) == version for r in rows):
            raise LookupError(f"no registered version {version}")
        current = [int(r["version"]) for r in rows if r["alias"] == alias]
        if current == [version]:
            return
        self._write(_moved(rows, alias, version))


def _moved(rows: list[dict], alias: str, version: int) -> list[dict]:
    out = []
    for r in rows:
        r = dict(r)
        if int(r["version"]) == version:
            r["alias"] = alias
        elif r["alias"] == alias:
            r["alias"] = None
        out.append(r)
    return out
