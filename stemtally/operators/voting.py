"""From row predictions to per-recording counts and counting errors.

Objects are ``(name, object_id)`` within a grouping (a folder, a model), so
files that share a recording name merge their equal ids. All steps are
grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.functions.expressions import count_error


def object_votes(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per object: n_rows, n_positive, y (mean 0/1 label of its rows,
    fractional for mixed labels) and y_pred (1 when strictly more than half of
    its rows are predicted positive; a tie is 0)."""
    n_pos = F.sum(F.col("y_pred").cast("long"))
    return (
        scored.groupBy(*keys, "name", "object_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            n_pos.alias("n_positive"),
            F.avg(F.col("ground_truth").cast("double")).alias("y"),
        )
        .withColumn("y_pred", (F.col("n_positive") * 2 > F.col("n_rows")).cast("int"))
    )


def name_counts(objects: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """True and predicted object counts per recording name."""
    return objects.groupBy(*keys, "name").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("y").cast("double").alias("y"),
        F.sum("y_pred").cast("double").alias("y_pred"),
    )


def count_errors(counts: DataFrame) -> DataFrame:
    """diff = y - y_pred (misses and false alarms cancel); error in percent of y,
    +Infinity when y = 0 and diff <> 0, null when both are 0."""
    return counts.withColumn("diff", F.col("y") - F.col("y_pred")).withColumn(
        "error", count_error(F.col("y"), F.col("y_pred"))
    )


def count_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The per-name report: name, y, y_pred, diff, error (plus ``keys``)."""
    report = count_errors(name_counts(object_votes(scored, keys), keys))
    return report.select(*keys, "name", "y", "y_pred", "diff", "error")


def error_summary(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Max and unweighted mean of |diff| and of error over the report rows.

    Nulls are skipped; one infinite error makes both error figures infinite;
    all-null errors give null.
    """
    return report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_names"),
        F.max(F.abs("diff")).alias("max_diff"),
        F.avg(F.abs("diff")).alias("mean_diff"),
        F.max("error").alias("max_error"),
        F.avg("error").alias("mean_error"),
    )
