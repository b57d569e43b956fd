"""Model evaluation: balance, score, vote and count.

A model is judged by how well it *counts* objects per recording, not by row
accuracy: row predictions are voted up to objects, objects are counted per
recording name, and the counting error is the net difference relative to the
true count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized
from stemtally.operators.sampling import balance_classes
from stemtally.operators.voting import count_report, error_summary

Scorer = Callable[[DataFrame], DataFrame]


@dataclass
class Evaluation:
    report: DataFrame
    summary: DataFrame

    def figures(self) -> dict:
        """The one summary row as a dict (None values when the report is empty)."""
        row = self.summary.first()
        if row is None:
            return {"n_names": 0, "max_diff": None, "mean_diff": None, "max_error": None, "mean_error": None}
        return row.asDict()


def score(rows: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer(rows)


def evaluate(
    features: DataFrame, scorer: Scorer, balance: bool = True, keys: Sequence[str] = ()
) -> Evaluation:
    """Balance the rows (unless ``balance`` is off), score them, and report per
    name. Each drawn copy of a negative row counts once; a negative never drawn
    is absent."""
    rows = balance_classes(features) if balance else features
    report = count_report(score(rows, scorer), keys)
    return Evaluation(report, error_summary(report, keys))


def with_summary_columns(report: DataFrame) -> DataFrame:
    """Attach the report-wide max_error and mean_error to every report row."""
    report = materialized(report)
    figures = report.agg(F.max("error").alias("max_error"), F.avg("error").alias("mean_error")).first()
    return report.withColumns({name: F.lit(value).cast("double") for name, value in figures.asDict().items()})
