"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemtally.config import COUNTED_TRUE, LABEL_FALSE, LABEL_KNOWN, SCALE_EPS


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN and null both mean missing; Spark aggregates skip only null."""
    c = col_or(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_recording_name(file_id: Column | str) -> Column:
    """A recording is a name ending in '.csv' (case-sensitive) directly in its folder."""
    f = col_or(file_id)
    return f.endswith(".csv") & ~f.contains("/")


def skip_reason(file_id: Column | str) -> Column:
    """Why a name that is no recording's is passed over."""
    return F.when(col_or(file_id).contains("/"), "subfolder").otherwise("extension")


def recording_name(file_id: Column | str) -> Column:
    """The file name up to its first dot, or the whole name when it has none."""
    return F.substring_index(col_or(file_id), ".", 1)


def counted_flag(counted: Column | str) -> Column:
    """True when the tracker's counted text, trimmed and lower-cased, reads as true."""
    text = F.lower(F.btrim(col_or(counted), F.lit(" \t\n\x0b\f\r")))
    return F.coalesce(text.isin(*COUNTED_TRUE), F.lit(False))


def label_flag(ground_truth: Column | str) -> Column:
    """False only for the exact false-positive spellings; anything else is true."""
    gt = col_or(ground_truth)
    return F.when(gt.isin(*LABEL_FALSE), F.lit(False)).otherwise(F.lit(True))


def label_is_known(ground_truth: Column | str) -> Column:
    gt = col_or(ground_truth)
    return F.coalesce(gt.isin(*LABEL_KNOWN), F.lit(False))


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives null for a zero or null divisor instead of failing."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def scale_divisor(spread: Column) -> Column:
    """A spread below the constant-column tolerance, or null, divides by 1."""
    return F.when(spread.isNull() | (spread < F.lit(SCALE_EPS)), F.lit(1.0)).otherwise(spread)


def count_error(y: Column, y_pred: Column) -> Column:
    """Percentage counting error: +Infinity when nothing is true but something is
    predicted, null when both are zero, never NaN."""
    diff = y - y_pred
    return (
        F.when(y != 0, F.lit(100.0) * F.abs(diff) / y)
        .when(diff != 0, F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def retrain_due(mean_error: Column, threshold: float) -> Column:
    """Retraining is due unless the mean error is a number at or below the threshold."""
    ok = (~F.isnan(mean_error)) & (mean_error <= F.lit(threshold))
    return ~F.coalesce(ok, F.lit(False))


def strictly_lower(new: Column, old: Column) -> Column:
    """True only when both errors are known numbers and new < old.

    Spark orders NaN above +Infinity, so NaN is excluded explicitly; two
    infinities are equal and do not promote."""
    known = new.isNotNull() & old.isNotNull() & ~F.isnan(new) & ~F.isnan(old)
    return F.coalesce(known & (new < old), F.lit(False))
