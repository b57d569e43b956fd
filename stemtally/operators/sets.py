"""Set operations over recording rows: stacking folders, merging history with a
new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.config import HISTORY, MERGED, PENDING, RAW_FIELDS


def union_folders(*parts: DataFrame) -> DataFrame:
    """Stack row sets by column name, keeping every row and duplicate."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_training_set(scanned: DataFrame, folder_label: str = MERGED) -> DataFrame:
    """History plus the pending batch: every pending file whole, and a history
    file only when no pending file has the same name.

    ``scanned`` holds both folders' recording rows. The result keeps
    ``source`` (the folder a row came from) and relabels ``folder`` so the
    merged set is one folder of uniquely named files. The anti-join side is the
    distinct pending file names, one small row per file.
    """
    pending = scanned.where(F.col("folder") == PENDING)
    history = scanned.where(F.col("folder") == HISTORY)
    pending_names = pending.select("file_id").distinct()
    kept = history.join(pending_names, "file_id", "left_anti")
    return (
        kept.unionByName(pending)
        .withColumn("source", F.col("folder"))
        .withColumn("folder", F.lit(folder_label))
    )


MERGED_COLUMNS = ("file_id", "row_seq", "source", *RAW_FIELDS)
