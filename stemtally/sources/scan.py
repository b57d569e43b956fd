"""The recording scan: which landed rows belong to a folder's recordings.

A recording file is read only when its name ends in ``.csv`` (case-sensitive)
and sits directly in its folder. Its nine fields are named and typed by
position; NaN becomes null, and the counted and label texts stay as written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemtally.config import DOUBLE_FIELDS, RAW_FIELDS
from stemtally.functions.expressions import is_recording_name, nan_to_null, recording_name

# Types of the nine positional fields.
FIELD_TYPES = {
    "object_id": "bigint",
    "centroids_x": "double",
    "centroids_y": "double",
    "aspect_ratio": "double",
    "area": "double",
    "frames": "bigint",
    "scores": "double",
    "counted": "string",
    "ground_truth": "string",
}


def typed_fields(source: DataFrame | None = None) -> list:
    """The nine fields under their positional names and types, NaN as null.

    A field of ``source`` that already has its type is passed on as it is, not
    through a no-op cast: the column then keeps its identity, so a
    partitioning on it survives a checkpoint of a later step.
    """
    have = {} if source is None else {f.name: f.dataType.simpleString() for f in source.schema.fields}
    out = []
    for name in RAW_FIELDS:
        want = FIELD_TYPES[name]
        if have.get(name) == want and name not in DOUBLE_FIELDS:
            out.append(F.col(name))
            continue
        c = F.col(name) if have.get(name) == want else F.col(name).cast(want)
        if name in DOUBLE_FIELDS:
            c = nan_to_null(c)
        out.append(c.alias(name))
    return out


def positional(detections: DataFrame) -> DataFrame:
    """All landed rows of both folders with the nine fields typed by position."""
    return detections.select("folder", "file_id", "row_seq", *typed_fields(detections))


def _folders(folder: str | Iterable[str] | None) -> list[str] | None:
    if folder is None:
        return None
    if isinstance(folder, str):
        return [folder]
    return list(folder)


def scan_recordings(detections: DataFrame, folder: str | Iterable[str] | None = None) -> DataFrame:
    """Rows of the recordings of one or more folders (all folders by default).

    Columns: folder, file_id, name, row_seq and the nine typed fields.
    """
    df = detections
    folders = _folders(folder)
    if folders is not None:
        df = df.where(F.col("folder").isin(*folders))
    df = df.where(is_recording_name("file_id"))
    return df.select(
        "folder",
        "file_id",
        recording_name("file_id").alias("name"),
        "row_seq",
        *typed_fields(df),
    )
