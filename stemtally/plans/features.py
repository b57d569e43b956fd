"""Feature preparation: raw recording rows to the scaled 12-feature matrix.

The order of the steps is part of the meaning:

1. track statistics over **all** rows of each track (velocity in file order,
   direction correction per file, span, first frame, mean velocity, area
   standard deviation and its per-frame ratio);
2. the counted filter, row by row;
3. the boolean label;
4. the appearance gap between consecutive counted tracks;
5. min-max scaling of the track mean velocity per file, and the span weighted
   by it;
6. robust scaling of the 12 features per file over its counted rows, with the
   frame number replaced by the track span;
7. dropping rows with any missing feature (first rows of tracks, one-row
   tracks), which still counted in the quantiles.

A file's rows depend on that file alone, so a recording's features can be
computed, cached or stored per file. Files that fit in a task are prepared whole,
in one pass; the tracks and values of a larger one are spread over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stemtally.config import FEATURES
from stemtally.functions.expressions import counted_flag, label_flag
from stemtally.operators.materialize import materialized, materialized_partitioned
from stemtally.operators.scaling import (
    split_by_size, minmax_scale, quartile_rows, quartile_table, robust_scale, scale_whole_groups, whole_group_quartiles,
)
from stemtally.operators.tracks import (
    FILE_KEY, TRACK_KEY, appearance_gaps, by_whole_files, corrected_tracks, counted_rows_of_whole_file, track_summary,
    with_raw_velocity,
)

KEY_COLUMNS = ("folder", "file_id", "name", "row_seq", "object_id")
OUTPUT_COLUMNS = (*KEY_COLUMNS, "ground_truth", *FEATURES)


def counted_track_features(velocity_rows: DataFrame) -> DataFrame:
    """Per counted track (at least one counted row): its direction flag and the
    six per-track features, with the appearance gap and the speed-weighted span.

    Everything here is one row per track: the per-file steps (direction,
    appearance order, min-max of mean velocity over counted rows, which equals
    that over counted tracks) read objects, not detections.
    """
    tracks = corrected_tracks(materialized(track_summary(velocity_rows))).where(F.col("n_counted") > 0)
    tracks = materialized(tracks)
    gaps = appearance_gaps(tracks.select(*TRACK_KEY, "first_frame"))
    t = tracks.join(gaps, list(TRACK_KEY), "inner")
    t = minmax_scale(t, "mean_velocity_fps", FILE_KEY, "normalized_speed")
    return t.select(
        *TRACK_KEY, "n_counted", "flipped", "span", "mean_velocity_fps", "std_area", "adj_std_area",
        "dist_between_apps", (F.col("span") * F.col("normalized_speed")).alias("adjusted_frames"),
        "normalized_speed",
    )


def counted_unscaled_features(rows: DataFrame) -> DataFrame:
    """Counted rows with the label and the 12 features before robust scaling."""
    return _unscaled_with_sizes(rows)[0]


def _unscaled_with_sizes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counted, unscaled rows, and how many each file has (``n_rows``).

    ``frames`` is the track span here. The line velocities are materialized
    once, partitioned by track; the per-track features join back onto them
    without moving the rows.
    """
    v = materialized_partitioned(with_raw_velocity(rows))
    tracks = materialized(counted_track_features(v))
    counted = v.where(counted_flag("counted")).join(tracks, list(TRACK_KEY), "inner")
    velocity = F.when(F.col("flipped"), -F.col("velocity")).otherwise(F.col("velocity"))
    unscaled = _model_columns(counted.withColumn("velocity", velocity))
    return unscaled, tracks.groupBy(*FILE_KEY).agg(F.sum("n_counted").alias("n_rows"))


def _model_columns(counted: DataFrame) -> DataFrame:
    """Key columns, label and features of counted rows; ``frames`` is the track span."""
    features = [F.col("span" if c == "frames" else c).cast("double").alias(c) for c in FEATURES]
    return counted.select(*KEY_COLUMNS, label_flag("ground_truth").alias("ground_truth"), *features)


def _whole_files(rows: DataFrame) -> DataFrame:
    """What the features of files that fit in a task are made of, by file."""
    return by_whole_files(rows.select(
        *KEY_COLUMNS, label_flag("ground_truth").alias("ground_truth"), counted_flag("counted").alias("is_counted"),
        "centroids_x", "centroids_y", "aspect_ratio", "area", "frames", "scores",
    ))


def _model_rows(file: pa.Table) -> pa.Table:
    """Key columns, label and features of the counted rows of one file."""
    return counted_rows_of_whole_file(file).select(OUTPUT_COLUMNS)


def scaled_features(rows: DataFrame) -> DataFrame:
    """Counted rows with the 12 robust-scaled features, before the missing-value drop."""
    whole, large = split_by_size(rows, FILE_KEY)
    files = _whole_files(whole)
    schema = StructType([StructField(c, DoubleType()) if c in FEATURES else files.schema[c] for c in OUTPUT_COLUMNS])
    scaled = scale_whole_groups(files, FEATURES, FILE_KEY, _model_rows, schema)
    if large is not None:
        unscaled, sizes = _unscaled_with_sizes(large)
        scaled = scaled.unionByName(robust_scale(unscaled, FEATURES, FILE_KEY, sizes))
    return scaled.select(*OUTPUT_COLUMNS)


def prepare_features(rows: DataFrame) -> DataFrame:
    """The model input rows: one per counted row that keeps all 12 scaled features.

    ``rows`` are scanned recording rows (folder, file_id, name, row_seq and the
    nine fields). Columns: folder, file_id, name, row_seq, object_id,
    ground_truth (boolean), then the 12 features as doubles.
    """
    return scaled_features(rows).dropna(how="any", subset=list(FEATURES))


def prepared(rows: DataFrame) -> DataFrame:
    """``prepare_features`` materialized once, for jobs that read the feature
    rows more than once (class counts, draws, two scorings)."""
    return materialized(prepare_features(rows))


def incomplete_rows(rows: DataFrame) -> DataFrame:
    """The counted, scaled rows that the missing-value drop removes, with the first
    missing feature in registered order."""
    s = scaled_features(rows)
    any_missing = F.lit(False)
    first_missing = F.lit(None).cast("string")
    for c in reversed(FEATURES):
        first_missing = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first_missing)
        any_missing = any_missing | F.col(c).isNull()
    return s.where(any_missing).select(
        "folder", "file_id", "row_seq", "object_id", first_missing.alias("first_missing")
    )


def feature_quartiles(rows: DataFrame) -> DataFrame:
    """The per-file robust-scaler fit: one row per file with counted rows and per
    feature, with n_values, q25, median, q75 and divisor."""
    whole, large = split_by_size(rows, FILE_KEY)
    stats = whole_group_quartiles(_whole_files(whole), FEATURES, FILE_KEY, _model_rows)
    table = quartile_rows(stats, FEATURES, FILE_KEY)
    if large is not None:
        unscaled, sizes = _unscaled_with_sizes(large)
        table = table.unionByName(quartile_table(unscaled, FEATURES, FILE_KEY, sizes))
    return table
