"""Per-track motion and shape statistics.

A file is ``(folder, file_id)`` and a track is ``(folder, file_id, object_id)``;
file order is ``row_seq``. Every track statistic sees all rows of its track,
counted or not.

Partitioning: the row-level work runs in one exchange hashed on the *track*
key, so a very large recording spreads over as many tasks as it has tracks.
Track statistics are grouped aggregates over that same partitioning (no new
exchange). Per-file figures (the direction of travel, the appearance order)
are computed from the per-track table, one row per object, and joined back.
Files that fit in a task take a shorter way: their rows move once, by file, and
``counted_rows_of_whole_file`` finds all statistics of a file at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemtally.config import SCALE_EPS
from stemtally.functions.expressions import counted_flag, label_flag, safe_divide
from stemtally.operators.materialize import materialized, materialized_partitioned
from stemtally.operators.ordered import ordered_lag

FILE_KEY = ("folder", "file_id")
TRACK_KEY = ("folder", "file_id", "object_id")


def _track_window():
    return Window.partitionBy(*TRACK_KEY)


def _seq_window():
    return Window.partitionBy(*TRACK_KEY).orderBy("row_seq")


def by_track(rows: DataFrame) -> DataFrame:
    """Rows hashed on the track key into ``spark.sql.shuffle.partitions`` parts.

    The count is fixed rather than left to adaptive coalescing, so the
    partitioning stays a plain hash partitioning through the windows and a
    checkpoint; a later join on the track key then moves only the other,
    per-track side.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *TRACK_KEY)


def raw_velocity() -> Column:
    """Change in x over change in frame number since the previous row of the track
    in file order; null on a track's first row, on a null input and on a zero frame
    difference. No direction correction."""
    w = _seq_window()
    dx = F.col("centroids_x") - F.lag("centroids_x").over(w)
    dframe = F.col("frames") - F.lag("frames").over(w)
    return safe_divide(dx, dframe)


def with_raw_velocity(rows: DataFrame) -> DataFrame:
    """Add ``velocity`` as ``raw_velocity`` has it, with the rows hashed by track."""
    return by_track(rows).withColumn("velocity", raw_velocity())


def track_summary(velocity_rows: DataFrame) -> DataFrame:
    """One row per track from its line velocities: n_rows, n_counted,
    first_frame, span, the sum and count of its raw velocities, std_area and
    the share of true labels. Grouped on the track key, which is how the
    velocity rows are already partitioned, so no exchange is added."""
    return velocity_rows.groupBy(*TRACK_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(counted_flag("counted").cast("long")).alias("n_counted"),
        F.min("frames").alias("first_frame"),
        (F.max("frames") - F.min("frames")).cast("double").alias("span"),
        F.sum("velocity").alias("_vsum"),
        F.count("velocity").alias("_vcnt"),
        F.stddev_samp("area").alias("std_area"),
        F.avg(label_flag("ground_truth").cast("double")).alias("label_share"),
    )


def file_directions(tracks: DataFrame) -> DataFrame:
    """Per file: rows, non-null velocities, their mean before correction, and
    whether the file is flipped (mean < 0). Built from the per-track sums, so
    it reads one row per track, not per detection."""
    return (
        tracks.groupBy(*FILE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("_vcnt").alias("n_velocities"),
            F.sum("_vsum").alias("_fsum"),
        )
        .withColumn("mean_velocity", safe_divide(F.col("_fsum"), F.col("n_velocities")))
        .withColumn("flipped", F.coalesce(F.col("mean_velocity") < 0, F.lit(False)))
        .drop("_fsum")
    )


def corrected_tracks(tracks: DataFrame) -> DataFrame:
    """Track summaries with the file's direction applied: flipped,
    mean_velocity_fps (mean of the corrected velocities) and adj_std_area.
    The per-file table is one small row per file, joined back."""
    flips = file_directions(tracks).select(*FILE_KEY, "flipped")
    mean_raw = safe_divide(F.col("_vsum"), F.col("_vcnt"))
    return (
        tracks.join(flips, list(FILE_KEY), "left")
        .withColumn("mean_velocity_fps", F.when(F.col("flipped"), -mean_raw).otherwise(mean_raw))
        .withColumn("adj_std_area", safe_divide(F.col("std_area"), F.col("span")))
    )


def with_track_statistics(rows: DataFrame) -> DataFrame:
    """Row-level velocity with every track statistic attached to each row.

    Adds ``velocity`` (direction-corrected), ``flipped``, ``span``,
    ``first_frame``, ``mean_velocity_fps``, ``std_area``, ``adj_std_area`` and
    ``n_track_rows``. The row side stays partitioned by track; only the track
    table moves.
    """
    v = materialized_partitioned(with_raw_velocity(rows))
    t = corrected_tracks(track_summary(v)).select(
        *TRACK_KEY, "flipped", "span", "first_frame", "mean_velocity_fps", "std_area",
        "adj_std_area", F.col("n_rows").alias("n_track_rows"),
    )
    out = v.join(t, list(TRACK_KEY), "inner")
    return out.withColumn(
        "velocity", F.when(F.col("flipped"), -F.col("velocity")).otherwise(F.col("velocity"))
    )


def track_table(rows: DataFrame) -> DataFrame:
    """One row per track with its unscaled statistics.

    Columns: folder, file_id, object_id, n_rows, n_counted, first_frame, span,
    mean_velocity_fps, std_area, adj_std_area, label_share.
    """
    t = corrected_tracks(track_summary(with_raw_velocity(rows)))
    return t.select(
        *TRACK_KEY, "n_rows", "n_counted", "first_frame", "span", "mean_velocity_fps",
        "std_area", "adj_std_area", "label_share",
    )


def appearance_gaps(counted_tracks: DataFrame) -> DataFrame:
    """Frames between consecutive appearances: per file, over its counted tracks in
    ascending object_id, first_frame minus the previous track's; the first track
    gets its own first_frame. A null first_frame nulls its own gap and the next.

    Input columns: folder, file_id, object_id, first_frame (one row per track).
    The ordering runs over tracks, not rows, and in range slices of the
    (file, object_id) order, so even a recording with very many objects is
    spread over many tasks.
    """
    prev = ordered_lag(counted_tracks, FILE_KEY, "object_id", ["first_frame"])
    prev_id = F.col("_prev.object_id")
    prev_ff = F.col("_prev.first_frame")
    gap = F.when(prev_id.isNull(), F.col("first_frame")).otherwise(F.col("first_frame") - prev_ff)
    return prev.select(*TRACK_KEY, gap.cast("double").alias("dist_between_apps"))


def by_whole_files(rows: DataFrame) -> DataFrame:
    """Rows brought together by file, with ``velocity`` as ``raw_velocity`` has it, for
    files that each fit in a task. The number of parts is fixed, as in ``by_track``:
    merged into a few large parts, the files would keep some cores waiting. They go by
    name alone: in the merged training set the folder is a constant, and with a constant
    among the keys Spark would move the rows again for the window and the grouping."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.dropna(subset=list(FILE_KEY)).repartition(n, "file_id").withColumn("velocity", raw_velocity())


def _known(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column's values, and which of them are not null."""
    return column.fill_null(0).to_numpy(), column.is_valid().to_numpy()


def _means(values: np.ndarray, known: np.ndarray, group: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the known values of each group, and how many they are."""
    n = np.bincount(group[known], minlength=n_groups)
    return np.bincount(group[known], values[known], n_groups) / np.maximum(n, 1), n


@np.errstate(all="ignore")
def counted_rows_of_whole_file(file: pa.Table) -> pa.Table:
    """The rows of one file that ``is_counted`` marks, with the corrected line velocity and
    all track features. They are what the functions above make of a file whose tracks
    are spread over many tasks."""
    velocity, known = _known(file["velocity"])
    sign = -1.0 if _means(velocity, known, np.zeros(len(velocity), int), 1)[0][0] < 0 else 1.0
    file = file.filter(file["object_id"].is_valid())
    objects, track = np.unique(file["object_id"].to_numpy(), return_inverse=True)
    size = len(objects)
    velocity, known = _known(file["velocity"])
    speed, n_speeds = _means(sign * velocity, known, track, size)

    frames, known = _known(file["frames"])
    first, last = np.full(size, np.iinfo(np.int64).max), np.full(size, np.iinfo(np.int64).min)
    np.minimum.at(first, track[known], frames[known])
    np.maximum.at(last, track[known], frames[known])
    span, has_frames = (last - first).astype(float), first <= last

    area, known = _known(file["area"])
    # Less one area of the track, so that equal areas vary by exactly nothing.
    one = np.zeros(size)
    one[track[known]] = area[known]
    area = area - one[track]
    middle, n_areas = _means(area, known, track, size)
    spread, _ = _means((area - middle[track]) ** 2, known, track, size)
    std_area = np.sqrt(spread * n_areas / (n_areas - 1))

    counted = file["is_counted"].to_numpy()
    seen = np.unique(track[counted])
    gap, has_gap = np.zeros(size), np.zeros(size, bool)
    gap[seen] = np.diff(first[seen], prepend=0)
    has_gap[seen] = has_frames[seen] & np.append(True, has_frames[seen][:-1])[:len(seen)]
    speeds = speed[seen][n_speeds[seen] > 0]
    slowest, fastest = (np.fmin.reduce(speeds), speeds.max()) if len(speeds) else (0.0, 0.0)
    relative = (speed - slowest) / (1.0 if fastest - slowest < SCALE_EPS else fastest - slowest)

    file, track = file.filter(pa.array(counted)), track[counted]
    velocity, known = _known(file["velocity"])
    made = {"velocity": pa.array(sign * velocity, mask=~known)}
    for name, values, known in (
        ("frames", span, has_frames),
        ("mean_velocity_fps", speed, n_speeds > 0),
        ("std_area", std_area, n_areas > 1),
        ("adj_std_area", std_area / span, (n_areas > 1) & has_frames & (span != 0)),
        ("dist_between_apps", gap, has_gap),
        ("adjusted_frames", span * relative, has_frames & (n_speeds > 0)),
    ):
        made[name] = pa.array(values[track], mask=~known[track])
    return pa.table({**{c: file[c] for c in file.column_names if c != "is_counted"}, **made})


def repeated_frames(rows: DataFrame) -> DataFrame:
    """Rows whose frame number equals that of the previous row of their track.

    ``exact_repeat`` is true when all nine fields equal the previous row's,
    nulls comparing equal (NaN was already read as null).
    """
    w = _seq_window()
    fields = (
        "object_id", "centroids_x", "centroids_y", "aspect_ratio", "area",
        "frames", "scores", "counted", "ground_truth",
    )
    same = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in fields]
    exact = same[0]
    for s in same[1:]:
        exact = exact & s
    prev_frames = F.lag("frames").over(w)
    return (
        by_track(rows)
        .select(
            *TRACK_KEY, "row_seq", "frames",
            prev_frames.alias("_prev_frames"),
            exact.alias("exact_repeat"),
        )
        .where(F.col("frames").isNotNull() & (F.col("frames") == F.col("_prev_frames")))
        .select("folder", "file_id", "row_seq", "object_id", "frames", "exact_repeat")
    )


def mixed_label_tracks(rows: DataFrame) -> DataFrame:
    """Tracks with at least one true and one false label."""
    label = label_flag("ground_truth").cast("long")
    return (
        rows.groupBy(*TRACK_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(label).alias("n_true"))
        .where((F.col("n_true") > 0) & (F.col("n_true") < F.col("n_rows")))
    )
