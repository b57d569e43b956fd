"""Tracks whose boxes cover each other, frame by frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.functions.expressions import counted_flag
from stemtally.operators.materialize import materialized
from stemtally.operators.tracks import TRACK_KEY

MIN_OVERLAP = 0.5


def track_boxes(rows: DataFrame) -> DataFrame:
    """The first box of each track in each frame: x and y of its centre, width and
    height. A row without a finite centre or a positive finite size has none."""
    def finite(name: str) -> Column:
        return F.col(name).isNotNull() & (F.abs(name) < float("inf"))

    boxed = rows.where(
        finite("centroids_x") & finite("centroids_y") & finite("aspect_ratio") & finite("area")
        & (F.col("area") > 0) & (F.col("aspect_ratio") > 0) & F.col("frames").isNotNull()
    )
    box = F.struct(
        "row_seq", F.col("centroids_x").alias("x"), F.col("centroids_y").alias("y"),
        F.sqrt(F.col("area") * F.col("aspect_ratio")).alias("width"),
        F.sqrt(F.col("area") / F.col("aspect_ratio")).alias("height"),
    )
    return boxed.groupBy(*TRACK_KEY, "frames").agg(F.min(box).alias("box"))


def box_overlap(a: Column, b: Column) -> Column:
    """The area that two boxes share, divided by the area they cover together."""

    def shared(centre: str, size: str) -> Column:
        between = (a[size] + b[size]) / 2 - F.abs(a[centre] - b[centre])
        return F.greatest(F.least(a[size], b[size], between), F.lit(0.0))

    both = shared("x", "width") * shared("y", "height")
    return both / (a["width"] * a["height"] + b["width"] * b["height"] - both)


def doubled_tracks(rows: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of tracks of one recording that overlap by ``min_overlap`` or more in
    over half of the frames where both have a box.

    Boxes meet only within one frame, so a long recording spreads over its frames.
    Frames where the boxes lie apart are counted for pairs that overlap somewhere,
    not for all pairs of tracks.
    """
    boxes = materialized(track_boxes(rows))
    frame = ["folder", "file_id", "frames"]
    first = boxes.withColumnRenamed("box", "a")
    second = boxes.select(*frame, F.col("object_id").alias("other_id"), F.col("box").alias("b"))
    pair = ["folder", "file_id", "object_id", "other_id"]
    overlap = box_overlap(F.col("a"), F.col("b"))
    touching = (
        first.join(second, frame).where((F.col("object_id") < F.col("other_id")) & (overlap >= min_overlap))
        .select(*pair).distinct()
    )
    found = (
        touching.join(first, list(TRACK_KEY)).join(second, [*frame, "other_id"])
        .groupBy(*pair).agg(
            F.count("*").alias("n_shared"),
            F.count_if(overlap >= min_overlap).alias("n_overlap"),
            F.avg(overlap).alias("mean_overlap"),
        )
        .where(2 * F.col("n_overlap") > F.col("n_shared"))
    )
    counted = rows.where(counted_flag("counted")).select(*TRACK_KEY).distinct()
    one = counted.withColumn("one_counted", F.lit(True))
    other = counted.withColumnRenamed("object_id", "other_id").withColumn("other_counted", F.lit(True))
    return (
        found.join(one, list(TRACK_KEY), "left").join(other, ["folder", "file_id", "other_id"], "left")
        .select(
            *pair, "n_shared", "n_overlap", "mean_overlap",
            (F.col("one_counted").isNotNull() & F.col("other_counted").isNotNull()).alias("both_counted"),
        )
    )
