"""Tracks that follow one stem twice, on small recordings made up for the test."""

from __future__ import annotations

from stemtally.operators.overlap import doubled_tracks

SCHEMA = (
    "folder string, file_id string, row_seq long, object_id long, centroids_x double, centroids_y double, "
    "aspect_ratio double, area double, frames long, counted string"
)


def rows(track: int, places: list[tuple], counted: str = "True") -> list[tuple]:
    return [
        ("pending", "a.csv", 100 * track + i, track, x, 50.0, 1.0, area, frame, counted)
        for i, (frame, x, area) in enumerate(places)
    ]


def test_pairs_need_most_of_their_common_frames(spark):
    nan, inf = float("nan"), float("inf")
    made = (
        rows(1, [(f, 10.0 * f, 100.0) for f in range(4)])
        + rows(2, [(0, 0.0, 100.0), (1, 12.0, 100.0), (2, 90.0, 100.0), (9, 90.0, 100.0)], "False")
        # Half of the common frames is not enough.
        + rows(3, [(2, 20.0, 100.0), (3, 70.0, 100.0)])
        # Only the first box of a frame counts, and rows without a size have none.
        + rows(4, [(0, 0.0, 0.0), (0, 0.0, 100.0), (0, 500.0, 100.0), (1, nan, 100.0), (2, 20.0, inf), (3, None, 100.0)])
    )
    found = {}
    for side in (1, -1):  # A mirrored picture has the same pairs.
        turned = [(*r[:4], None if r[4] is None else side * r[4], *r[5:]) for r in made]
        got = doubled_tracks(spark.createDataFrame(turned, SCHEMA)).collect()
        found[side] = {(r.object_id, r.other_id): (r.n_shared, r.n_overlap, r.both_counted) for r in got}
    assert found[1] == found[-1] == {(1, 2): (3, 2, False), (1, 4): (1, 1, True), (2, 4): (1, 1, False)}
