"""Per-group scalers: min-max and robust (median / interquartile range).

Spark ML's scalers fit one global model, and its robust scaler uses
approximate quantiles, so neither fits a per-recording scaler. Min-max is a
grouped aggregate, pre-aggregated map-side and joined back to the rows. For exact
quartiles, a group of up to WHOLE_ROWS rows is brought together and sorted; in a
larger one they are selected from the few values that a sketch leaves in question,
so a large group never sits in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemtally.config import SCALE_EPS
from stemtally.functions.expressions import scale_divisor
from stemtally.operators.materialize import materialized

Made = Callable[[pa.Table], pa.Table]

QUARTILES = (0.25, 0.5, 0.75)
# The sketches' ranks are off by at most one in ACCURACY of a group's values.
ACCURACY = 2000
MARGIN = 2 / ACCURACY
WIDER = (0.01, 0.06)
# Groups of up to so many rows are sorted whole.
WHOLE_ROWS = 200_000


def minmax_scale(
    rows: DataFrame, value: str, keys: Sequence[str], out: str
) -> DataFrame:
    """Scale ``value`` to [0, 1] within each group: (v - lo) / (hi - lo), with a
    divisor of 1 for a constant group; null stays null."""
    stats = rows.groupBy(*keys).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    scaled = (F.col(value) - F.col("_lo")) / scale_divisor(F.col("_hi") - F.col("_lo"))
    return rows.join(stats, list(keys), "left").withColumn(out, scaled).drop("_lo", "_hi")


def _quantile_column(c: str) -> str:
    return f"_q_{c}"


def exact_quartiles(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], margin: float = MARGIN
) -> DataFrame:
    """Per group, exact linear-interpolated quartiles of each column over its
    non-null values (position q * (n - 1) in ascending order, as ``percentile``
    has it), plus the count; a column without values has a count of 0 and no
    quartiles.

    A sketch of each column gives two values between which a quartile must lie,
    about ``margin`` of the values apart on each side. A second pass counts the
    values below and moves only those between, equal ones counted together: a few
    for a small group, and a few in a thousand for a large one. Should a quartile
    lie outside, its group is done again with a wider margin.
    """
    keys = list(keys)
    one = [*keys, "_column"]
    values = [F.col(c).cast("double") for c in columns]
    # With few values the margin must be wide enough to hold the next one.
    margins = [m for m in (margin, *WIDER) if margin <= m < QUARTILES[0]]
    probes = [q + side * m for side in (-1, 1) for m in margins for q in QUARTILES]
    places = range(len(QUARTILES))

    def bounds(i: int, side: int) -> Column:
        bound = F.array(*[F.lit(float("nan" if side else "-inf"))] * len(QUARTILES))  # NaN sorts last
        for m in range(len(margins) - 1, -1, -1):
            first = (side * len(margins) + m) * len(QUARTILES) + 1
            probed = F.slice(f"_probed{i}", first, len(QUARTILES))
            bound = F.when(F.col(f"_n{i}") * margins[m] >= 2, probed).otherwise(bound)
        return bound

    bounded = materialized(
        rows.groupBy(*keys).agg(
            *[F.percentile_approx(v, probes or [0.5], ACCURACY).alias(f"_probed{i}") for i, v in enumerate(values)],
            *[F.count(v).alias(f"_n{i}") for i, v in enumerate(values)],
        ).select(*keys, F.array(*[
            F.struct(F.lit(i).alias("_column"), F.col(f"_n{i}").alias("_n"), bounds(i, 0).alias("_low"), bounds(i, 1).alias("_high"))
            for i in range(len(columns))
        ]).alias("_bounds"))
    )
    # The rows meet one small row per group, and only then become one per column.
    met = _with_group(rows.select(*keys, F.array(*values).alias("_value")), bounded, keys).select(
        *keys, F.inline(F.arrays_zip("_value", "_bounds"))
    ).select(*keys, "_bounds.*", "_value")
    value = F.col("_value")
    # All values below the bounds count as one.
    cells = F.array(*[
        F.when(value < F.col("_low")[k], F.lit(float("-inf"))).when(value <= F.col("_high")[k], value) for k in places
    ])
    up_to = F.sum("_count").over(Window.partitionBy(*one, "_place").orderBy("_value"))
    wanted = F.get(F.array(*[F.lit(q) for q in QUARTILES]), F.col("_place")) * (F.col("_n") - 1)
    ranked = (
        met.select(*one, "_n", F.posexplode(cells).alias("_place", "_value")).where("_value is not null")
        .groupBy(*one, "_n", "_place", "_value").agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("_end", up_to).withColumn("_wanted", wanted)
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_count")), F.col("_value")))

    part = F.col("_wanted") - F.floor("_wanted")
    quartile = F.when(F.col("_part") == 0, F.col("_from")).otherwise(
        (1 - F.col("_part")) * F.col("_from") + F.col("_part") * F.col("_to")
    )
    if margins:  # One among the values below its bound was missed.
        quartile = F.when(F.col("_from") > float("-inf"), quartile)
    quartiles = (
        ranked.groupBy(*one, "_place")
        .agg(value_at(F.floor("_wanted")).alias("_from"), value_at(F.ceil("_wanted")).alias("_to"), F.first(part).alias("_part"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(
            F.struct(F.col("_column") * len(QUARTILES) + F.col("_place"), quartile)
        )).alias("_quartiles"))
    )
    found = materialized(_with_group(bounded, quartiles, keys, "left").select(
        *keys,
        *[
            F.when(F.col("_bounds")[i]["_n"] > 0, F.array(*[F.col("_quartiles")[len(QUARTILES) * i + k] for k in places]))
            .alias(_quantile_column(c)) for i, c in enumerate(columns)
        ],
        *[F.col("_bounds")[i]["_n"].alias(f"_n_{c}") for i, c in enumerate(columns)],
    ))
    outside = F.lit(False)
    for c in columns:
        outside |= F.coalesce(F.exists(_quantile_column(c), lambda q: q.isNull()), F.lit(False))
    missed = found.where(outside).select(*keys)
    if missed.isEmpty():
        return found
    again = exact_quartiles(_with_group(rows, missed, keys), columns, keys, 8 * margin)
    return found.where(~outside).unionByName(again)


def _with_group(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join with one small row per group on its keys; without any, all rows are one group."""
    return left.join(F.broadcast(right), keys, how) if keys else left.crossJoin(right)


def _quartiles(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """A column's values, which of them are missing, and the quartiles of the others."""
    missing = column.is_null().to_numpy()
    values = column.fill_null(0.0).to_numpy()
    ordered = np.sort(values[~missing])
    if not len(ordered):
        return values, missing, None
    place = np.array(QUARTILES) * (len(ordered) - 1)
    low, part = ordered[np.floor(place).astype(int)], place % 1
    between = (1 - part) * low + part * ordered[np.ceil(place).astype(int)]
    return values, missing, np.where(part == 0, low, between)


def _scaled_group(columns: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    def scale(group: pa.Table) -> pa.Table:
        for c in columns:
            values, missing, q = _quartiles(group.column(c))
            if q is not None:
                spread = q[2] - q[0]
                scaled = (values - q[1]) / (1.0 if spread < SCALE_EPS else spread)
                group = group.set_column(group.column_names.index(c), c, pa.array(scaled, mask=missing))
        return group

    return scale


def _quartile_group(columns: Sequence[str], keys: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    def fit(group: pa.Table) -> pa.Table:
        out = {k: group.column(k).slice(0, 1) for k in keys}
        for c in columns:
            _, missing, q = _quartiles(group.column(c))
            out[_quantile_column(c)] = pa.array([q], pa.list_(pa.float64()))
            out[f"_n_{c}"] = pa.array([len(missing) - missing.sum()], pa.int64())
        # A group without rows has no fit.
        return pa.table({name: values.slice(0, group.num_rows) for name, values in out.items()})

    return fit


def split_by_size(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that fit in a task, and those of larger groups if there are any."""
    return _by_size(rows, keys, rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")))


def _by_size(rows: DataFrame, keys: Sequence[str], sizes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that fit in a task, and those of larger groups if there are any.
    Larger groups are few, so their keys and quartiles are sent to the rows."""
    large = materialized(sizes.where(F.col("n_rows") > WHOLE_ROWS).select(*keys))
    if large.isEmpty():
        return rows, None
    large = F.broadcast(large)
    return rows.join(large, list(keys), "left_anti"), rows.join(large, list(keys), "left_semi")


def scale_whole_groups(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], made: Made | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """``robust_scale`` for groups that each fit in a task. ``made`` may first turn each
    group into the rows to scale, which then have the ``schema``."""
    return rows.groupBy(*keys).applyInArrow(_after(made, _scaled_group(columns)), schema or rows.schema)


def whole_group_quartiles(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], made: Made | None = None
) -> DataFrame:
    """Each group's quartiles and counts, for groups that each fit in a task. ``made`` as
    for ``scale_whole_groups``."""
    types = ", ".join(f"{_quantile_column(c)} array<double>, _n_{c} long" for c in columns)
    named = ", ".join(f"{k} {dict(rows.dtypes)[k]}" for k in keys)
    return rows.groupBy(*keys).applyInArrow(_after(made, _quartile_group(columns, keys)), f"{named}, {types}")


def _after(made: Made | None, then: Made) -> Made:
    return then if made is None else lambda group: then(made(group))


def robust_scale(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], sizes: DataFrame) -> DataFrame:
    """Replace each column (doubles) by (v - median) / (q75 - q25) within its group; a
    spread below the constant tolerance divides by 1, null stays null. ``sizes`` has
    the keys and ``n_rows`` of each group."""
    other = [c for c in rows.columns if c not in columns]
    rows = rows.select(*other, *columns)
    small, large = _by_size(rows, keys, sizes)
    scaled = scale_whole_groups(small, columns, keys)
    if large is None:
        return scaled
    stats = exact_quartiles(materialized(large.select(*keys, *columns)), columns, keys)
    divisors = [
        F.struct(F.col(_quantile_column(c))[1].alias("middle"), scale_divisor(
            F.col(_quantile_column(c))[2] - F.col(_quantile_column(c))[0]
        ).alias("divisor")).alias(f"_fit_{c}") for c in columns
    ]
    joined = large.join(F.broadcast(stats.select(*keys, *divisors)), list(keys), "left")
    return scaled.unionByName(joined.select(
        *other, *[((F.col(c) - F.col(f"_fit_{c}.middle")) / F.col(f"_fit_{c}.divisor")).alias(c) for c in columns]
    ))


def quartile_table(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], sizes: DataFrame) -> DataFrame:
    """The robust-scaler fit in long form: one row per group and column with
    n_values, q25, median, q75 and the divisor used. ``sizes`` as for ``robust_scale``."""
    small, large = _by_size(rows.select(*keys, *columns), keys, sizes)
    stats = whole_group_quartiles(small, columns, keys)
    if large is not None:
        stats = stats.unionByName(exact_quartiles(materialized(large), columns, keys))
    return quartile_rows(stats, columns, keys)


def quartile_rows(stats: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per group and column from each group's quartiles and counts."""
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_n_{c}").alias("n_values"),
            F.col(_quantile_column(c))[0].alias("q25"),
            F.col(_quantile_column(c))[1].alias("median"),
            F.col(_quantile_column(c))[2].alias("q75"),
        )
        for c in columns
    ])
    return (
        stats.select(*keys, F.explode(entries).alias("e"))
        .select(*keys, "e.*")
        .withColumn("divisor", scale_divisor(F.col("q75") - F.col("q25")))
    )


def approx_quartile_table(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles per group and column from a mergeable sketch, with a
    rank error of about n / accuracy; memory per group is bounded by the sketch,
    whatever the group's size. n_values is exact."""
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c), list(QUARTILES), accuracy).alias(_quantile_column(c)))
        aggs.append(F.count(c).alias(f"_n_{c}"))
    stats = rows.groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_n_{c}").alias("n_values"),
            F.col(_quantile_column(c))[0].cast("double").alias("q25"),
            F.col(_quantile_column(c))[1].cast("double").alias("median"),
            F.col(_quantile_column(c))[2].cast("double").alias("q75"),
        )
        for c in columns
    ])
    return stats.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.*")
