"""Neighbour lookups that stay parallel inside one huge group.

A window partitioned by a group key runs each group in one task, also a
recording that holds a third of all rows. Here a group's rows are first range-partitioned on (group, order). The range
partitioner samples the data, so a large group spans many partitions
("slices"), and a slice is bounded by the partition size. Work then runs per
(slice, group), and a small table with one row per (slice, group) carries what
crosses slice boundaries: the last row of the previous slice. That table has at most one row per partition for a
group, whatever the group's size.

The sliced table is materialized once, so the slice numbers stay fixed for
every branch that reads them, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemtally.operators.materialize import materialized

SLICE = "_slice"


def _with_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE, F.spark_partition_id())


def ordered_lag(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``_prev`` (a struct of ``order`` and ``columns``) holding the previous row
    of the group in ascending ``order`` (nulls first, as a window sorts), or null
    on a group's first row; ``order`` must be unique within a group.

    This is ``lag`` over ``Window.partitionBy(keys).orderBy(order)`` without
    putting a group in one task.
    """
    carried = [order, *[c for c in columns if c != order]]
    s = materialized(_with_slice(df.repartitionByRange(*keys, order)))
    w = Window.partitionBy(SLICE, *keys).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    here = F.struct(*[F.col(c) for c in carried])
    s = s.select(
        "*",
        F.lag(here).over(w).alias("_prev_in_slice"),
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_in_slice"),
    )
    lasts = s.where(F.col("_pos") == F.col("_in_slice")).select(
        SLICE, *keys, F.struct(*[F.col(c) for c in carried]).alias("_last")
    )
    carry = lasts.select(
        F.col(SLICE).alias("_c_slice"), *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_carry"),
    )
    cond = F.col(SLICE) == F.col("_c_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = s.join(carry, cond, "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev_in_slice"))
    return joined.select(*df.columns, prev.alias("_prev"))
