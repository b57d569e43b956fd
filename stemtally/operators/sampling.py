"""Class balancing by exact-size sampling with replacement, and class weights.

``DataFrame.sample(True, f)`` returns a random number of rows, so it cannot
replace the negatives by *exactly* as many draws as there are positives.
Instead the negatives are numbered 0..N-1 in a fixed order, and draw ``i``
takes negative number ``h(i) mod N``, where ``h(i)`` is the integer value of
the first 15 hexadecimal digits of ``md5('<seed>:<i>')``. The result depends
only on the data, never on partitioning, and is stated identically in SQL.

Scale: rows are range-partitioned in their order and numbered within each
partition; one count per partition gives the partition's offset, so no task
sees more than its own slice. The draws come from ``spark.range`` and meet
their negatives in an equi-join, with a negative that is drawn many times
joined in as many copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemtally.config import FEATURES, SEED
from stemtally.operators.materialize import materialized
from stemtally.operators.ordered import SLICE

BALANCED_COLUMNS = (
    "file_id", "row_seq", "draw_id", "name", "object_id", "ground_truth", *FEATURES,
)


class ClassMissingError(ValueError):
    """Balancing needs rows of both classes."""


def draw_hash(index: F.Column, seed: int = SEED) -> F.Column:
    """Integer value of the first 15 hex digits of md5('<seed>:<index>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), index.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def number_rows(rows: DataFrame, order: Sequence[str], out: str = "neg_index") -> DataFrame:
    """Number rows 0..n-1 in ascending ``order``, which must tell all rows apart.
    Strings compare by UTF-8 bytes, Spark's default order; nulls come first."""
    sliced = materialized(rows.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()))
    # One row per partition.
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(SLICE).count().select(
        SLICE, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(SLICE).orderBy(*order)
    return (
        sliced.withColumn("_place", F.row_number().over(within))
        .join(offsets, SLICE)
        .withColumn(out, F.col("_offset") + F.col("_place") - 1)
        .drop(SLICE, "_offset", "_place")
    )


def class_counts(rows: DataFrame, label: str = "ground_truth") -> tuple[int, int]:
    """(positives, negatives): one aggregate, two numbers to the driver."""
    got = rows.agg(
        F.sum(F.col(label).cast("long")).alias("p"),
        F.sum((~F.col(label)).cast("long")).alias("n"),
    ).first()
    return int(got["p"] or 0), int(got["n"] or 0)


def balance_classes(
    rows: DataFrame,
    seed: int = SEED,
    order: Sequence[str] = ("file_id", "row_seq"),
    label: str = "ground_truth",
    keep: Sequence[str] = BALANCED_COLUMNS,
) -> DataFrame:
    """Keep every positive row once (draw_id null) and replace the negatives by
    exactly as many draws with replacement as there are positives (draw_id i).

    Raises ClassMissingError when either class is empty. Positives are never
    resampled, even when they are the majority.
    """
    spark: SparkSession = rows.sparkSession
    # Counted once, then read again for the positives and the numbering.
    rows = materialized(rows)
    n_pos, n_neg = class_counts(rows, label)
    if n_pos == 0 or n_neg == 0:
        raise ClassMissingError(
            f"class balancing needs both classes, found {n_pos} positive and {n_neg} negative rows"
        )
    base = [c for c in keep if c != "draw_id"]
    positives = rows.where(F.col(label)).select(
        *[F.lit(None).cast("bigint").alias("draw_id") if c == "draw_id" else F.col(c) for c in keep]
    )
    negatives = number_rows(rows.where(~F.col(label)), order).select("neg_index", *base)
    draws = spark.range(n_pos).select(
        F.col("id").alias("draw_id"),
        F.pmod(draw_hash(F.col("id"), seed), F.lit(n_neg)).alias("neg_index"),
    )
    # A negative that is drawn many times is joined in as many copies, so that its
    # draws spread over tasks; the copies never outnumber the draws by much.
    copies = max(1, n_pos // n_neg)
    draws = draws.withColumn("copy", F.pmod("draw_id", F.lit(copies)))
    negatives = negatives.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))
    drawn = draws.join(negatives, ["neg_index", "copy"], "inner").select(*keep)
    return positives.unionByName(drawn)


def class_weights(rows: DataFrame, label: str = "ground_truth") -> DataFrame:
    """Weight n / (2 * n_c) per class present, so both classes weigh the same."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("n_rows").over(total).cast("double") / (F.lit(2.0) * F.col("n_rows"))
    )
