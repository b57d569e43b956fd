"""Materializing an intermediate result that several branches of a plan read.

A row table that feeds both a grouped statistic and the join of that
statistic back onto the rows would otherwise be recomputed, scan and shuffle
included, once per branch. ``materialized`` writes it once to the session's
reliable checkpoint folder (``spark.checkpoint.dir``) and reads it back with
its partitioning and ordering kept, which also cuts the lineage, so a lost
executor never forces a recomputation from the source.

Such files stay until the session cleans them up. A job whose result has been written
or collected can give them back at once:

    with released(spark):
        jobs.evaluate_model(spark, tables_dir).write.parquet(path)
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stemtally.session import checkpoint_dir
from stemtally.sources import fs

# Checkpoint files written inside the innermost ``released`` of this thread.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end, the checkpoints that ``materialized`` writes inside. What
    was computed inside must be written or collected by then."""
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for path in written:
            fs.delete(spark, path)


def ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Point the context at the session's ``spark.checkpoint.dir`` when it has
    not been set yet; False when the session names no checkpoint folder."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isDefined():
        return True
    conf = checkpoint_dir(spark)
    if not conf:
        return False
    sc.setCheckpointDir(conf)
    return True


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the reliable checkpoint folder and read back."""
    if not ensure_checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job")
    out = df.checkpoint(eager=True)
    written = _written.get()
    if written is not None:
        file = out._jdf.queryExecution().logical().rdd().getCheckpointFile()
        if file.isDefined():
            written.append(file.get())
    return out


def materialized_partitioned(df: DataFrame) -> DataFrame:
    """``materialized`` for a result hashed on its key with a fixed partition
    count, keeping that partitioning on the table read back.

    Adaptive execution hides a plan's output partitioning, so the checkpoint
    is planned without it; meant for plans of exchanges, windows and
    aggregates on one key, where adaptive execution has no join to re-plan.
    Later joins and aggregates on the key then move only their other side.
    """
    spark = df.sparkSession
    key = "spark.sql.adaptive.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return materialized(df)
    finally:
        spark.conf.set(key, old)
