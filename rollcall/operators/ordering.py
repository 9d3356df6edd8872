"""Arrival order: keep-first deduplication and dense, ordered ids.

Keep-first is written as an aggregation, not a window: ``min`` over a struct
whose leading fields are the order columns is combined map-side, so a key
holding a third of all rows shrinks to one row per map task before the
shuffle instead of landing whole in a single window task.

Dense ids (1..N in a total order) avoid a global single-partition window.
Rows are range-partitioned on the order, sorted within partitions and
numbered locally; per-partition counts (one row per partition, a size bound
by construction) give each partition its offset.  The numbered rows are
written once (partition number and local position included) so the sampled
range bounds, and thus the ids, stay fixed if a lost executor forces a
recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import scratch_folder

_FIRST = "__first"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that comes first in ``order``.

    ``order`` should make rows unique within a key; remaining ties are broken
    by the other columns, so the result is deterministic either way.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias(_FIRST)
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"{_FIRST}.{c}").alias(c) for c in order + payload]
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and
    read it back.

    Used where an expensive frame (cleaned and parsed raw input, numbered rows)
    feeds several branches of one job: each branch reads the written rows
    instead of recomputing them, and the lineage a lost executor would replay
    ends here.  The written table also carries file-size statistics, so the
    planner broadcasts it in joins only when it is measurably small.  The
    folder goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "working")
    df.write.parquet(path)
    return spark.read.parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides, however small ``df`` looks.

    The planner sizes exploded rows by the compressed files that they came from.  It would
    take many times its broadcast limit into the driver's memory.
    """
    return df.hint("merge")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that comes last in ``order`` (map-side combined)."""
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    last = F.max(F.struct(*[F.col(c) for c in order + payload])).alias(_FIRST)
    return df.groupBy(*keys).agg(last).select(
        *keys, *[F.col(f"{_FIRST}.{c}").alias(c) for c in order + payload]
    )


def dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    offset: DataFrame | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``offset + 1 .. offset + N`` in ascending ``order``.

    ``order`` must be a total order (unique per row) for the ids to be
    reproducible.  ``offset`` is an int or a one-row frame from
    :func:`id_high_water_mark`, joined on as a scalar.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count the range exchange uses the session's shuffle
    # partitions and adaptive execution may merge neighbouring small ranges;
    # merged ranges stay contiguous, so local positions still follow the order.
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    numbered = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .withColumn("__local", F.col("__pos") - F.shiftleft(F.col("__part").cast("bigint"), 33))
        .drop("__pos")
    )
    numbered = materialize(numbered)
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__start")
    )
    out = numbered.join(F.broadcast(offsets), "__part")
    base = F.col("__start") + F.col("__local") + F.lit(1)
    if isinstance(offset, DataFrame):
        base = base + offset.select(offset.columns[0]).scalar()
    elif offset:
        base = base + F.lit(int(offset))
    return out.withColumn(id_col, base.cast("bigint")).drop("__part", "__local", "__start")


def id_high_water_mark(stored: DataFrame, id_col: str) -> DataFrame:
    """One row, one column: the largest stored id, 0 for an empty table.

    New ids continue after it, so ids are never reused while rows are only
    appended.
    """
    return stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("high_water_mark"))
