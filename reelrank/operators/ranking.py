"""Ordering helpers: per-group top-k and a distributed global rank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import shuffle_partitions

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """``row_number`` per group by ``order``; with ``k`` only ranks 1..k are kept.

    With a limit Spark plans a ``WindowGroupLimit`` that cuts every group to k
    rows before the shuffle, so a group's size never reaches one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted; each row's position inside its
    partition comes from ``monotonically_increasing_id`` and the partition's
    offset from a prefix sum over per-partition counts (one row per
    partition, so that side is bounded by the partition count).  ``order``
    must be a total order for the numbering to be deterministic.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    sorted_rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Persisted, not checkpointed: the ids are recomputed identically from the
    # range shuffle if a block is lost, because the order is total.
    with_id = sorted_rows.withColumn("_rid", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    with_id = with_id.withColumn("_pid", F.shiftright("_rid", LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    )
    counts = with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    ranked = with_id.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_off") + F.col("_local") + 1).cast("int")
    )
    return ranked.drop("_rid", "_pid", "_local", "_off")
