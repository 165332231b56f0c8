"""Ranking helpers that never send an unbounded group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeshare.sources.workspace import checkpoint_dir


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position over the whole frame in ``order``.

    ``order`` must be a total order (end it with a unique key).  The frame is
    range-partitioned on ``order``, the partition index is stored with every
    row and the result is checkpointed, so the per-partition counts and the
    numbering inside each partition are taken from the same materialized
    layout.  Only one row per partition reaches the offsets table.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    # One offsets row per partition: bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    The limit runs as a distributed top-k; the numbering then sees at most
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """``top_rows`` for a bounded ``k``; ``global_positions`` without one."""
    if k is None:
        return global_positions(df, order, name)
    return top_rows(df, order, k, name)
