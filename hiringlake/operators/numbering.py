"""Consecutive numbering of rows in a global order, without a single-task window.

Rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row count of all earlier partitions. Only one small row per
partition meets in a global window, so the work stays spread however many rows
there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir


def sequence_numbers(df: DataFrame, order: Sequence[str], start: Column | int = 1,
                     name: str = "seq_no", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = num_partitions or spark.sparkContext.defaultParallelism
    # Range boundaries are sampled anew each time a plan runs, so both uses below must read one
    # stored partitioning; otherwise they disagree and numbers repeat.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to window and broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, ["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (start_col + F.col("_before") + F.col("_local") - 1).cast("bigint")) \
        .drop("_part", "_local", "_before")
