"""Top-n rows per group, skew-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    place: str = "place", tie_key: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n inside each group by ``order`` (which must be a total order).

    Ranking runs in two steps: first inside (group, hash bucket of ``tie_key``),
    keeping n rows per bucket, then over at most n x buckets survivors per group.
    A group holding a large share of all rows is thus ranked by many tasks.
    """
    if tie_key is not None:
        bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= n).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w).cast("int")).where(F.col(place) <= n)
