"""Data-quality checks that return counts of violating rows instead of failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``duplicate_keys``: distinct non-NULL key values occurring more than once."""
    all_set = F.lit(True)
    for k in keys:
        all_set = all_set & F.col(k).isNotNull()
    non_null = df.where(all_set)
    counts = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))


def null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``null_keys``: rows with any key column NULL."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.agg(F.count_if(any_null).alias("null_keys"))


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: duplicate_keys (distinct non-NULL keys seen more than once) and
    null_keys (rows with a NULL key column), from a single grouped pass."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return groups.agg(
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL value and no equal parent key (a left anti join)."""
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    return values.join(parent.select(F.col(parent_key).alias("_v")), "_v", "left_anti")


def orphan_summary(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: orphan_rows and orphan_values (distinct, ascending).

    Orphan values are first made distinct with a count, so the final array holds
    one entry per missing key, not one per child row.
    """
    per_value = orphans(child, column, parent, parent_key).groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.array_sort(F.collect_list("_v")).alias("orphan_values"),
    )
