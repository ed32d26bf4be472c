"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Keep child rows whose key exists in the parent (a left semi join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return child.join(parent.select(*keys), keys, "left_semi")


# Largest row count a side may have to be broadcast on the strength of a check.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap; above the
    bound the join is left to the planner (a shuffle join, or a broadcast that
    adaptive execution chooses from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, tasks: int = 32) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row per ``key``, however many rows share a key.

    Rows of one key are dealt over up to ``tasks`` groups by a hash of ``spread_by``, and the table's
    row is copied once for each group that exists, so a key that holds a third of all rows is no
    third of the work of one task. NULL keys find nothing.
    """
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64(spread_by), F.lit(tasks)))
    copies = dealt.where(F.col(key).isNotNull()).select(key, "_deal").distinct().join(table, key)
    return dealt.join(copies, [key, "_deal"], "left").drop("_deal")
