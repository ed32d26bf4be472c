"""Pick one whole record per key by an explicit order.

These are aggregates (``min_by``/``max_by`` over a struct), not windows: Spark
combines them map-side before the shuffle, so a hot key costs one partial row per
input partition instead of a sorted run of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str] | str | Column) -> Column:
    if isinstance(order, Column):
        return order
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def _pick(df: DataFrame, keys: Sequence[str], order, cols: Sequence[str] | None, fn) -> DataFrame:
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    picked = fn(F.struct(*[F.col(c) for c in cols]), _order(order)).alias("_picked")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col("_picked")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order, cols: Sequence[str] | None = None) -> DataFrame:
    """The record with the smallest ``order`` for each key (first sighting wins)."""
    return _pick(df, keys, order, cols, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order, cols: Sequence[str] | None = None) -> DataFrame:
    """The record with the greatest ``order`` for each key (last sighting wins)."""
    return _pick(df, keys, order, cols, F.max_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "load_date",
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Type-1 history: the whole row with the greatest load date per key."""
    return last_per_key(df, keys, order, cols)
