"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(id, component) of every node with a link; the component is its smallest node.

    ``edges`` has two columns of one orderable type, in any direction and with repeats;
    rows with a null and self-links say nothing and are left out. Each round works on
    joins and minima only, so a node with many links is never gathered in one place, and
    ends in a checkpoint, so that lost executors cost one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    x, y = (F.col(c) for c in edges.columns)
    edges = (edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"), (x != y).alias("real"))
             .where("real").select("a", "b").distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
    raise RuntimeError(f"links still change after {max_rounds} rounds")
