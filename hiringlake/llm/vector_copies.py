"""Near-duplicate vectors by sorted projection passes.

In each pass, vectors are ordered lexicographically by the signs of random projections, and each
is compared with a bounded window of its neighbours. Pairs are verified by their cosine in double
precision and united across passes. Equal vectors are collapsed first, so copies fill no window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.operators.components import connected_components
from hiringlake.sources.storage import ensure_checkpoint_dir

PASSES, WINDOW, BITS = 24, 96, 62


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _keys(passes: int, seed: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            lengths = np.asarray(batch.column("dims"))
            for dims in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dims))
                if dims not in planes:
                    planes[dims] = np.random.default_rng([seed, dims]).standard_normal((dims, passes * BITS))
                signs = (_matrix(part.column("v")) @ planes[dims] > 0).reshape(-1, passes, BITS)
                values = (signs * (1 << np.arange(BITS, dtype=np.int64)[::-1])).sum(axis=2)
                offsets = pa.array(np.arange(0, values.size + 1, passes, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("rep"), part.column("dims"), part.column("v"), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                    ["rep", "dims", "v", "keys"])
    return keys


def _window_pairs(window: int, least: float):
    def compare(ids: np.ndarray, passes: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows / np.linalg.norm(rows, axis=1)[:, None]
        for at in range(0, len(rows), 512):
            left, right = rows[at:at + 512], rows[at:at + 512 + window]
            i, j = np.nonzero(left @ right.T >= least - 1e-9)
            near = (j > i) & (j <= i + window) & (passes[at + i] == passes[at + j])
            i, j = i[near], j[near]
            cosine = np.einsum("ij,ij->i", left[i], right[j])
            a, b = ids[at + i][cosine >= least], ids[at + j][cosine >= least]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last rows of each batch stay for comparison with the next.
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, passes = (batch.column(c).to_numpy() for c in ("rep", "pass"))
            lengths = batch.column("dims").to_numpy()
            for cut in np.split(np.arange(len(ids)), np.flatnonzero(lengths[1:] != lengths[:-1]) + 1):
                part = (ids[cut], passes[cut], _matrix(batch.column("v").slice(cut[0], len(cut))))
                if kept and kept[2].shape[1] == part[2].shape[1]:
                    part = tuple(np.concatenate(x) for x in zip(kept, part))
                yield from compare(*part)
                kept = tuple(x[-window:] for x in part)
    return pairs


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                passes: int = PASSES, window: int = WINDOW, seed: int = 3) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Vectors are linked when found with a cosine of at least ``least``; ``n_links`` counts the
    others linked directly, copies included, and the component is the smallest id reachable.
    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    and vectors of different lengths never link. Ids must be unique integers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    # -0.0 and 0.0 are one component.
    good = rows.where(usable).select("id", F.transform("v", lambda x: x + F.lit(0.0)).alias("v"))
    groups = good.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    keyed = groups.select("rep", F.size("v").alias("dims"), "v").mapInArrow(
        _keys(passes, seed), "rep long, dims int, v array<double>, keys array<long>")
    ordered = (keyed.select("rep", "dims", "v", F.posexplode("keys").alias("pass", "key"))
               .repartitionByRange("pass", "dims", "key", "rep").sortWithinPartitions("pass", "dims", "key", "rep")
               .select("rep", "dims", "v", "pass"))
    links = ordered.mapInArrow(_window_pairs(window, least), "a long, b long").distinct().checkpoint()
    sizes = groups.select("rep", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(sizes.withColumnRenamed("rep", "b"), "b").groupBy(F.col("a").alias("rep"))
              .agg(F.sum("copies").alias("others")))
    named = (groups.join(linked, "rep", "left")
             .join(connected_components(links).withColumnRenamed("id", "rep"), "rep", "left")
             .select("v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    found = good.join(named, "v").select("id", "n_links", "component_id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def embedding_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vector's links and group among all embeddings."""
    return near_copies(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
