"""Similarity join of documents on the Jaccard similarity of their word shingles.

Texts with equal shingle sets are collapsed first. The rest meet in blocks of equal MinHash
signatures; a pair at the threshold of 0.8 shares no block with a probability under 1e-8.
Large blocks are cut into tiles, and each two tiles are searched together, apart from the others.
Within a block, shingles are hashed into groups and each text becomes the point of its group
counts. An R-tree over these points rules pairs out by the sum of coordinate minima, which
bounds their overlap; survivors are verified on the shingle sets. Only links that join two
components leave a block, so a group of many near copies gives few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.operators.components import connected_components
from hiringlake.llm.words import runs, shingle_set, word_hashes
from hiringlake.sources.storage import ensure_checkpoint_dir

BANDS, ROWS = 36, 4
_HASHES = np.random.default_rng(5).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_JOINERS = np.random.default_rng(6).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LEAF = 32
#: Texts and shingles of a tile, so that two tiles fit into the memory of one task.
TILE, TILE_SHINGLES = 4096, 4_000_000


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[i:i + 1024, None] * _HASHES).min(axis=0), out=lowest)
    lowest = lowest ^ (lowest >> np.uint64(29))
    return ((lowest.reshape(BANDS, ROWS) * _JOINERS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, hashes, size)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(_band_keys(found) if len(found) else np.empty(0, np.int64))
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["id", "n", "digest", "keys"])
    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            found = [shingle_set(t, hashes, size).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])
    return sets


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that suffice to connect all similar ones.

    Two non-empty sets are similar when 100 * overlap >= percent * union.
    """
    m = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(size)
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    groups = 1 << int(np.clip(np.ceil(np.log2(max(1.0, np.median(size) / 2))), 4, 10))
    owner = np.repeat(np.arange(m), size)
    points = np.bincount(owner * groups + (values[flat] >> np.uint64(54)).astype(np.int64) % groups,
                         minlength=m * groups).reshape(m, groups).astype(np.int32)
    # Leaves hold points of similar size, then of similar largest coordinate.
    slab = np.empty(m, np.int64)
    slab[np.argsort(size, kind="stable")] = np.arange(m) // (LEAF * 8)
    order = np.lexsort((points.argmax(axis=1), slab))
    starts = np.arange(0, m, LEAF)
    points = points[order]
    high = np.maximum.reduceat(points, starts)
    least = np.minimum.reduceat(size[order], starts)

    root = list(range(m))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, marked = [], np.zeros(len(values), bool)
    for at in range(m - 1):
        i = order[at]
        point, n = points[at], size[i]
        first = at // LEAF
        near = np.minimum(high[first:], point).sum(axis=1) * (100 + percent) >= percent * (least[first:] + n)
        if not near.any():
            continue
        rows = ((np.flatnonzero(near) + first)[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = rows[(rows > at) & (rows < m)]
        bound = np.minimum(points[rows], point).sum(axis=1)
        rows = rows[bound * (100 + percent) >= percent * (size[order[rows]] + n)]
        if not len(rows):
            continue
        own = flat[ends[i] - n:ends[i]]
        marked[own] = True
        for j in order[rows]:
            if top(i) != top(j):
                shared = int(np.count_nonzero(marked[flat[ends[j] - size[j]:ends[j]]]))
                if 100 * shared >= percent * (n + size[j] - shared):
                    links.append((int(i), int(j)))
                    root[max(top(i), top(j))] = min(top(i), top(j))
        marked[own] = False
    return links


def _block_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for block in runs(batches, "key"):
            ids = block.column("id").to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
            for i, j in joining_links(sets, percent):
                a.append(ids[i])
                b.append(ids[j])
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def tiled(members: DataFrame, tile: int = TILE, shingles: int = TILE_SHINGLES) -> DataFrame:
    """(id, key) of the groups to search, from (id, key, members, shingles) with the totals of each block.

    A small block is one group. Of a larger one, each two tiles are a group, so any two texts meet.
    """
    tiles = F.ceil(F.greatest(F.col("members") / tile, F.col("shingles") / shingles)).cast("long")
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda x: x != F.col("own"))
    pairs = F.transform(others, lambda x: F.xxhash64("key", F.least(x, "own"), F.greatest(x, "own")))
    return (members.withColumn("tiles", tiles).withColumn("own", own)
            .select("id", F.explode(F.when(F.col("tiles") > 1, pairs).otherwise(F.array("key"))).alias("key")))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Two documents are linked when the overlap of their distinct ``size``-word shingles is at
    least ``percent`` of the union. A text with fewer words is one shingle; null texts and
    texts without words have none and are linked with nothing. Equal texts are always linked.
    The component is the smallest id reachable over links. Ids must be unique integers; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = texts.mapInArrow(_sketches(size), "id long, n long, digest binary, keys array<long>").checkpoint()
    groups = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("rep"))
    keyed = (sketches.join(groups.select(F.col("rep").alias("id")), "id", "left_semi")
             .select("id", "n", F.explode("keys").alias("key")))
    # Blocks with equal members are searched once.
    blocks = (keyed.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"), F.bit_xor(F.xxhash64("id")).alias("who"))
              .where("members > 1").groupBy("members", "shingles", "who").agg(F.min("key").alias("key")))
    members = tiled(keyed.join(blocks, "key")).checkpoint()
    sets = (texts.join(members.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_sets(size), "id long, shingles binary"))
    links = (members.join(sets, "id").repartition("key").sortWithinPartitions("key", "id")
             .mapInArrow(_block_links(percent), "a long, b long"))
    found = connected_components(links).select(F.col("id").alias("rep"), "component")
    named = groups.join(found, "rep", "left").select("digest", F.coalesce("component", "rep").alias("component"))
    return sketches.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))


def document_similarity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shingle count and group of similar documents."""
    return similar_components(spark.read.parquet(f"{source_dir}/documents.parquet"))


def keep_first_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without those that are similar to one with a smaller id."""
    groups = similar_components(docs)
    return docs.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
