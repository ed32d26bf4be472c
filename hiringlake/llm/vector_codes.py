"""Vectors compressed to one byte per part, with codebooks learned by Lloyd's rounds.

Each vector is cut into equal parts; a part is coded as the nearest entry of its position's
codebook. A round assigns all parts and then moves every entry to the mean of its parts. Between
rounds each part keeps its entry and the exact distance to it. While that entry stays where it is,
only entries that moved can have come nearer, so only these are compared; a part whose own entry
moved is compared with all. All arithmetic is on integers, so results don't depend on how rows are
dealt over tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.operators.joins import spread_lookup
from hiringlake.sources.storage import ensure_checkpoint_dir

#: Components beyond this size, once scaled, could overflow 64-bit distances.
LIMIT = 1 << 28


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    return ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)


def assign(vectors: np.ndarray, codebooks: np.ndarray, before: np.ndarray | None = None,
           codes: np.ndarray | None = None, distances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and the distance to it; of equally near ones, the first.

    ``vectors`` has the shape (rows, positions, width) and ``codebooks`` (positions, entries, width).
    With the codebooks ``before``, ``codes`` and ``distances`` are the result for them.
    """
    rows = np.arange(len(vectors))
    if before is None:
        codes = np.zeros(vectors.shape[:2], np.int64)
        distances = np.zeros(vectors.shape[:2], np.int64)
    for p, entries in enumerate(codebooks):
        moved = np.ones(len(entries), bool) if before is None else (entries != before[p]).any(axis=1)
        lost = moved[codes[:, p]]
        found = _distances(vectors[lost, p], entries)
        codes[lost, p] = nearest = found.argmin(axis=1)
        distances[lost, p] = found[np.arange(len(found)), nearest]
        if moved.any() and not moved.all():
            held, active = rows[~lost], np.flatnonzero(moved)
            found = _distances(vectors[held, p], entries[active])
            nearest = found.argmin(axis=1)
            distance, entry = found[np.arange(len(found)), nearest], active[nearest]
            closer = (distance < distances[held, p]) | ((distance == distances[held, p]) & (entry < codes[held, p]))
            codes[held[closer], p], distances[held[closer], p] = entry[closer], distance[closer]
    return codes, distances


def _sums(vectors: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per position and entry: the componentwise sum of its parts, then their number."""
    rows, positions, width = vectors.shape
    out = np.zeros((positions, entries, width + 1), np.int64)
    for p in range(positions):
        np.add.at(out[p, :, :width], codes[:, p], vectors[:, p])
        out[p, :, width] = np.bincount(codes[:, p], minlength=entries)
    return out


def _integers(vectors: DataFrame, vector_col: str, columns: Sequence[str], scale: int) -> DataFrame:
    """The kept columns and ``vector``: floor(scale * x) of every component, as 32-bit integers."""
    whole = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    schema = vectors.select(*columns).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            found = np.floor(np.asarray(lists.flatten(), np.float64) * scale)
            if (np.abs(found) > LIMIT).any():
                raise ValueError(f"vector components must not exceed {LIMIT / scale} in size")
            data, ends = found.astype("<i4"), np.cumsum([0, *lists.value_lengths().to_pylist()])
            rows = [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.binary())], [*columns, "vector"])

    chosen = vectors.where(whole).select(*columns, F.col(vector_col).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(convert, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema] + ["vector binary"]))


def _assigned(table: DataFrame, columns: Sequence[str], codebooks: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Rows with their codes and distances, and one row for each task that only has ``sums``."""
    positions, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, entries, width + 1), np.int64)
        names, kinds = [*columns, "vector", "codes", "distances", "sums"], None

        def matrix(column: pa.Array, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64).reshape(len(column), positions, -1)

        for batch in batches:
            kinds = [c.type for c in batch.columns[:len(columns)]]
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), "<i4")
            if vectors.shape[2] != width:
                raise ValueError("vectors differ in length")
            state = () if before is None else (matrix(batch.column("codes"), "u1")[..., 0],
                                               matrix(batch.column("distances"), "<i8")[..., 0])
            codes, distances = assign(vectors, codebooks, before, *state)
            total += _sums(vectors, codes, entries)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:len(columns)], batch.column("vector"),
                pa.array([r.tobytes() for r in codes.astype("u1")], pa.binary()),
                pa.array([r.tobytes() for r in distances.astype("<i8")], pa.binary()),
                pa.nulls(len(vectors), pa.list_(pa.int64()))], names)
        if kinds is not None:
            yield pa.RecordBatch.from_arrays([
                *(pa.nulls(1, kind) for kind in kinds), *(pa.nulls(1, pa.binary()) for _ in range(3)),
                pa.array([total.ravel().tolist()], pa.list_(pa.int64()))], names)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.select(*columns).schema)
    return table.mapInArrow(run, f"{kept}, vector binary, codes binary, distances binary, sums array<bigint>")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def compress_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep: Sequence[str] = (), positions: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """(rows with ``codes`` and ``error``, codebooks) after ``rounds`` rounds.

    Rows have the id, the ``keep`` columns, ``codes`` (a byte for each part) and ``error`` (the
    squared distances to the chosen entries, summed). Vectors that are null, empty, or hold null or
    non-finite components are left out; repeated rows each count. The codebooks start as the parts
    of the vectors with the smallest ids; an entry that no part chose stays where it is. All vectors
    must have the same length, a multiple of ``positions``.

    Each round is stored in the checkpoint folder, where the next one finds the vectors with their
    entries and distances, and replaces the round before. Only sums over tasks reach the driver, as
    many as the codebooks have components.
    """
    if entries > 256:
        raise ValueError("a code is one byte, so a codebook has at most 256 entries")
    spark = vectors.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/vector-codes-{uuid.uuid4().hex[:12]}"
    columns = [id_col, *keep]
    table = _integers(vectors, vector_col, columns, scale)
    first = [np.frombuffer(r.vector, "<i4") for r in table.orderBy(id_col, "vector").limit(entries).collect()]
    if not first:
        return table.select(*columns, F.col("vector").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.empty((positions, 0, 0))
    codebooks = np.stack(first).astype(np.int64).reshape(len(first), positions, -1).transpose(1, 0, 2)
    before = None
    for number in range(rounds):
        _assigned(table, columns, codebooks, before).write.parquet(f"{folder}/{number}")
        if number:
            _remove(spark, f"{folder}/{number - 1}")
        stored = spark.read.parquet(f"{folder}/{number}")
        table = stored.where(F.col("sums").isNull())
        totals = (stored.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("place", "part"))
                  .groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect())
        sums = np.array([r.total for r in totals]).reshape(*codebooks.shape[:2], -1)
        counts = sums[..., -1:]
        before, codebooks = codebooks, np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)
    last = _assigned(table, columns, codebooks, before).where(F.col("sums").isNull())

    def total_error(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [int(np.frombuffer(d, "<i8").sum()) for d in batch.column("distances").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(errors, pa.int64())], [*columns, "codes", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.select(*columns).schema)
    last.select(*columns, "codes", "distances").mapInArrow(total_error, f"{kept}, codes binary, error bigint").write.parquet(f"{folder}/result")
    if rounds:
        _remove(spark, f"{folder}/{rounds - 1}")
    return spark.read.parquet(f"{folder}/result"), codebooks


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, what it loses, and what all embeddings of its label lose together."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    coded, codebooks = compress_vectors(vectors, "vec_id", "embedding", keep=["label"])
    coded = coded.withColumn("_label", F.coalesce(F.col("label").cast("string"), F.lit("")))
    totals = coded.groupBy("_label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return spread_lookup(coded, totals, "_label", "vec_id").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
