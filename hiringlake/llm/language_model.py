"""A hashed maximum-entropy language model with class-factored softmax.

The probability of a token is that of its class, given the tokens before it, times that of the
token in its class. Classes group tokens that follow similar ones. The class distribution is a
softmax over hashed n-gram and skip features; its weights are trained by gradients that tasks
compute on their share of the text and Spark adds up. In its class, a token has its add-one
share of training counts, which includes one unseen token per class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiringlake.llm.words import Memo, words
from hiringlake.sources.storage import ensure_checkpoint_dir

#: Endings of words are hashed into cells, and cells are grouped into classes.
CELL_BITS, CLASSES = 10, 32
FEATURE_BITS, FEATURES = 13, 4
STEPS = 3
#: Most tokens whose counts travel with the job; counts of rarer ones are joined.
COMMON = 1 << 18
_CELLS = 1 << CELL_BITS
_END = (xxhash.xxh3_64_intdigest(b"\n end") >> CELL_BITS << CELL_BITS)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _token_key(word: bytes) -> int:
    """A 64-bit hash of a word whose lowest bits are the cell of its ending; cell 0 is for ends of texts."""
    cell = 1 + zlib.crc32(word[-3:]) % (_CELLS - 1)
    return xxhash.xxh3_64_intdigest(word) >> CELL_BITS << CELL_BITS | cell


def token_keys(texts: list[bytes | None], known: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of the texts, each with its end, and the number of tokens by text."""
    found = [words(t) for t in texts]
    sizes = np.fromiter((len(f) + 1 for f in found), np.int64, len(found))
    keys = np.full(sizes.sum(), _END, np.uint64)
    inside = np.ones(len(keys), bool)
    inside[np.cumsum(sizes) - 1] = False
    keys[inside] = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.uint64, len(keys) - len(found))
    return keys, sizes


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))


def _portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` texts, to bound the memory of feature matrices."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _previous(values: np.ndarray, sizes: np.ndarray, back: int) -> np.ndarray:
    """The value ``back`` tokens earlier in the same text, or 0 before its start."""
    moved = np.zeros_like(values)
    moved[back:] = values[:-back] if back < len(values) else values[:0]
    starts = np.cumsum(sizes) - sizes
    for i in range(back):
        at = starts + i
        moved[at[i < sizes]] = 0
    return moved


def _sum_blocks(parts: DataFrame) -> DataFrame:
    """Sums of float arrays by block, in two steps, so that no task adds up those of all others."""
    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer(), np.float64) for v in table.column("data")], axis=0)
        return pa.table({"block": table.column("block")[:1], "part": table.column("part")[:1], "data": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, part int, data binary"
    return parts.groupBy("block", "part").applyInArrow(add, schema).withColumn("part", F.lit(0)).groupBy("block").applyInArrow(add, schema)


def _blocks(values: np.ndarray, part: int, blocks: int = 16) -> pa.RecordBatch:
    rows = [x.astype(np.float64).tobytes() for x in np.split(values.ravel(), blocks)]
    return pa.RecordBatch.from_pydict({"block": pa.array(range(blocks), pa.int32()), "part": pa.array([part] * blocks, pa.int32()),
                                       "data": pa.array(rows, pa.binary())})


def _collect(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all parts. Its size is set by the model's parameters, not by the data."""
    rows = sorted(_sum_blocks(parts).select("block", "data").collect())
    return np.concatenate([np.frombuffer(r.data, np.float64) for r in rows]).reshape(shape) if rows else np.zeros(shape)


def _part() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId() // 32


_BLOCK_SCHEMA = "block int, part int, data binary"


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, held = Memo(_token_key), []

    def merged() -> pa.RecordBatch:
        keys, inverse = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([c for _, c in held]), len(keys)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_pydict({"token": keys.view(np.int64), "n": counts})

    for batch in batches:
        held.append(np.unique(token_keys(batch.column("text").to_pylist(), known)[0], return_counts=True))
        if sum(len(k) for k, _ in held) > 3_000_000:
            yield merged()
    if held:
        yield merged()


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, counts = Memo(_token_key), np.zeros(_CELLS * _CELLS)
    for batch in _portions(batches):
        keys, sizes = token_keys(batch.column("text").to_pylist(), known)
        cells = (keys & np.uint64(_CELLS - 1)).astype(np.int64)
        np.add.at(counts, cells * _CELLS + _previous(cells, sizes, 1), 1.0)
    yield _blocks(counts, _part())


def word_classes(neighbours: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each cell: cells that follow similar cells share one (k-means on weighted rows).

    Cell 0, the end of a text, has a class of its own, which is 0.
    """
    total = neighbours.sum(axis=1)
    rows = np.sqrt((neighbours + 0.01) / (neighbours + 0.01).sum(axis=1, keepdims=True))
    weight, rng = np.sqrt(total) + 1e-9, np.random.default_rng(1)
    centres = rows[rng.choice(len(rows), classes - 1, replace=False, p=weight / weight.sum())]
    for _ in range(25):
        nearest = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        for k in range(classes - 1):
            if (own := nearest == k).any():
                centres[k] = np.average(rows[own], axis=0, weights=weight[own])
    found = nearest + 1
    found[0] = 0
    return found


def _features(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of weights that apply at each token: one for each feature."""
    one, two, three = (_previous(keys, sizes, back) for back in (1, 2, 3))
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    cell = np.uint64(_CELLS - 1)
    hashed = [one * _ODD[0], two * _ODD[1], three * _ODD[2], ((one & cell) * _ODD[3]) ^ ((two & cell) * _ODD[0])]
    return np.stack([((h >> np.uint64(40)) & mask).astype(np.int64) + (i << FEATURE_BITS) for i, h in enumerate(hashed)])


def _class_chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log probability of each class at each token."""
    scores = np.broadcast_to(bias, (rows.shape[1], len(bias))).copy()
    for feature in rows:
        scores += weights[feature]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def _gradient(shared, classes: np.ndarray, bias: np.ndarray):
    """Observed class counts of each feature, and those that the model expects."""
    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value, Memo(_token_key)
        seen, expected = np.zeros(weights.shape), np.zeros(weights.shape)
        for batch in _portions(batches, 200):
            keys, sizes = token_keys(batch.column("text").to_pylist(), known)
            rows = _features(keys, sizes)
            chances = np.exp(_class_chances(weights, bias, rows))
            own = classes[(keys & np.uint64(_CELLS - 1)).astype(np.int64)]
            by_class = np.ascontiguousarray(chances.T, dtype=np.float64)
            for i, feature in enumerate(rows):
                np.add.at(seen.reshape(-1), feature * len(bias) + own, 1.0)
                first, last = i << FEATURE_BITS, (i + 1) << FEATURE_BITS
                for k, chance in enumerate(by_class):
                    expected[first:last, k] += np.bincount(feature - first, chance, last - first)
        yield _blocks(np.stack([seen, expected]), _part())
    return gradient


@dataclass
class LanguageModel:
    """Weights by feature and class, and the training counts that the token shares come from."""

    classes: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    class_totals: np.ndarray  # training tokens, distinct ones and one unseen, by class
    counts: DataFrame  # token, n
    tokens: int
    distinct: int


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", steps: int = STEPS) -> LanguageModel:
    """Fit the model to all texts; each step's gradient comes from an equal share of them."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    counts = texts.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).checkpoint()
    neighbours = _collect(texts.select("text").mapInArrow(_count_neighbours, _BLOCK_SCHEMA), (_CELLS, _CELLS))
    classes = word_classes(neighbours)
    by_cell = counts.groupBy(F.col("token").bitwiseAND(_CELLS - 1).alias("cell")).agg(F.sum("n"), F.count("*")).collect()
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for cell, n, kinds in by_cell:
        totals[classes[cell]] += n
        distinct[classes[cell]] += kinds
    bias = np.log((totals + 0.5) / (totals + 0.5).sum()).astype(np.float32)
    weights = np.zeros((FEATURES << FEATURE_BITS, CLASSES), np.float32)
    for step in range(steps):
        shared = docs.sparkSession.sparkContext.broadcast(weights)
        share = texts.where(F.pmod(F.xxhash64("id", F.lit(31)), F.lit(steps)) == step).select("text")
        seen, expected = _collect(share.mapInArrow(_gradient(shared, classes, bias), _BLOCK_SCHEMA), (2, *weights.shape))
        # The expected counts bound the curvature, so dividing by them sets the length of each step.
        weights = (weights + np.clip((seen - expected) / (expected + 5), -2, 3) / (2 if step == 0 else FEATURES)).astype(np.float32)
    return LanguageModel(classes, bias, weights, totals + distinct + 1, counts, int(totals.sum()), int(distinct.sum()))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, bias, weights, totals, common, logs = shared.value
        known, share = Memo(_token_key), np.log10(totals)
        for batch in _portions(batches, 200):
            keys, sizes = token_keys(batch.column("text").to_pylist(), known)
            starts = np.cumsum(sizes) - sizes
            own = classes[(keys & np.uint64(_CELLS - 1)).astype(np.int64)]
            chance = _class_chances(weights, bias, _features(keys, sizes))[np.arange(len(keys)), own]
            context = np.add.reduceat(chance / np.log(10) - share[own], starts)
            kinds, inverse = np.unique(keys, return_inverse=True)
            at = np.minimum(np.searchsorted(common, kinds), max(len(common) - 1, 0))
            found = common[at] == kinds if len(common) else np.zeros(len(kinds), bool)
            frequent = found[inverse]
            mass = np.add.reduceat(np.where(frequent, logs[at][inverse] if len(common) else 0.0, 0.0), starts)
            n_known = np.add.reduceat(frequent.astype(np.int64), starts)
            rare, ends = keys[~frequent].view(np.int64), np.cumsum(np.add.reduceat((~frequent).astype(np.int64), starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(n_known), pa.array(mass), pa.array(context),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(rare))],
                ["id", "n_tokens", "n_common", "mass", "context", "rare"])
    return score


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """n_tokens, n_known, base_score and score of every text.

    Tokens are a text's words and one end, so a null or empty text has one. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of add-one unigram counts, and
    ``n_known`` counts the tokens seen in training.
    """
    spark = docs.sparkSession
    # The count from which at most COMMON tokens are as frequent or more.
    by_count = model.counts.groupBy("n").agg(F.count("*").alias("kinds")).where("n > 1")
    running = by_count.orderBy(F.desc("n")).limit(COMMON).withColumn("upto", F.sum("kinds").over(
        Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)))
    least = running.where(F.col("upto") <= COMMON).agg(F.min("n")).first()[0] or (1 << 62)
    common = model.counts.where(F.col("n") >= least).toPandas()
    tokens = common.token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    logs = np.log10(common.n.to_numpy(float) + 1)[order]
    shared = spark.sparkContext.broadcast((model.classes, model.bias, model.weights, model.class_totals, tokens[order], logs))
    scored = _texts(docs, id_col, text_col).mapInArrow(
        _score(shared), "id long, n_tokens long, n_common long, mass double, context double, rare array<long>").checkpoint()
    rare = (scored.select("id", F.explode("rare").alias("token")).join(model.counts.where(F.col("n") < least), "token")
            .groupBy("id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_mass")))
    mass = F.col("mass") + F.coalesce("rare_mass", F.lit(0.0))
    return scored.drop("rare").join(rare, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (mass - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (mass + F.col("context")).alias("score"))


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 7 = 2"


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, by a model trained on six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs.where(f"NOT ({HELD_OUT})"))
    return score(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
