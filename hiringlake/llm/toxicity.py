"""Toxicity scores from a weighted lexicon.

Texts are folded first: homoglyphs, digits and signs that stand for letters become these letters.
An Aho-Corasick automaton then finds all lexicon terms and exception phrases in one pass. A term
counts where a word begins with it and no exception phrase, made of whole words, covers it. The sum of weights is
normalised by the length of the text. Terms, weights, exceptions and the scale are learned from
labelled documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir

#: Characters that are written for a letter, by letter: digits, signs, Cyrillic and Greek homoglyphs.
LOOKALIKES = {
    "a": "4@аα", "b": "8вβ", "c": "сϲ", "e": "3еε", "h": "һ", "i": "1!|іι", "j": "ј", "k": "кκ", "m": "м",
    "n": "η", "o": "0оο", "p": "рρ", "s": "5$ѕ", "t": "7+тτ", "u": "υ", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({c: letter for letter, cs in LOOKALIKES.items() for c in cs})
STEMS = range(3, 10)
#: Most labelled documents that the lexicon is learned from, and most terms that it holds.
MAX_LABELLED, MAX_TERMS = 20_000, 2_000


def fold(text: str) -> str:
    """Lower case with look-alike characters replaced; positions stay as they are."""
    low = text.lower()
    return (low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)).translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, phrases in which a term doesn't count, and the scale of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    intercept: float = -2.0

    def matcher(self):
        """A function from text to the lexicon's length-normalised weight in it."""
        automaton = ahocorasick.Automaton()
        exceptions = {phrase.strip() for phrase in self.exceptions} - {""}
        for entry in self.weights.keys() | exceptions:
            automaton.add_word(entry, (len(entry), self.weights.get(entry), entry in exceptions))
        if self.weights:
            automaton.make_automaton()

        def strength(text: str | None) -> float:
            if not text or not self.weights:
                return 0.0
            terms, covered = [], []
            for end, (length, weight, exception) in automaton.iter(fold(text)):
                start = end + 1 - length
                if start and text[start - 1].isalnum():
                    continue
                if exception and not text[end + 1:end + 2].isalnum():
                    covered.append((start, end))
                if weight is not None:
                    terms.append((start, end, weight))
            covered.sort()
            starts = [start for start, _ in covered]
            # The furthest end of the exceptions up to each one; none reaches a term before the first.
            reach = [-1, *accumulate((end for _, end in covered), max)]
            total = sum(w for s, e, w in terms if reach[bisect_right(starts, s)] < e)
            return total / (1 + math.log1p(len(text) / 4000))
        return strength

    def probability(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(strength, float) + self.intercept, -40, 40)))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents with a word that begins with each stem, or is it (marked by a space)."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = set(fold(text or "").split())
            counts[toxic].update({w[:n] for w in found for n in STEMS if len(w) >= n} | {w + " " for w in found})
    stems = list(counts[0].keys() | counts[1].keys())
    for i in range(0, len(stems), 100_000):
        part = stems[i:i + 100_000]
        yield pa.RecordBatch.from_pydict({"stem": part, "toxic": [counts[1][s] for s in part], "clean": [counts[0][s] for s in part]})


def _fit_scale(strength: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularised logistic regression on one feature."""
    x = np.column_stack([strength, np.ones(len(strength))])
    w, penalty = np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        gradient = x.T @ (toxic - p) - penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, -2.0)


def learn_lexicon(labelled: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn a lexicon from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Terms are learned on three quarters of the rows, the scale on the rest. A term is a word stem
    that toxic documents have far more often; a word with that stem that clean documents use is an
    exception. Without toxic rows the lexicon is empty.
    """
    fifth = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(4)) == 0
    rows = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), fifth.alias("held"))
    sizes = dict(rows.where("NOT held").groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({})
    stems = (rows.where("NOT held").select("text", "toxic").mapInArrow(_stem_counts, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint())
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = (stems.where(~F.endswith("stem", F.lit(" "))).withColumn("odds", odds)
             .where((F.col("toxic") >= max(3, toxic * 0.03)) & (F.col("odds") > 2))
             .orderBy(F.desc(F.col("toxic") * F.col("odds")), F.length("stem"), "stem").limit(max_terms).collect())
    weights: dict[str, float] = {}
    for term in sorted(terms, key=lambda r: len(r.stem)):
        if not any(term.stem[:n] in weights for n in STEMS):
            weights[term.stem] = float(term.odds)
    used = F.lit(False)
    for n in STEMS:
        if own := [w for w in weights if len(w) == n]:
            used = used | F.substring("stem", 1, n).isin(own)
    innocent = (stems.where(F.endswith("stem", F.lit(" ")) & used & (F.col("clean") >= 2) & (odds < 0))
                .orderBy(F.desc("clean"), "stem").limit(max_terms).collect())
    lexicon = Lexicon(weights, tuple(r.stem.strip() for r in innocent))
    held = strengths(rows.where("held").withColumn("id", F.col("toxic").cast("long")), lexicon, "id").select("id", "strength").toPandas()
    slope, intercept = _fit_scale(held.strength.to_numpy(float), held.id.to_numpy(float))
    return Lexicon(weights, lexicon.exceptions, slope, intercept)


def strengths(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, strength, score) of every document; null and empty texts have strength 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = np.fromiter(map(matcher, batch.column("text").to_pylist()), float, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(found), pa.array(lexicon.probability(found))], [id_col, "strength", "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(
        score, f"`{id_col}` long, strength double, score double")


def _labelled(docs: DataFrame, labels: DataFrame, for_learning: str) -> DataFrame:
    """At most about ``MAX_LABELLED`` labelled documents for learning, picked by a hash of their id."""
    usable = labels.where("toxic IN (0, 1)").where(for_learning).select(F.col("doc_id").alias("id"), "toxic")
    share = min(1.0, MAX_LABELLED / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1_000_000)) < share * 1_000_000)
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("id")).select("doc_id", "text", "toxic").checkpoint()


def score_documents(docs: DataFrame, labels: DataFrame, held_out: str = "false") -> DataFrame:
    """(doc_id, strength, score) of every document, learned from labels outside the condition ``held_out``."""
    return strengths(docs, learn_lexicon(_labelled(docs, labels, f"NOT ({held_out})")))


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is kept from learning, for evaluation."""
    scored = score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/labels.parquet"), HELD_OUT)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str, least: float = 0.3) -> DataFrame:
    """The documents whose toxicity score is under ``least``."""
    scored = score_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.join(scored.where(F.col("score") >= least).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
