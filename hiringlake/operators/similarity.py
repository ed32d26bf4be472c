"""Near-duplicate texts by MinHash locality-sensitive hashing, verified exactly.

Texts are word-3-gram shingle sets. Exact copies (equal shingle sets) are first
collapsed to one representative so that boilerplate shared by many postings does
not crowd one LSH bucket. Representatives get ``bands x rows`` MinHash values,
computed as plain column aggregates; rows sharing a band signature become
candidate pairs, whose exact Jaccard similarity is computed by joining their
shingles. Pairs of copies are then expanded back to all member ids.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir

_PRIME = 2147483647  # 2^31 - 1


def shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, shingle hash) for every word triple of a single-space separated text.

    Texts with fewer than three words give no rows.
    """
    words = docs.select(id_col, F.split(F.col(text_col), " ").alias("w")).where(F.size("w") >= 3)
    tri = words.select(
        id_col, F.posexplode(F.slice("w", 1, F.size("w") - 2)).alias("i", "w0"), "w")
    joined = F.concat_ws(" ", F.col("w0"), F.col("w")[F.col("i") + 1], F.col("w")[F.col("i") + 2])
    return tri.select(id_col, F.xxhash64(joined).alias("sh")).distinct()


def _collapse_copies(sh: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Group ids with equal shingle sets: (rep, id) members and (rep, sh) shingles."""
    sig = sh.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sh") % _PRIME).alias("s1"),
        F.sum(F.xxhash64("sh") % _PRIME).alias("s2"),
    )
    # Ids with one signature are copies; the group is keyed by the signature, and a
    # min over it needs no ordering, so even a large copy group stays one aggregate.
    reps = sig.groupBy("n", "s1", "s2").agg(F.min(id_col).alias("rep"))
    members = sig.join(reps, ["n", "s1", "s2"]).select("rep", id_col)
    rep_sh = sh.join(members.where(F.col("rep") == F.col(id_col)).select(id_col), id_col) \
        .withColumnRenamed(id_col, "rep")
    return members, rep_sh


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         bands: int = 10, rows: int = 4, seed: int = 7) -> DataFrame:
    """Pairs (a < b) of ids whose shingle sets have Jaccard >= threshold, with the value.

    With 10 bands of 4 rows a pair at Jaccard 0.8 becomes a candidate with
    probability 1 - (1 - 0.8^4)^10 > 0.99; every candidate is then verified exactly.
    """
    # The shingle set feeds the copy check, the signatures and the exact check;
    # checkpointing it (in the session's checkpoint folder) computes it once and
    # cuts the lineage back to the texts.
    ensure_checkpoint_dir(docs.sparkSession)
    sh = shingles(docs, id_col, text_col).checkpoint()
    members, rep_sh = _collapse_copies(sh, id_col)
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, _PRIME), rng.randrange(0, _PRIME)) for _ in range(bands * rows)]
    base = F.pmod(F.col("sh"), F.lit(_PRIME))
    mins = [F.min(F.pmod(base * a + b, F.lit(_PRIME))).alias(f"m{i}") for i, (a, b) in enumerate(coeffs)]
    sigs = rep_sh.groupBy("rep").agg(*mins)
    band_keys = F.array(*[
        F.xxhash64(F.lit(j), *[F.col(f"m{j * rows + k}") for k in range(rows)]) for j in range(bands)])
    banded = sigs.select("rep", F.posexplode(band_keys).alias("band", "key"))
    left = banded.select(F.col("rep").alias("a"), "band", "key")
    right = banded.select(F.col("rep").alias("b"), "band", "key")
    candidates = left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sizes = rep_sh.groupBy("rep").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        candidates.join(rep_sh.select(F.col("rep").alias("a"), "sh"), "a")
        .join(rep_sh.select(F.col("rep").alias("b"), "sh"), ["b", "sh"])
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("inter"))
    )
    scored = (
        shared.join(sizes.select(F.col("rep").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("rep").alias("b"), F.col("n").alias("nb")), "b")
        .select("a", "b", (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    # Expand representatives to their members; copies of one text pair with each other at 1.0.
    ma = members.select(F.col("rep").alias("a"), F.col(id_col).alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col(id_col).alias("y"))
    across = scored.join(ma, "a").join(mb, "b").select("x", "y", "jaccard")
    within = ma.join(members.select(F.col("rep").alias("a"), F.col(id_col).alias("y")), "a") \
        .where(F.col("x") != F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard"))
    both = across.unionByName(within)
    return both.select(
        F.least("x", "y").alias(f"{id_col}_a"), F.greatest("x", "y").alias(f"{id_col}_b"), "jaccard",
    ).distinct()
