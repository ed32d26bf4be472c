"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1. Its integral gives the source's
share of all words. A document's place in its source, counted in words, is a level of cumulative
demand; the time at which the schedule reaches that level is its training position. A source
whose target exceeds its size is repeated, at most ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Weight at the start and at the end of training, given to the sources in turn.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))
ROWS_PER_BUCKET = 10_000


def source_targets(sizes: DataFrame, schedules=SCHEDULES, max_repeats: float = 3.0) -> DataFrame:
    """(source, source_size, target, w0, w1) from (source, source_size, docs).

    Sources in code point order, null last, take the schedules in turn. Targets share the sum of
    all sizes by the schedules' integrals. A target stops at ``max_repeats`` times its source's
    size; the excess goes to the others by weight until none is above. That fill level is found
    from the order in which sources fill up, with running sums. These run over the sources of a
    mix, one row each, not over documents.
    """
    pick = F.pmod(F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1, F.lit(len(schedules)))
    choose = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), (pick + 1).cast("int"))
    s = sizes.select("*", choose(0).alias("w0"), choose(1).alias("w1"))
    s = s.withColumn("weight", (F.col("w0") + F.col("w1")) / 2).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # The source with the least room per weight fills first; level is the words per weight that the
    # others get when the sources before it are full.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    s = s.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                     / F.sum("weight").over(after))
    # The first source that does not fill up sets the level for all later ones.
    s = s.withColumn("open", F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.row_number().over(by_room)))
    level = F.min_by("level", "open").over(everything)
    return s.select("source", "source_size", "docs", "w0", "w1",
                    F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def mixed_documents(docs: DataFrame, schedules=SCHEDULES, max_repeats: float = 3.0) -> DataFrame:
    """Each document with size, source_size, target, taken and positions.

    ``taken`` counts the words that the mix takes, repeats included: whole passes over the source,
    then a last pass up to the target that can end inside a document. ``positions`` lists the
    training times of the passes. Sizes are words; a null text has none. Documents without words
    take up no demand; they have the position at which their turn comes in the first pass. The
    order in a source is a hash of the id, so reruns agree. Ids must be unique.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(11)).alias("turn"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")),
                             schedules, max_repeats)
    # Running sums in two steps, so that a large source is never one window: over the buckets of a
    # source, then over the documents of a bucket.
    rows = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    parts = F.ceil(F.col("docs") / ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.floor(F.pmod(F.shiftright("turn", 20), F.lit(1 << 30)) * parts / (1 << 30)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")
    within = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("from", F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    target = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(int(max_repeats)))
    part = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), target - k * F.col("source_size") - F.col("from")))
    taken = F.aggregate(passes, F.lit(0).cast("long"), lambda total, k: total + part(k))
    # The share y of its demand that a source has met by time t is (w0*t + (w1-w0)*t*t/2) / weight.
    share = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + F.col("from")) / F.greatest("target", F.lit(1.0)))
    time = lambda y: (F.when(F.abs(F.col("w1") - F.col("w0")) < 1e-9, y).otherwise(
        (F.sqrt(F.col("w0") * F.col("w0") + (F.col("w1") - F.col("w0")) * (F.col("w0") + F.col("w1")) * y) - F.col("w0"))
        / (F.col("w1") - F.col("w0"))))
    used = F.filter(passes, lambda k: (part(k) > 0) | ((F.col("size") == 0) & (k == 0)))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                       F.transform(used, lambda k: F.struct(time(share(k)).alias("position"), part(k).alias("words"))).alias("passes"))


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in training order."""
    mixed = mixed_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken",
                        F.get("passes", F.lit(0))["position"].alias("position")).orderBy("position", "doc_id")


def mix_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in training order: repeated, once, or left out, as their source's target asks.

    A pass that ends inside a document keeps the words up to there. Stored as files, the rows have
    their order in the numbers of the files. Columns of any names are kept.
    """
    mixed = mixed_documents(docs).select("doc_id", F.explode("passes").alias("pass"), "size")
    rows = docs.alias("docs").join(mixed.alias("mixed"), F.col("docs.doc_id") == F.col("mixed.doc_id"))
    text, words = F.col("docs.text"), F.col("mixed.pass")["words"]
    head = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), 1), 1, words.cast("int")), "")
    cut = words < F.col("mixed.size")
    changed = {"text": F.when(cut, head).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(head)).otherwise(F.col("docs.n_chars"))
    return rows.orderBy(F.col("mixed.pass")["position"], "docs.doc_id").select(
        *[changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])
