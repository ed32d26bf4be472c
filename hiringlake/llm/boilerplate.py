"""Removal of boilerplate lines: lines that many sites share.

A line's spread is the number of distinct sites that have it. HyperLogLog sketches, merged by
aggregation, estimate it for every line that occurs often enough; lines whose estimate is near the
threshold get an exact count. Near copies of one document share lines too, but as its content, so
these lines stay in them. Everything runs as DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SITES = 8
#: Relative distance from the threshold within which an estimate is replaced by an exact count;
#: seven standard errors of a sketch with 2^10 registers.
NEAR = 0.25
#: Documents with at least this share of common word shingles are near copies. It lies below the 0.8
#: at which documents count as similar, by about three standard errors of an estimate from a sample.
COPY = 0.7
SAMPLE, SHINGLE = 128, 5


def _lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    """(hash, site, doc_id) of every line that is not blank; spaces at its ends don't count."""
    line = F.trim(F.col("line"))
    return (docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split(F.col(text), "\n")).alias("line"))
            .where(line != "").select("doc_id", "site", F.xxhash64(line).alias("hash")))


def shared_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(hash, first_doc) of lines that at least ``min_sites`` distinct sites have.

    ``first_doc`` is the smallest id of a document with the line. A null site is no site.
    """
    lines = _lines(docs, text, site)
    # A line on that many sites has that many rows: all others need no sketch.
    often = lines.groupBy("hash").agg(F.count("site").alias("n"), F.min("doc_id").alias("first_doc")).where(F.col("n") >= min_sites)
    # One row for each line, site and task before any sketch is built.
    pairs = lines.join(often.select("hash"), "hash", "left_semi").where("site IS NOT NULL").groupBy("hash", "site").agg(F.lit(1).alias("one"))
    spread = pairs.groupBy("hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"))
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("hash")
    near = spread.where(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR))).select("hash")
    exact = pairs.join(near, "hash", "left_semi").groupBy("hash").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return often.join(sure.unionByName(exact.select("hash")), "hash", "left_semi").select("hash", "first_doc")


def _samples(docs: DataFrame, text: str) -> DataFrame:
    """(id, sample): the smallest hashes of each document's word shingles, all of them in a short text."""
    words = docs.select(F.col("doc_id").alias("id"), F.transform(F.split(F.lower(F.col(text)), r"\s+"), lambda w: F.hash(w)).alias("w"))
    shingles = F.transform("w", lambda w, i: F.hash(w, *[F.get("w", i + k) for k in range(1, SHINGLE)]))
    return words.select("id", F.slice(F.sort_array(F.array_distinct(shingles)), 1, SAMPLE).alias("sample"))


def _near_copy(a: str, b: str) -> Column:
    """Whether two samples come from near copies: the smallest hashes of both texts together, and how many both have."""
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, SAMPLE)
    return F.size(F.array_intersect(lowest, F.array_intersect(a, b))) >= COPY * F.size(lowest)


def without_shared_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES,
                         removed: str | None = "removed_lines") -> DataFrame:
    """The documents without boilerplate lines, and in the column ``removed``, if named, how many each has lost.

    The document with the smallest id keeps a shared line, so no content is lost altogether, and a
    document copied to many sites survives. Its near copies keep the line as well, and a document of
    which nothing would be left stays whole: they are copies, not boilerplate, and document
    deduplication has to find them. Other lines keep their order and bytes.
    Texts without such lines, null and empty ones included, stay as they are.
    """
    shared = shared_lines(docs, text, site, min_sites)
    pairs = (_lines(docs, text, site).join(shared, "hash").where(F.col("doc_id") != F.col("first_doc"))
             .groupBy(F.col("doc_id").alias("id"), "first_doc").agg(F.collect_set("hash").alias("hashes")))
    samples = _samples(docs, text)
    first = samples.join(shared.select(F.col("first_doc").alias("id")).distinct(), "id", "left_semi")
    hits = (pairs.join(samples, "id").join(first.select(F.col("id").alias("first_doc"), F.col("sample").alias("first_sample")), "first_doc")
            .where(~_near_copy("sample", "first_sample")).groupBy("id").agg(F.flatten(F.collect_list("hashes")).alias("drop")))
    # Documents may have columns named like those of the hits.
    joined = docs.alias("docs").join(hits.alias("hits"), F.col("docs.doc_id") == F.col("hits.id"), "left")
    own = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    lines = F.split(own[text], "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("hits.drop", F.xxhash64(F.trim(x))))
    whole = F.col("hits.drop").isNull() | F.forall(kept, lambda x: F.trim(x) == "")
    count = F.when(whole, 0).otherwise(F.size(lines) - F.size(kept))
    own[text] = F.when(whole, own[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[column.alias(c) for c, column in own.items()], *([count.alias(removed)] if removed else []))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text free of lines that many sources share."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_shared_lines(docs).select("doc_id", "source", "text", "removed_lines")


def boilerplate_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without lines that many sources share."""
    return without_shared_lines(docs, removed=None)
