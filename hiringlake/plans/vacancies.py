"""Vacancies: postings of one opening that a company lists again under new ids."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.functions.text import normalize_text
from hiringlake.operators.components import connected_components
from hiringlake.operators.joins import spread_lookup
from hiringlake.sources.storage import ensure_checkpoint_dir

_PRIME = 2147483647  # 2^31 - 1


def _word_triples(text: str):
    """Distinct hashes of three consecutive words; fewer words give none."""
    words = F.split(F.col(text), " ")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= 3, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(F.array_join(F.slice(w, i, 3), " "))))))[0]


def _similar_links(texts: DataFrame, threshold: float, bands: int, rows: int, seed: int = 11) -> DataFrame:
    """Links (a, b) between similar ``texts`` (job_id, block, triples) of one block.

    Texts meet where they agree on a band of MinHash values. There all are compared with the first one
    only; those that are not similar to it form the next group, until none is left. So a group of any
    size takes as many comparisons as it has rows for each kind of text in it, not all its pairs.
    """
    rng = random.Random(seed)
    base = F.transform("triples", lambda t: F.pmod(t, F.lit(_PRIME)))
    hashes = [(rng.randrange(1, _PRIME), rng.randrange(_PRIME)) for _ in range(bands * rows)]

    def least(a: int, b: int):
        return F.array_min(F.transform("base", lambda x: F.pmod(x * a + b, F.lit(_PRIME))))

    keys = F.array(*[F.xxhash64("block", F.lit(i), *[least(*h) for h in hashes[i * rows:(i + 1) * rows]]) for i in range(bands)])
    meeting = texts.withColumn("base", base).select("job_id", F.explode(keys).alias("place")).checkpoint()
    triples = texts.select("job_id", "triples")
    links = None
    while True:
        first = meeting.groupBy("place").agg(F.min("job_id").alias("first"), F.count("*").alias("n")).where("n > 1")
        pairs = spread_lookup(meeting, first.drop("n"), "place", "job_id").where("first != job_id").checkpoint()
        if pairs.isEmpty():
            return links if links is not None else texts.limit(0).select(F.col("job_id").alias("a"), F.col("job_id").alias("b"))
        compared = pairs.select("job_id", "first").distinct().join(triples, "job_id")
        others = triples.select(F.col("job_id").alias("first"), F.col("triples").alias("others"))
        shared = F.size(F.array_intersect("triples", "others"))
        alike = (spread_lookup(compared, others, "first", "job_id")
                 .where(shared >= threshold * (F.size("triples") + F.size("others") - shared))
                 .select("job_id", "first").checkpoint())
        found = alike.select(F.col("job_id").alias("a"), F.col("first").alias("b"))
        links = found if links is None else links.unionByName(found)
        meeting = pairs.join(alike, ["job_id", "first"], "left_anti").select("job_id", "place")


def vacancy_clusters(postings: DataFrame, timelife: DataFrame, link_at: float = 0.75, bands: int = 16, rows: int = 4) -> DataFrame:
    """Each posting's vacancy: job_id, vacancy_id, postings, first_posted, last_expiry.

    Postings match if they share a company and a normalized title and their descriptions' sets of word
    triples overlap by 80 % or more; a vacancy is what matches connect. Descriptions are compared with
    the first one of their group, which may differ a little more from each of two that match, so links
    are accepted from ``link_at`` on. Postings without a company, title or three words of description
    stay alone.
    """
    ensure_checkpoint_dir(postings.sparkSession)
    texts = postings.where(F.col("company_id").isNotNull()).select(
        "job_id", "company_id", normalize_text("title").alias("title"), "job_description").where("title != ''")
    texts = texts.select("job_id", F.xxhash64("company_id", "title").alias("block"), _word_triples("job_description").alias("triples"))
    texts = texts.where(F.col("triples").isNotNull())
    # Most postings share their company and title with no other, and equal texts need no comparison.
    texts = texts.withColumn("copy", F.xxhash64("block", F.array_sort("triples"))).checkpoint()
    firsts = texts.groupBy("block", "copy").agg(F.min("job_id").alias("b"))
    copies = spread_lookup(texts.select("job_id", "copy"), firsts.select("copy", "b"), "copy", "job_id").where("job_id != b")
    repeated = firsts.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    different = texts.join(firsts.select(F.col("b").alias("job_id")), "job_id", "left_semi").join(repeated, "block", "left_semi")
    links = _similar_links(different, link_at, bands, rows).unionByName(copies.select(F.col("job_id").alias("a"), "b"))
    vacancies = connected_components(links).select(F.col("id").alias("job_id"), F.col("component").alias("vacancy_id"))

    members = (postings.select("job_id").join(vacancies, "job_id", "left")
               .join(timelife.select("job_id", "posted_date", "expiry_date"), "job_id", "left")
               .withColumn("vacancy_id", F.coalesce("vacancy_id", "job_id")))
    totals = members.groupBy("vacancy_id").agg(
        F.count("*").alias("postings"), F.min("posted_date").alias("first_posted"), F.max("expiry_date").alias("last_expiry"))
    return spread_lookup(members.select("job_id", "vacancy_id"), totals, "vacancy_id", "job_id").select(
        "job_id", "vacancy_id", "postings", "first_posted", "last_expiry")
