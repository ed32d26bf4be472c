"""Find many phrases of one or more words in texts, in one pass over each text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.operators.joins import bounded_broadcast


def find_phrases(texts: DataFrame, id_col: str, fields: list[str], phrases: DataFrame, phrase_col: str) -> DataFrame:
    """(id, phrase, one boolean for each field): the phrases that stand in a text as whole words.

    Fields and phrases have their words separated by single spaces; NULL and '' hold nothing. Each run
    of as many words as some phrase has is looked up among the phrases by an equi-join, so the work
    grows with the texts and not with texts times phrases. Phrases within longer ones count too.
    """
    wanted = phrases.select(F.col(phrase_col).alias("phrase")).where(F.col(phrase_col) != "").distinct()
    # Few rows: the different numbers of words that phrases have.
    lengths = sorted(r[0] for r in wanted.select(F.size(F.split("phrase", " "))).distinct().collect())

    def runs_of(words, n: int):
        """All runs of ``n`` words."""
        return F.when(F.size(words) >= n, F.transform(
            F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
        ).otherwise(F.array().cast("array<string>"))

    def spots_in(field: str):
        # A lambda names the words, which are split once for all lengths.
        found = F.transform(F.array(F.split(F.col(field), " ")), lambda w: F.flatten(F.array(*[runs_of(w, n) for n in lengths])))[0]
        return F.transform(F.array_distinct(found), lambda p: F.struct(F.lit(field).alias("field"), p.alias("phrase")))

    if not lengths:
        return texts.limit(0).select(id_col, F.lit("").alias("phrase"), *[F.lit(False).alias(f) for f in fields])
    spots = texts.select(id_col, F.explode(F.concat(*[
        F.coalesce(spots_in(f), F.array().cast("array<struct<field:string,phrase:string>>")) for f in fields])).alias("s"))
    hits = spots.select(id_col, "s.field", "s.phrase").join(bounded_broadcast(wanted), "phrase")
    return hits.groupBy(id_col, "phrase").agg(*[F.max(F.col("field") == f).alias(f) for f in fields])
