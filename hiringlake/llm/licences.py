"""Licence scan of documents through a positional index of licence templates.

The index lists the word positions of every template. A document is looked up by each template's
rarest words; every place of such a word is a hit and gives a place where the template would start.
There, the words that agree on relative position add up. A template counts when its key phrases stand
in the document word for word. Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir

#: Whole notices that carry a label wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: label: usual wording of the notice, and phrases of which one must be there.
TEMPLATES = {
    "apache": ("licensed under the apache license version 2 0", ("apache license",)),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            ("redistribution and use in source and binary forms", "bsd license")),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license",
              ("creative commons attribution", "licensed under cc by 4")),
    "cc-by-nc": ("licensed under cc by nc 4 0", ("licensed under cc by nc",)),
    "gpl": ("this work is licensed under the gnu general public license version 3", ("general public license",)),
    "mit": ("released under the mit license", ("mit license",)),
    "mpl": ("subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    "proprietary": ("all rights reserved no part may be reproduced without permission", ("all rights reserved",)),
}
#: (label, wording) of all that is looked up: the usual wordings, and each phrase as a notice of its own.
NOTICES = [(label, words) for label, (wording, phrases) in TEMPLATES.items() for words in dict.fromkeys((wording, *phrases))]
#: Every phrase above has one of these in it.
ANCHORS = "(?i)licens|commons|reserved|redistribution"
SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text(column: str) -> Column:
    """ASCII letters in lower case, words separated and enclosed by single spaces."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(F.col(column), F.lit("")), _UPPER, _LOWER), F.lit(" ")), SPLIT, " ")


def _literal_rows(spark: SparkSession, rows: list[str], columns: list[str]) -> DataFrame:
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t({', '.join(columns)})")


def _places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """(id, label, place) for each place where a phrase's words stand consecutively."""
    def found(phrase: str, label: str) -> Column:
        wanted = F.array(*map(F.lit, phrase.split()))
        at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.slice("words", i + 1, F.size(wanted)) == wanted)
        return F.transform(at, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("place")))

    return docs.select("id", F.inline(F.concat(*[found(p, label) for p, label in phrases.items()])))


def licence_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Word count, phrase places, labels and a score for every document.

    Words are runs of ASCII letters, digits and non-ASCII characters; a null text has none. The
    score is the best share of a notice's word weight found in place (1 for a whole phrase in
    ``PHRASES``); notices with a share of ``least`` and a key phrase add their label. Ids must be
    unique; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.select("id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))

    index = _literal_rows(spark, [f"({notice}, '{label}', '{word}', {place})" for notice, (label, wording) in enumerate(NOTICES)
                                  for place, word in enumerate(wording.split())], ["notice", "label", "word", "at"])
    # Only documents with such a word can get a label, so only these are opened up into words.
    ensure_checkpoint_dir(spark)
    opened = (texts.where(F.col("text").rlike(ANCHORS)).select("id", _text("text").alias("t"))
              .select("id", "t", F.split(F.trim("t"), " ").alias("words")).checkpoint())
    places = _places(opened, PHRASES).groupBy("id").agg(
        F.count("*").alias("n_base"), F.min("place").alias("first_word"), F.max("place").alias("last_word"), F.collect_set("label").alias("base"))

    vocabulary = sorted({w for _, wording in NOTICES for w in wording.split()})
    hits = opened.select("id", F.posexplode("words").alias("place", "word")).where(F.col("word").isin(vocabulary))
    # Weight of a licence word: how few of all documents have it, and most if none has. Each document
    # has the empty word, so the largest count is the number of documents.
    known = F.array_intersect(F.split(F.trim(_text("text")), " "), F.array(*map(F.lit, vocabulary)))
    seen = texts.select(F.explode(F.array_union(F.array(F.lit("")), known)).alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    total = F.max("df").over(Window.partitionBy())
    weights = (_literal_rows(spark, [f"('{word}')" for word in ["", *vocabulary]], ["word"]).join(seen, "word", "left")
               .select("word", F.log1p(total / (1 + F.coalesce("df", F.lit(0)))).alias("idf")).checkpoint())
    # A notice's rarest words, so many that the others weigh less than ``least`` of it: each place where
    # it can reach that share has one of them.
    notice = Window.partitionBy("notice")
    rarer = F.sum("idf").over(notice.orderBy(F.desc("idf"), "at").rowsBetween(Window.unboundedPreceding, -1))
    index = (index.join(F.broadcast(weights), "word").withColumn("all", F.sum("idf").over(notice))
             .withColumn("rare", F.coalesce(rarer, F.lit(0.0)) <= (1 - least) * F.col("all") + 1e-6).checkpoint())
    placed = (hits.join(F.broadcast(index), "word")
              .select("id", "notice", "label", (F.col("place") - F.col("at")).alias("start"), "idf", "all", "rare"))
    starts = placed.where("rare").select("id", "notice", "start").distinct()
    in_place = (placed.join(starts, ["id", "notice", "start"], "left_semi").groupBy("id", "notice", "label", "start")
                .agg(F.round(F.sum("idf") / F.first("all"), 9).alias("share")))
    has_key = F.lit(False)
    for label, (_, ks) in TEMPLATES.items():
        for key in ks:
            has_key = has_key | ((F.col("label") == label) & F.contains("t", F.lit(f" {key} ")))
    matched = (in_place.where(F.col("share") >= least).join(opened.select("id", "t"), "id").where(has_key)
               .groupBy("id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    none = F.array().cast("array<string>")
    base, more = F.coalesce("base", none), F.coalesce("more", none)
    return (counted.join(places, "id", "left").join(matched, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0)))).alias("score")))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licence_scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
