"""Exact numbers of distinct postings and companies over any roll-up of load dates.

Distinct counts of days don't add up to those of a month, but sets of ids do. Each load date stores
its sets once, as bitmaps per function group; a month, a quarter or a year merges the bitmaps of its
dates. Ids are cut into ranges of 32,768, each a bitmap of 4 KB before compression, so a set takes
little room where ids are given in sequence, and no task ever holds a whole set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.functions.ids import integral_value
from hiringlake.plans.layers import Layers
from hiringlake.plans.silver import as_id
from hiringlake.sources.storage import Warehouse

TABLE = "listed_ids"
#: Kind of the one row per load date that tells which pages its sets were made from.
PAGES = "pages"
PERIODS = ("month", "quarter", "year")


def listed_ids(postings: DataFrame) -> DataFrame:
    """(load_date, group_job_function_id, kind, part, ids): the ids listed on each date, as bitmaps."""
    kinds = F.array(F.struct(F.lit("postings").alias("kind"), as_id("job_id").alias("id")),
                    F.struct(F.lit("companies").alias("kind"), integral_value(F.col("company_id")).alias("id")))
    # A row counts only with a job id; its company may be unknown.
    rows = postings.where(as_id("job_id").isNotNull()).select(
        "load_date", as_id("group_job_function_id").alias("group_job_function_id"), F.inline(kinds))
    return rows.where(F.col("id").isNotNull()) \
        .groupBy("load_date", "group_job_function_id", "kind", F.bitmap_bucket_number("id").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))


def _page_marks(pages: DataFrame) -> DataFrame:
    """One row per load date, shaped like its sets, with a digest of its pages as ``part``."""
    digest = F.xxhash64(F.count(F.lit(1)), F.bit_xor(F.xxhash64("page_seq")))
    return pages.where(F.col("load_date").isNotNull()).select("load_date", "page_seq").distinct() \
        .groupBy("load_date").agg(digest.alias("part")).select(
            "load_date", F.lit(None).cast("bigint").alias("group_job_function_id"), F.lit(PAGES).alias("kind"), "part",
            F.lit(None).cast("binary").alias("ids"))


def add_load_dates(wh: Warehouse, inputs: dict[str, DataFrame]) -> list[dt.date]:
    """Store the id sets of load dates that are new or have other pages than before; returns these dates.

    Only their pages are parsed, and the sets of other dates are neither read nor written.
    """
    marks, stored = _page_marks(inputs["search_pages"]), wh.read_or_none(TABLE)
    if stored is not None:
        marks = marks.join(stored.where(F.col("kind") == PAGES).select("load_date", "part"), ["load_date", "part"], "left_anti")
    # One row per load date.
    dates = sorted(r[0] for r in marks.select("load_date").collect())
    if dates:
        pages = inputs["search_pages"].where(F.col("load_date").isin(dates))
        postings = Layers(wh.spark, inputs={**inputs, "search_pages": pages}).bronze["job_postings_core"]
        sets = listed_ids(postings).unionByName(_page_marks(pages))
        wh.replace_partitions(wh.date_layout(sets), "load_date", TABLE)
    return dates


def listing_reach(wh: Warehouse) -> DataFrame:
    """Distinct postings and companies per month, quarter and year, by function group and over all groups."""
    sets = wh.read(TABLE).where(F.col("kind") != PAGES)
    merged = F.bitmap_or_agg("ids").alias("ids")
    months = sets.groupBy(F.trunc("load_date", "month").alias("month"), "group_job_function_id", "kind", "part").agg(merged)
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start")) for p in PERIODS])
    groups = F.array(F.struct(F.col("group_job_function_id").alias("group_id"), F.lit(False).alias("all_groups")),
                     F.struct(F.lit(None).cast("bigint").alias("group_id"), F.lit(True).alias("all_groups")))
    key = ["period_type", "period_start", "group_id", "all_groups"]
    parts = months.select("*", F.inline(periods)).select("period_type", "period_start", F.inline(groups), "kind", "part", "ids") \
        .groupBy(*key, "kind", "part").agg(merged)
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("ids"))), F.lit(0)).alias(kind)
    return parts.groupBy(*key).agg(count("postings"), count("companies")).withColumnRenamed("group_id", "group_job_function_id")
