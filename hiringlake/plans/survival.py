"""How long postings stay listed, by what the crawls saw instead of the stated expiry dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = "group_job_function_id"


def listing_survival(postings: DataFrame, crawls: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of postings still listed after a number of days, per function group.

    ``postings`` has load_date, job_id and group_job_function_id of every sighting; the newest one
    tells a posting's group. ``crawls`` has load_date, group_id and status. A posting that a
    complete crawl of its group no longer finds has closed on that date. Until then it is open,
    and counts as at risk up to the date on which it was last seen. One row per group for day 0
    and for each number of days after which a posting closed.
    """
    seen = postings.groupBy("job_id").agg(
        F.min("load_date").alias("first_seen"), F.max("load_date").alias("last_seen"), F.max_by(GROUP, "load_date").alias(GROUP))
    # Postings are counted by their dates first, so all later steps work on a few rows per group.
    spans = seen.where(F.col(GROUP).isNotNull()).groupBy(GROUP, "first_seen", "last_seen").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("group_id").orderBy("load_date").rowsBetween(1, Window.unboundedFollowing)
    closing = crawls.select(
        F.col("group_id").alias(GROUP), F.col("load_date").alias("last_seen"),
        F.min(F.when(F.col("status") == "complete", F.col("load_date"))).over(later).alias("closed_on"))
    ended = spans.join(closing, [GROUP, "last_seen"], "left")
    days = F.datediff(F.coalesce("closed_on", "last_seen"), "first_seen")
    durations = ended.select(GROUP, days.alias("days"), "n", F.when(F.col("closed_on").isNotNull(), F.col("n")).otherwise(0).alias("closed"))
    starts = spans.select(GROUP).distinct().select(GROUP, F.lit(0).alias("days"), F.lit(0).alias("n"), F.lit(0).alias("closed"))
    per_day = durations.unionByName(starts).groupBy(GROUP, "days").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
    by_days = Window.partitionBy(GROUP).orderBy("days")
    longest_first = Window.partitionBy(GROUP).orderBy(F.desc("days"))
    risk = per_day.withColumn("at_risk", F.sum("n").over(longest_first))
    return risk.select(GROUP, "days", "at_risk", "closed",
                       F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days).alias("still_listed")) \
        .where((F.col("days") == 0) | (F.col("closed") > 0))
