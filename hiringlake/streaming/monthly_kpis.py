"""Monthly posting counts kept current while pages stream in.

Each batch is reduced to one small row for each posting that it shows: the sighting that decides the
posted date, with its month, and whether the posting counts. These rows add up in any order, so a page that
changes a posting's month, late or not, takes it from its old month to the new one. A batch costs what it
brings, however long the history is, and the counts never read a page again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.functions.dates import date_key, from_date_key
from hiringlake.plans.extracts import posting_ids
from hiringlake.plans.layers import spread
from hiringlake.sources.pages import read_function_groups, sightings
from hiringlake.sources.storage import Warehouse, ensure_checkpoint_dir
from hiringlake.streaming.ingest import page_stream

POSTING_MONTHS = "job_id long, decides struct<day: int, page: long, hit: int, month: int>, valid boolean"


def _decisive(rows: DataFrame) -> DataFrame:
    """One row for each posting: the first sighting of the newest load date, and whether any sighting is valid."""
    return rows.groupBy("job_id").agg(F.max("decides").alias("decides"), F.max("valid").alias("valid"))


def posting_months(pages: DataFrame, groups: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """What some pages say about each posting's month.

    Months are written yyyymm; those before the cutoff or outside the calendar are 0 and don't count.
    """
    posted = from_date_key(date_key("created_on"))
    cutoff = F.to_date(F.lit(str(cfg.cutoff_date_key)), "yyyyMMdd")
    counted = (posted >= F.greatest(F.lit(cfg.calendar_start), cutoff)) & (posted < F.lit(cfg.calendar_end))
    month = F.when(counted, F.year(posted) * 100 + F.month(posted)).otherwise(0)
    # Of equal load dates, the smallest page and place come first.
    return _decisive(posting_ids(sightings(pages, groups)).where(F.col("job_id_int").isNotNull()).select(
        F.col("job_id_int").alias("job_id"),
        F.struct(F.unix_date("load_date").alias("day"), (-F.col("page_seq").cast("long")).alias("page"), (-F.col("hit_pos")).alias("hit"),
                 month.alias("month")).alias("decides"),
        F.col("reject_reason").isNull().alias("valid")))


def run_monthly_kpis_stream(spark: SparkSession, pages_path: str, group_feed: DataFrame, wh: Warehouse,
                            cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count the pages that are there and not counted yet; returns the counts of all pages so far.

    A batch's rows are stored under its number, so a batch that runs again after a stop replaces
    its own and nothing counts twice.
    """
    ensure_checkpoint_dir(spark)
    groups = read_function_groups(group_feed)

    def store(pages: DataFrame, batch: int) -> None:
        wh.replace(posting_months(spread(pages), groups, cfg), "stream", "posting_months", f"batch={batch}")

    (page_stream(spark, pages_path, spark.read.parquet(pages_path).schema).writeStream.foreachBatch(store)
     .option("checkpointLocation", wh.path("stream", "_posting_months_checkpoint")).trigger(availableNow=True).start().awaitTermination())
    stored = wh.read_or_none("stream", "posting_months")
    postings = _decisive(spark.createDataFrame([], POSTING_MONTHS) if stored is None else stored)
    month = F.col("decides.month")
    return (postings.where(F.col("valid") & (month != 0)).groupBy(month.alias("month")).agg(F.count("*").alias("job_postings_count"))
            .select(F.floor(F.col("month") / 100).cast("int").alias("calendar_year"), (F.col("month") % 100).alias("month_number"),
                    "job_postings_count").orderBy("calendar_year", "month_number"))
