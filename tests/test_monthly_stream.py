"""Monthly counts from a stream of pages that come in any order, in several lots."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hiringlake.plans.layers import Layers, read_inputs
from hiringlake.plans.marts import kpis_over_time
from hiringlake.sources.pages import read_function_groups
from hiringlake.sources.storage import Warehouse
from hiringlake.streaming.monthly_kpis import posting_months, run_monthly_kpis_stream


def counts(df):
    return {(r.calendar_year, r.month_number): r.job_postings_count for r in df.collect()}


def test_late_and_repeated_pages_in_lots(spark, data_dir, tmp_path):
    inputs = read_inputs(spark, f"{data_dir}/odd")
    pages = inputs["search_pages"]
    wh, folder = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "pages")
    # Every third page comes first, then newer ones before older ones, some of them again.
    lots = [pages.where(F.col("page_seq") % 3 == 0), pages.where("page_seq % 3 = 1 or page_seq % 9 = 0"), pages.where(F.col("page_seq") % 3 == 2)]
    for lot in lots:
        lot.coalesce(1).write.mode("append").parquet(folder)
        got = counts(run_monthly_kpis_stream(spark, folder, inputs["group_feed"], wh))
    expected = counts(kpis_over_time(spark, Layers(spark, inputs=inputs).gold))
    assert got == expected and expected
    assert counts(run_monthly_kpis_stream(spark, folder, inputs["group_feed"], wh)) == expected


def test_posting_leaves_its_old_month(spark, data_dir, tmp_path):
    """Made-up pages: one posting is dated anew, and a late page of an older date changes nothing."""
    feed = read_inputs(spark, f"{data_dir}/odd")["group_feed"]
    wh, folder = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "pages")

    def arrive(day, seq, created, job=5, industry="7"):
        body = json.dumps({"data": [{"jobId": job, "createdOn": created, "industriesV3": [{"industryV3Id": industry}]}]})
        spark.createDataFrame([(dt.date(2025, 11, day), seq, 1, body)], "load_date date, page_seq long, group_id long, body string") \
            .coalesce(1).write.mode("append").parquet(folder)
        return counts(run_monthly_kpis_stream(spark, folder, feed, wh))

    assert arrive(3, 10, "2025-10-01T00:00:00Z") == {(2025, 10): 1}
    assert arrive(5, 20, "2025-11-01T00:00:00Z") == {(2025, 11): 1}
    assert arrive(4, 30, "2025-09-01T00:00:00Z") == {(2025, 11): 1}
    assert arrive(5, 15, "2025-08-01T00:00:00Z") == {}
    assert arrive(6, 40, "2025-12-01T00:00:00Z", job=6, industry="junk") == {}


def test_a_batch_leaves_one_row_for_each_posting(spark, data_dir):
    """Made-up pages: however often a posting is seen, a batch keeps one small row of it, without Python's help."""
    body = json.dumps({"data": [{"jobId": job, "createdOn": "2025-10-01T00:00:00Z"} for job in (5, 5, 6)]})
    pages = spark.range(20).select(F.lit(dt.date(2025, 11, 3)).alias("load_date"), F.col("id").alias("page_seq"), F.lit(1).alias("group_id"), F.lit(body).alias("body"))
    got = posting_months(pages, read_function_groups(read_inputs(spark, f"{data_dir}/odd")["group_feed"]))
    assert {(r.job_id, r.decides.month, r.valid) for r in got.collect()} == {(5, 202510, True), (6, 202510, True)} and got.count() == 2
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
