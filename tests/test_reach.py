"""Distinct counts from stored id sets, against sets built in Python from the daily extracts."""

import datetime as dt

from pyspark.sql import functions as F

from hiringlake.plans.layers import Layers, read_inputs
from hiringlake.plans.reach import add_load_dates, listed_ids, listing_reach
from hiringlake.plans.silver import silver_job_postings
from hiringlake.sources.storage import Warehouse


def expected_reach(rows):
    """(load_date, group, job, company) rows counted per period and group, and over all groups."""
    found = {}
    for day, group, job, company in rows:
        starts = {"month": day.replace(day=1), "quarter": dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1),
                  "year": dt.date(day.year, 1, 1)}
        for period in starts.items():
            for key in ((*period, group, False), (*period, None, True)):
                jobs, companies = found.setdefault(key, (set(), set()))
                jobs.add(job)
                companies.update({company} - {None})
    return {key: (len(jobs), len(companies)) for key, (jobs, companies) in found.items()}


def reach(wh):
    rows = listing_reach(wh).collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_dates_added_one_after_another_count_like_all_at_once(spark, data_dir, tmp_path):
    inputs = read_inputs(spark, f"{data_dir}/odd")
    pages = inputs["search_pages"]
    postings = Layers(spark, inputs=inputs).bronze["job_postings_core"]
    rows = []
    # Companies as the posting table reads them, date by date: it keeps one row per job.
    dates = sorted(r[0] for r in pages.select("load_date").where("load_date IS NOT NULL").distinct().collect())
    postings = postings.checkpoint()
    for day in dates:
        rows += [(day, r.group_job_function_id, r.job_id, r.company_id)
                 for r in silver_job_postings(postings.where(F.col("load_date") == F.lit(day))).collect()]
    wh = Warehouse(spark, str(tmp_path / "reach"))
    early = pages.where(F.col("load_date") < F.lit(dates[-1]))
    # At first, the date with the most pages lacks one.
    middle = early.groupBy("load_date").agg(F.count_distinct("page_seq").alias("n")).orderBy(F.desc("n"), "load_date").first()[0]
    first = early.where(F.col("load_date") == F.lit(middle)).agg(F.min("page_seq")).first()[0]
    assert add_load_dates(wh, {**inputs, "search_pages": early.where(F.col("page_seq") != first)}) == dates[:-1]
    # Then it comes whole, with the newest date; pages of other dates are no longer needed.
    assert add_load_dates(wh, {**inputs, "search_pages": pages.where(F.col("load_date").isin(middle, dates[-1]))}) == [middle, dates[-1]]
    assert reach(wh) == expected_reach(rows)
    assert add_load_dates(wh, inputs) == []


def test_ids_of_any_size_and_no_ids(spark, tmp_path):
    ids = [1, 2, 32_768, 32_769, 2**40, 2**40, 2**62]
    days = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 4, 1)]
    rows = [(day, i % 2 or None, job, str(job) if i % 3 else None) for i, day in enumerate(days) for job in ids[i:]]
    schema = "load_date date, group_job_function_id long, job_id long, company_id string"
    wh = Warehouse(spark, str(tmp_path / "made_up"))
    wh.replace_partitions(listed_ids(spark.createDataFrame(rows, schema)), "load_date", "listed_ids")
    assert reach(wh) == expected_reach([(d, g, j, c and int(c)) for d, g, j, c in rows])
    assert listed_ids(spark.createDataFrame([], schema)).count() == 0
