"""Work that needs many tables parses the pages once, not once for each table."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from hiringlake import catalog
from hiringlake.plans.jobs import quarantine
from hiringlake.plans.layers import Layers
from hiringlake.sources.storage import side_by_side


def parses(df) -> bool:
    return "from_json" in df._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_reads_only_pages_without_sightings(spark, data_dir):
    """The bodies are broken on purpose, so every page that is parsed again is found to be bad."""
    lay = Layers(spark, f"{data_dir}/odd").parsed_once()
    broken = lay.pages.withColumn("body", F.lit("["))
    bad = {r.page_seq for r in quarantine(broken, lay.sightings).where("reason = 'invalid_body'").collect()}
    seen = {r.page_seq for r in lay.sightings.select("page_seq").distinct().collect()}
    assert seen and bad == {r.page_seq for r in lay.pages.collect()} - seen


def test_tables_stored_together(spark):
    """Each waits for the other, so they end only side by side; an error reaches the caller."""
    both = threading.Barrier(2, timeout=20)
    assert sorted(side_by_side(lambda _: both.wait(), "ab")) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        side_by_side(lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("name", [
    "silver_primary_keys", "silver_foreign_keys", "gold_relationships", "gold_unique_keys", "gold_not_null_keys", "mart_coverage",
    "skills_deep_dive", "ml_training_dataset"])
def test_reports(spark, data_dir, name):
    assert not parses(getattr(catalog, name)(spark, f"{data_dir}/odd"))


def test_postings_without_texts_need_no_python(spark):
    # A posting made up for the test.
    body = '{"data": [{"jobId": 7, "jobTitle": "Cook", "jobDescription": "<p>Soup &amp; bread</p>", "companyId": 3}]}'
    lay = Layers(spark, inputs={
        "search_pages": spark.createDataFrame([(dt.date(2025, 7, 1), 1, 5, body)], "load_date date, page_seq long, group_id long, body string"),
        "group_feed": spark.createDataFrame(
            [(0, ("5", "Food"))], "element_no long, attributes struct<groupJobFunctionId: string, groupJobFunctionName: string>")})
    read, unread = (lay.parsed_once(texts).silver["silver_job_postings"] for texts in (True, False))
    assert ["ArrowEvalPython" in t._jdf.queryExecution().optimizedPlan().toString() for t in (read, unread)] == [True, False]
    assert read.first().job_description == "soup bread"
    assert unread.first().asDict() == {**read.first().asDict(), "job_description": ""}
