"""Physical plans: no product joins, pruned scans, Python only where markup is decoded."""

import pytest

from hiringlake import catalog


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


QUERIES = ["kpis_over_time", "industries_analysis", "locations_analysis", "skills_deep_dive", "kpis_by_skill",
           "ml_training_dataset", "company_hiring_leaderboard", "skill_cooccurrence", "extract_cities",
           "silver_job_skills", "top_skills_per_group", "daily_posting_churn"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_product_joins(spark, data_dir, name):
    text = plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_reports_without_text_skip_the_python_decoder(spark, data_dir):
    for name in ["kpis_over_time", "industries_analysis", "fct_job_postings", "salary_anomalies"]:
        text = plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_daily_ingest_prunes_by_date(spark, data_dir):
    from pyspark.sql import functions as F

    from hiringlake.plans.layers import read_inputs

    pages = read_inputs(spark, f"{data_dir}/sf0.001")["search_pages"]
    text = plan(pages.where(F.col("load_date").isin(["2025-07-01"])).select("body"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "(load_date" in pushed[0].replace("IsNotNull(load_date)", "")
