"""Ready-to-run queries over a folder of raw inputs.

Each function takes a SparkSession and the folder holding ``search_pages``,
``group_feed`` and ``known_cities`` (Parquet) and returns a DataFrame. Queries
that store tables (ingest, rebuild, publish) write under a warehouse root: the
session setting ``spark.hiringlake.warehouse``, or a new folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG
from hiringlake.operators.similarity import near_duplicate_pairs
from hiringlake.plans import extracts as ex
from hiringlake.plans import coverage, insights, jobs, marts, survival, vacancies
from hiringlake.plans.gold import dim_job
from hiringlake.plans.layers import Layers, read_inputs
from hiringlake.sources.storage import Warehouse, default_warehouse_root

PARSED_COLUMNS = [
    "load_date", "page_seq", "group_id", "group_name", "hit_pos", "job_id", "title", "job_url",
    "job_description", "job_requirement", "created_on", "approved_on", "expired_on", "salary_max",
    "salary_min", "salary_currency", "company_id", "company_name", "address", "working_locations",
    "skills", "benefits", "industries", "job_function",
]


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, default_warehouse_root(spark))


# -- sources -------------------------------------------------------------------------
def read_function_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable function groups of the crawl list: group_id, group_name, crawl_order."""
    return _layers(spark, source_dir).groups


def parse_search_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per posting sighting of the saved pages, leaves as text."""
    return _layers(spark, source_dir).distinct_sightings.select(*PARSED_COLUMNS)


def response_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and JSON types that the saved responses carry on each load date."""
    from hiringlake.plans import response_fields

    return response_fields.response_field_profile(_layers(spark, source_dir).pages)


def strip_markup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sighting's description and requirement cleaned of HTML."""
    return ex.strip_sighting_markup(_layers(spark, source_dir).distinct_sightings)


# -- daily extracts ------------------------------------------------------------------
def _extract(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return _layers(spark, source_dir).extract(name).select("load_date", *jobs.EXTRACT_COLUMNS[name])
    run.__name__ = f"extract_{name}"
    run.__doc__ = f"The daily {name} extract over every load date."
    return run


extract_companies = _extract("companies")
extract_cities = _extract("cities")
extract_city_mapping = _extract("api_city_mapping")
extract_job_cities = _extract("job_cities")
extract_skills = _extract("skills")
extract_job_skills = _extract("job_skills")
extract_benefits = _extract("benefits")
extract_job_benefits = _extract("job_benefits")
extract_industries = _extract("industries")
extract_job_functions = _extract("job_functions")
extract_function_groups = _extract("group_job_functions")
extract_timelife = _extract("job_timelife")
extract_postings = _extract("job_postings")


def ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable page bodies and posting sightings the postings extract drops."""
    lay = _layers(spark, source_dir)
    return jobs.quarantine(lay.pages, lay.parsed_once().sightings)


def city_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Board location ids seen with more than one city name."""
    return insights.city_name_conflicts(ex.location_elements(_layers(spark, source_dir).distinct_sightings))


# -- silver ----------------------------------------------------------------------------
def _silver(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return _layers(spark, source_dir).silver[name]
    run.__name__ = name
    run.__doc__ = f"The current {name} table rebuilt from every load date."
    return run


silver_companies = _silver("silver_companies")
silver_cities = _silver("silver_cities")
silver_skills = _silver("silver_skills")
silver_benefits = _silver("silver_benefits")
silver_industries = _silver("silver_industries")
silver_job_functions = _silver("silver_job_functions")
silver_group_job_functions = _silver("silver_group_job_functions")
silver_job_postings = _silver("silver_job_postings")
silver_job_timelife = _silver("silver_job_timelife")
silver_job_skills = _silver("silver_job_skills")
silver_job_cities = _silver("silver_job_cities")
silver_job_benefits = _silver("silver_job_benefits")


def silver_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key check of the twelve silver tables."""
    return jobs.primary_key_report(spark, _layers(spark, source_dir).parsed_once().silver)


def silver_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference check of silver: orphan rows and values per reference."""
    return jobs.foreign_key_report(spark, _layers(spark, source_dir).parsed_once().silver)


def middle_load_date(lay: Layers) -> dt.date:
    """The middle load date of the pages (the lower one of an even count)."""
    dates = lay.load_dates()
    return dates[(len(dates) - 1) // 2]


def silver_as_of(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Current postings as they stood after ``as_of`` (default: the middle load date)."""
    lay = _layers(spark, source_dir)
    return insights.silver_as_of(lay.extract("job_postings"), as_of or middle_load_date(lay))


# -- gold ------------------------------------------------------------------------------
def dim_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job dimension with seniority levels from title substrings."""
    return _layers(spark, source_dir).gold["dim_job"]


def dim_job_whole_word(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job dimension with whole-word phrase matching, Vice President before President."""
    return dim_job(_layers(spark, source_dir).silver["silver_job_postings"], DEFAULT_CONFIG, whole_words=True)


def fct_job_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting fact."""
    return _layers(spark, source_dir).gold["fct_job_postings"]


def gold_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.unique_key_tests(_layers(spark, source_dir).parsed_once().gold)


def gold_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.not_null_key_tests(_layers(spark, source_dir).parsed_once().gold)


def gold_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.relationship_tests(_layers(spark, source_dir).parsed_once().gold)


# -- marts -----------------------------------------------------------------------------
def _mart(fn, texts: bool = False):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(spark, _layers(spark, source_dir).parsed_once(texts).gold)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def kpis_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per month since the cutoff; months without postings are absent."""
    return marts.kpis_over_time(spark, _layers(spark, source_dir).gold)


industries_analysis = _mart(marts.industries_analysis)
job_functions_analysis = _mart(marts.job_functions_analysis)
locations_analysis = _mart(marts.locations_analysis)
benefits_analysis = _mart(marts.benefits_analysis)
skills_deep_dive = _mart(marts.skills_deep_dive)
kpis_by_skill = _mart(marts.kpis_by_skill)
kpis_by_city = _mart(marts.kpis_by_city)
ml_training_dataset = _mart(marts.ml_training_dataset, texts=True)


# -- reports ---------------------------------------------------------------------------
def active_postings_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.active_postings_daily(spark, _layers(spark, source_dir).silver)


def rolling_weekly_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.rolling_weekly_postings(spark, _layers(spark, source_dir).gold)


def skill_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.skill_cooccurrence(_layers(spark, source_dir).silver)


def top_skills_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.top_skills_per_group(_layers(spark, source_dir).gold)


def company_hiring_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.company_hiring_leaderboard(spark, _layers(spark, source_dir).gold)


def salary_bands_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.salary_bands_by_level(_layers(spark, source_dir).gold)


def posting_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.posting_version_history(_layers(spark, source_dir).extract("job_postings"))


def daily_posting_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.daily_posting_churn(_layers(spark, source_dir).extract("job_postings_core"))


def repost_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.repost_candidates(_layers(spark, source_dir).silver)


def company_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.company_name_variants(_layers(spark, source_dir).extract("companies"))


def salary_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return insights.salary_anomalies(lay.silver, lay.extract("job_postings_core"))


def salary_quantiles_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.salary_quantiles_by_industry(_layers(spark, source_dir).gold)


def approx_distinct_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_distinct_per_month(spark, _layers(spark, source_dir).gold)


def skill_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.skill_demand_trend(spark, _layers(spark, source_dir).gold)


def city_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.city_demand_trend(spark, _layers(spark, source_dir).gold)


def skill_salary_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.skill_salary_premium(_layers(spark, source_dir).gold)


def posting_lifespan_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.posting_lifespan_distribution(spark, _layers(spark, source_dir).gold)


def crawl_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return insights.crawl_gaps(lay.pages, lay.groups)


def listing_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of postings still listed after each number of days, per function group."""
    lay = _layers(spark, source_dir)
    return survival.listing_survival(lay.bronze["job_postings_core"], insights.crawl_gaps(lay.pages, lay.groups))


def untagged_skill_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.untagged_skill_mentions(_layers(spark, source_dir).silver)


def vacancy_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings of one opening gathered into one vacancy."""
    silver = _layers(spark, source_dir).silver
    return vacancies.vacancy_clusters(silver["silver_job_postings"], silver["silver_job_timelife"])


def mart_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why postings are missing from each mart and from the training table."""
    return coverage.mart_coverage(_layers(spark, source_dir).parsed_once().gold)


def near_duplicate_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of current postings whose descriptions are nearly the same text."""
    postings = _layers(spark, source_dir).silver["silver_job_postings"]
    pairs = near_duplicate_pairs(postings.select("job_id", "job_description"), "job_id", "job_description")
    companies = postings.select("job_id", "company_id")
    a = companies.select(F.col("job_id").alias("job_id_a"), F.col("company_id").alias("ca"))
    b = companies.select(F.col("job_id").alias("job_id_b"), F.col("company_id").alias("cb"))
    return pairs.join(a, "job_id_a").join(b, "job_id_b").select(
        "job_id_a", "job_id_b", "jaccard",
        F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).alias("same_company"))


# -- jobs -------------------------------------------------------------------------------
def daily_ingest(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Ingest one load date (default: the newest) into bronze; earlier dates not yet
    done are ingested first so that city ids follow the register as of that date."""
    inputs = read_inputs(spark, source_dir)
    d = load_date or inputs["search_pages"].agg(F.max("load_date")).first()[0]
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh, upto=d, rerun=d)
    return wh.read("ingest_log").where(F.col("load_date") == F.lit(d)) \
        .select("table_name", "load_date", F.col("row_count").cast("bigint"), "in_bronze")


def ingest_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every load date, oldest first, resuming after the last completed date."""
    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    return wh.read("ingest_log").select("load_date", "table_name", F.col("row_count").cast("bigint"), "in_bronze")


def extract_roundtrip(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Write one day's extracts as headered CSV and read them back as text; count mismatches."""
    from hiringlake.plans.roundtrip import csv_roundtrip

    lay = _layers(spark, source_dir)
    d = load_date or lay.load_dates()[-1]
    return csv_roundtrip(spark, lay, _warehouse(spark), d)


def silver_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all dates, rebuild and store silver, and report keys and references."""
    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    return jobs.silver_rebuild(spark, wh).summary


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, rebuild silver, then store gold and run its data tests."""
    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    jobs.silver_rebuild(spark, wh)
    return jobs.gold_build(spark, wh).summary


def marts_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and publish the six marts as CSV outputs."""
    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    jobs.silver_rebuild(spark, wh)
    jobs.gold_build(spark, wh)
    return jobs.marts_publish(spark, wh)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily end-to-end run up to the newest load date."""
    inputs = read_inputs(spark, source_dir)
    return jobs.nightly_refresh(spark, inputs, _warehouse(spark))


def incremental_silver_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver through the next-to-last load date, then merge the newest one."""
    from hiringlake.plans.incremental import merge_day, rebuild_before

    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    d = inputs["search_pages"].agg(F.max("load_date")).first()[0]
    rebuild_before(spark, wh, d)
    return merge_day(spark, wh, d)


def incremental_marts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver, gold and marts through the next-to-last load date, then carry the newest one through them."""
    from hiringlake.plans.incremental import rebuild_before
    from hiringlake.plans.refresh import refresh_day, store_marts

    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    jobs.ingest(spark, inputs, wh)
    d = inputs["search_pages"].agg(F.max("load_date")).first()[0]
    rebuild_before(spark, wh, d)
    jobs.gold_build(spark, wh)
    store_marts(spark, wh)
    return refresh_day(spark, wh, d)


def late_pages_catchup(spark: SparkSession, source_dir: str, late: DataFrame | None = None) -> DataFrame:
    """Store bronze and silver without the ``late`` pages, then take these in and carry the change on.

    ``late`` has the ``page_seq`` of the late pages; by default, each group's first page.
    """
    from hiringlake.plans.incremental import catch_up

    inputs = read_inputs(spark, source_dir)
    pages = inputs["search_pages"]
    if late is None:
        late = pages.groupBy("group_id").agg(F.min("page_seq").alias("page_seq"))
    late = late.select("page_seq").distinct()
    wh = _warehouse(spark)
    jobs.ingest(spark, {**inputs, "search_pages": pages.join(late, "page_seq", "left_anti")}, wh)
    jobs.silver_rebuild(spark, wh)
    # One row for each load date.
    dates = [r[0] for r in pages.join(late, "page_seq", "left_semi").select("load_date").distinct().orderBy("load_date").collect()]
    return catch_up(spark, inputs, wh, dates)


def listing_reach_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add new load dates to the stored sets of listed ids, then count distinct postings and companies
    per month, quarter and year."""
    from hiringlake.plans.reach import add_load_dates, listing_reach

    wh = _warehouse(spark)
    add_load_dates(wh, read_inputs(spark, source_dir))
    return listing_reach(wh)


# -- streaming ---------------------------------------------------------------------------
def streaming_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the saved pages into bronze; returns per-date row counts of the ten
    extracts that need no city ids."""
    from hiringlake.streaming.ingest import bronze_counts, run_ingest_stream

    inputs = read_inputs(spark, source_dir)
    wh = _warehouse(spark)
    run_ingest_stream(spark, f"{source_dir.rstrip('/')}/search_pages.parquet", inputs["group_feed"], wh)
    return bronze_counts(wh)


def streaming_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly posting counts kept current while the pages stream in."""
    from hiringlake.streaming.monthly_kpis import run_monthly_kpis_stream

    inputs = read_inputs(spark, source_dir)
    return run_monthly_kpis_stream(spark, f"{source_dir.rstrip('/')}/search_pages.parquet",
                                   inputs["group_feed"], _warehouse(spark))


# -- models ---------------------------------------------------------------------------------
def job_level_text_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a seniority classifier on the training table's text; predict held-out rows.

    The fitted pipeline and its held-out accuracy are stored in the warehouse.
    """
    from hiringlake.plans import models

    training = marts.ml_training_dataset(spark, _layers(spark, source_dir).parsed_once(texts=True).gold)
    wh = _warehouse(spark)
    wh.replace(training, "ml", "training")
    training = wh.read("ml", "training")
    model = models.fit_job_level(training)
    model.write().overwrite().save(wh.path("models", "job_level"))
    _, held_out = models.split(training)
    predictions = models.predict_job_level(model, held_out)
    wh.replace(predictions, "ml", "job_level_predictions")
    predictions = wh.read("ml", "job_level_predictions")
    wh.replace(models.accuracy(predictions), "ml", "job_level_accuracy")
    return predictions


def salary_text_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit conditional median salaries by level, function group and industry; predict
    held-out rows. The model table and its errors against the median baseline are stored."""
    from hiringlake.plans import models

    gold = _layers(spark, source_dir).parsed_once(texts=True).gold
    training = marts.ml_training_dataset(spark, gold).join(
        gold["fct_job_postings"].select("job_id", "salary_max"), "job_id").where(F.col("salary_max").isNotNull())
    wh = _warehouse(spark)
    wh.replace(training, "ml", "salary_training")
    training = wh.read("ml", "salary_training")
    learn, held_out = models.split(training)
    model = models.fit_salary_medians(learn)
    wh.replace(model, "models", "salary_medians")
    predictions = models.predict_salary(wh.read("models", "salary_medians"), held_out)
    wh.replace(predictions, "ml", "salary_predictions")
    predictions = wh.read("ml", "salary_predictions")
    wh.replace(models.mean_absolute_errors(predictions, learn), "ml", "salary_errors")
    return predictions
