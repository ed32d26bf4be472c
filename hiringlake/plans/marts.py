"""KPI marts and the training table over gold.

``job_postings_count`` is always the number of distinct postings. "Month" is
(calendar_year, month_number). Groups are by name, so ids sharing a name merge.

The fact holds one row per posting and every lookup one row per key, so counts
over fact-to-dimension joins count distinct postings without a distinct
aggregate. Through a bridge a posting can repeat inside a group; there counts are
taken in two aggregation steps (group + posting, then group), which Spark
combines map-side, instead of a distinct aggregate that would expand the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.plans.gold import calendar

MONTH = ["calendar_year", "month_number"]


def _months(spark: SparkSession, cfg: WarehouseConfig, since: int | None) -> DataFrame:
    d = calendar(spark, cfg).select("date_key", *MONTH)
    return d.where(F.col("date_key") >= since) if since is not None else d


def _dated(fact: DataFrame, spark: SparkSession, cfg: WarehouseConfig, since: int | None,
           how: str = "inner") -> DataFrame:
    months = _months(spark, cfg, since)
    return fact.join(months, fact["posted_date_key"] == months["date_key"], how).drop("date_key")


def kpis_over_time(spark: SparkSession, gold: dict[str, DataFrame],
                   cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per month since the cutoff; months without postings are absent."""
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key")
    dated = _dated(fact, spark, cfg, cfg.cutoff_date_key)
    return dated.groupBy(*MONTH).agg(F.count("job_id").alias("job_postings_count")).orderBy(*MONTH)


def _distinct_job_kpis(rows: DataFrame, keys: list[str], with_averages: bool) -> DataFrame:
    """Distinct-posting count (and averages over all rows) per group, in two steps."""
    per_job = rows.groupBy(*keys, "job_id").agg(
        F.sum("salary_max").alias("_sal_sum"), F.count("salary_max").alias("_sal_n"),
        F.sum("job_lifespan_days").alias("_life_sum"), F.count("job_lifespan_days").alias("_life_n"),
    ) if with_averages else rows.select(*keys, "job_id").distinct()
    aggs: list[Column] = [F.count("job_id").alias("job_postings_count")]
    if with_averages:
        aggs += [
            (F.sum("_sal_sum") / F.sum("_sal_n")).alias("avg_salary_max"),
            (F.sum("_life_sum") / F.sum("_life_n")).cast("double").alias("avg_lifespan_days"),
        ]
    return per_job.groupBy(*keys).agg(*aggs)


def rows_by_dimension(spark: SparkSession, gold: dict[str, DataFrame], dimension: str, key: str, name: str,
                      bridge: str | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The joined rows that :func:`kpis_by_dimension` counts and averages."""
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key", "salary_max", "job_lifespan_days",
                                           *([] if bridge else [key]))
    levels = job_levels_of(gold)
    rows = _dated(fact.join(levels, "job_id", "left"), spark, cfg, cfg.cutoff_date_key)
    if bridge:
        rows = rows.join(gold[bridge].select("job_id", key), "job_id")
    return rows.join(gold[dimension].select(key, name), key)


def kpis_by_dimension(spark: SparkSession, gold: dict[str, DataFrame], dimension: str, key: str,
                      name: str, bridge: str | None = None,
                      cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings, average top salary and average lifespan by month, ``name`` and level.

    The fact takes job_level from dim_job (left join), is joined to the calendar
    with the cutoff and, directly or through ``bridge``, to ``dimension`` on ``key``.
    Averages run over joined rows: through a bridge, a posting linked to two ids of
    one name weighs double in them but counts once.
    """
    rows = rows_by_dimension(spark, gold, dimension, key, name, bridge, cfg)
    keys = [*MONTH, name, "job_level"]
    out = _distinct_job_kpis(rows, keys, with_averages=True) if bridge else rows.groupBy(*keys).agg(
        F.count("job_id").alias("job_postings_count"),
        F.avg("salary_max").alias("avg_salary_max"),
        F.avg("job_lifespan_days").alias("avg_lifespan_days"),
    )
    return out.select(*keys, "job_postings_count", "avg_salary_max", "avg_lifespan_days")


def job_levels_of(gold: dict[str, DataFrame]) -> DataFrame:
    """(job_id, job_level) from dim_job, without its long text columns."""
    if "job_levels" in gold:
        return gold["job_levels"]
    return gold["dim_job"].select("job_id", "job_level")


def industries_analysis(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    return kpis_by_dimension(spark, gold, "dim_industries", "industry_id", "industry_name", cfg=cfg)


def job_functions_analysis(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """By function group (the parent group, not the job function)."""
    return kpis_by_dimension(spark, gold, "dim_group_job_functions", "group_job_function_id",
                             "group_job_function_name", cfg=cfg)


def kpis_by_skill(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    return kpis_by_dimension(spark, gold, "dim_skills", "skill_id", "skill_name",
                             bridge="fct_job_skills", cfg=cfg)


def kpis_by_city(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    return kpis_by_dimension(spark, gold, "dim_cities", "city_id", "city_name",
                             bridge="fct_job_cities", cfg=cfg)


def locations_analysis(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per month and city over all time; unknown months and cities are NULL groups."""
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key")
    pairs = gold["fct_job_cities"].select("job_id", "city_id").join(fact, "job_id")
    dated = _dated(pairs, spark, cfg, None, how="left")
    named = dated.join(gold["dim_cities"].select("city_id", "city_name"), "city_id", "left")
    return _distinct_job_kpis(named, [*MONTH, "city_name"], with_averages=False)


def benefits_analysis(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per benefit name over all time, most common first."""
    pairs = gold["fct_job_benefits"].select("job_id", "benefit_id")
    named = pairs.join(gold["dim_benefits"].select("benefit_id", "benefit_name"), "benefit_id")
    counts = _distinct_job_kpis(named, ["benefit_name"], with_averages=False)
    return counts.orderBy(F.desc("job_postings_count"), F.asc("benefit_name"))


def skills_deep_dive(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per month, function group, job function, skill name and level since the cutoff."""
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key", "job_function_id",
                                           "group_job_function_id")
    rows = (
        _dated(fact, spark, cfg, cfg.cutoff_date_key)
        .join(job_levels_of(gold), "job_id")
        .join(gold["dim_job_functions"].select("job_function_id", "job_function_name"), "job_function_id")
        .join(gold["dim_group_job_functions"].select("group_job_function_id", "group_job_function_name"),
              "group_job_function_id")
        .join(gold["fct_job_skills"].select("job_id", "skill_id"), "job_id")
        .join(gold["dim_skills"].select("skill_id", "skill_name"), "skill_id")
    )
    keys = [*MONTH, "group_job_function_name", "job_function_name", "skill_name", "job_level"]
    return _distinct_job_kpis(rows, keys, with_averages=False)


def names_per_job(bridge: DataFrame, dimension: DataFrame, key: str, name: str, alias: str) -> DataFrame:
    """Per posting: the names reached through the bridge, repeats kept, NULLs skipped,
    sorted by code point and joined with ', '; postings with no name are absent."""
    named = bridge.select("job_id", key).join(dimension.select(key, name), key) \
        .where(F.col(name).isNotNull())
    return named.groupBy("job_id").agg(
        F.array_join(F.array_sort(F.collect_list(name)), ", ").alias(alias))


def ml_training_dataset(spark, gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One wide text row per usable posting, for training models.

    Name lists are aggregated per posting before any join, so skills, cities and
    benefits never multiply each other.
    """
    fact = gold["fct_job_postings"].select("job_id", "job_function_id", "group_job_function_id", "industry_id")
    skills = names_per_job(gold["fct_job_skills"], gold["dim_skills"], "skill_id", "skill_name", "all_skills")
    cities = names_per_job(gold["fct_job_cities"], gold["dim_cities"], "city_id", "city_name", "all_cities")
    benefits = names_per_job(gold["fct_job_benefits"], gold["dim_benefits"], "benefit_id", "benefit_name",
                             "all_benefits")
    rows = (
        fact.join(gold["dim_job"].select("job_id", "title", "job_level", "job_description", "job_requirement"),
                  "job_id", "left")
        .join(gold["dim_job_functions"].select("job_function_id", "job_function_name"), "job_function_id", "left")
        .join(gold["dim_group_job_functions"].select("group_job_function_id", "group_job_function_name"),
              "group_job_function_id", "left")
        .join(gold["dim_industries"].select("industry_id", "industry_name"), "industry_id", "left")
        .join(skills, "job_id", "left")
        .join(cities, "job_id", "left")
        .join(benefits, "job_id", "left")
    )
    kept = rows.where(
        F.col("job_level").isNotNull() & F.col("all_skills").isNotNull()
        & F.col("group_job_function_name").isNotNull() & F.col("job_description").isNotNull()
        & F.col("all_cities").isNotNull() & F.col("industry_name").isNotNull()
    )
    return kept.select("job_id", "title", "job_level", "job_function_name", "group_job_function_name",
                       "industry_name", "all_skills", "all_cities", "all_benefits", "job_description",
                       "job_requirement")


# The six published marts, by name.
PUBLISHED_MARTS = {
    "kpis_over_time": kpis_over_time,
    "industries_analysis": industries_analysis,
    "job_functions_analysis": job_functions_analysis,
    "locations_analysis": locations_analysis,
    "benefits_analysis": benefits_analysis,
    "skills_deep_dive": skills_deep_dive,
}
