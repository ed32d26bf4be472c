"""Gold: the star schema over silver.

A generated calendar, the job dimension with its seniority level, the posting
fact, seven lookup dimensions (the silver lookups as they are) and three bridges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig, whole_word_rules
from hiringlake.functions.dates import to_date_key
from hiringlake.functions.seniority import job_level
from hiringlake.plans.silver import current_postings

# A calendar of this many days or fewer is broadcast to every join that needs it.
CALENDAR_BROADCAST_LIMIT_DAYS = 200_000


def calendar_days(cfg: WarehouseConfig = DEFAULT_CONFIG) -> int:
    return max((cfg.calendar_end - cfg.calendar_start).days, 0)


def dim_date(spark: SparkSession, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day from calendar_start up to but excluding calendar_end.

    ISO weekday (Monday = 1); weekend is 6 or 7; month and day names padded to 9.
    """
    start = cfg.calendar_start
    n = calendar_days(cfg)
    days = spark.range(0, n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    out = days.select(
        to_date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        iso_dow.alias("day_number_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )
    return out


def calendar(spark: SparkSession, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """dim_date ready to join: broadcast when its size (known from the bounds) allows."""
    d = dim_date(spark, cfg)
    return F.broadcast(d) if calendar_days(cfg) <= CALENDAR_BROADCAST_LIMIT_DAYS else d


def dim_job(postings: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG, whole_words: bool = False) -> DataFrame:
    """Each current posting with its seniority level from title phrases."""
    rules = whole_word_rules() if whole_words else cfg.seniority_rules
    return postings.select(
        "job_id", "title", job_level("title", rules, whole_words).alias("job_level"),
        "job_description", "job_requirement", "job_url", "last_updated_date",
    )


def job_levels(postings: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """(job_id, job_level) only: the narrow slice of dim_job that marts join to."""
    return postings.select("job_id", job_level("title", cfg.seniority_rules).alias("job_level"))


def fct_job_postings(postings: DataFrame, timelife: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per current posting: keys, floored salaries and capped lifespan.

    The posted date key is the calendar key of the posted date, NULL outside the
    calendar; it is computed from the bounds instead of joining the calendar.
    """
    t = timelife.select("job_id", "posted_date", "expiry_date")
    joined = postings.select(
        "job_id", "company_id", "job_function_id", "group_job_function_id", "industry_id",
        "salary_max", "salary_min",
    ).join(t, "job_id", "left")
    posted = F.col("posted_date")
    in_calendar = (posted >= F.lit(cfg.calendar_start)) & (posted < F.lit(cfg.calendar_end))
    lifespan = F.datediff(F.col("expiry_date"), posted)
    floor = F.lit(cfg.salary_floor)
    return joined.select(
        "job_id", "company_id",
        F.when(in_calendar, to_date_key(posted)).alias("posted_date_key"),
        "job_function_id", "group_job_function_id", "industry_id",
        F.when(F.col("salary_max") >= floor, F.col("salary_max")).alias("salary_max"),
        F.when(F.col("salary_min") >= floor, F.col("salary_min")).alias("salary_min"),
        F.when(lifespan <= cfg.lifespan_cap_days, lifespan).cast("int").alias("job_lifespan_days"),
    )


# Gold lookup dimension -> the silver table it equals.
GOLD_LOOKUPS = {
    "dim_companies": "silver_companies",
    "dim_cities": "silver_cities",
    "dim_skills": "silver_skills",
    "dim_benefits": "silver_benefits",
    "dim_industries": "silver_industries",
    "dim_job_functions": "silver_job_functions",
    "dim_group_job_functions": "silver_group_job_functions",
}
GOLD_BRIDGES = {
    "fct_job_skills": "silver_job_skills",
    "fct_job_cities": "silver_job_cities",
    "fct_job_benefits": "silver_job_benefits",
}

# The nine dimensions and their keys, tested for uniqueness and presence.
GOLD_DIMENSION_KEYS = [
    ("dim_date", "date_key"),
    ("dim_job", "job_id"),
    ("dim_companies", "company_id"),
    ("dim_cities", "city_id"),
    ("dim_skills", "skill_id"),
    ("dim_benefits", "benefit_id"),
    ("dim_industries", "industry_id"),
    ("dim_job_functions", "job_function_id"),
    ("dim_group_job_functions", "group_job_function_id"),
]

# The column that each gold table is stored by.
GOLD_STORAGE_KEYS = {**dict(GOLD_DIMENSION_KEYS), **{t: "job_id" for t in ("fct_job_postings", *GOLD_BRIDGES)}}

# (child table, column, parent table, parent column) references tested on gold.
GOLD_REFERENCES = [
    ("fct_job_postings", "job_id", "dim_job", "job_id"),
    ("fct_job_postings", "company_id", "dim_companies", "company_id"),
    ("fct_job_postings", "posted_date_key", "dim_date", "date_key"),
    ("fct_job_postings", "job_function_id", "dim_job_functions", "job_function_id"),
    ("fct_job_postings", "group_job_function_id", "dim_group_job_functions", "group_job_function_id"),
    ("fct_job_postings", "industry_id", "dim_industries", "industry_id"),
    ("fct_job_skills", "job_id", "dim_job", "job_id"),
    ("fct_job_skills", "skill_id", "dim_skills", "skill_id"),
    ("fct_job_cities", "job_id", "dim_job", "job_id"),
    ("fct_job_cities", "city_id", "dim_cities", "city_id"),
    ("fct_job_benefits", "job_id", "dim_job", "job_id"),
    ("fct_job_benefits", "benefit_id", "dim_benefits", "benefit_id"),
]


def gold_builders(spark: SparkSession, silver, cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict:
    """Builders of the thirteen gold tables; ``silver`` may be a lazy mapping."""
    def core() -> DataFrame:
        return current_postings(silver)

    builders = {
        "dim_date": lambda: dim_date(spark, cfg),
        "dim_job": lambda: dim_job(silver["silver_job_postings"], cfg),
        "fct_job_postings": lambda: fct_job_postings(core(), silver["silver_job_timelife"], cfg),
        "job_levels": lambda: job_levels(core(), cfg),
    }
    builders.update({g: (lambda s=s: silver[s]) for g, s in GOLD_LOOKUPS.items()})
    builders.update({g: (lambda s=s: silver[s]) for g, s in GOLD_BRIDGES.items()})
    return builders


def build_gold(spark: SparkSession, silver, cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """All thirteen gold tables from the silver tables."""
    builders = gold_builders(spark, silver, cfg)
    return {name: build() for name, build in builders.items() if name != "job_levels"}
