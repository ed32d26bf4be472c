"""Silver: the current state of every table, rebuilt from the whole bronze history.

Inputs are the daily extracts over all load dates, either typed (straight from
the extract plans) or as text (read back from bronze); ids are re-read as
integers first so both give the same result. Lookups keep the row of the greatest
load date per key (type-1 history); bridges keep every pair ever seen whose job
is still a current posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.functions.dates import from_date_key
from hiringlake.functions.ids import integral_value
from hiringlake.functions.salary import usd_salaries
from hiringlake.functions.text import normalize_text
from hiringlake.operators.dedup import latest_per_key
from hiringlake.operators.joins import drop_orphans


def as_id(c: str) -> Column:
    """An id column read as bigint whether it arrives typed or as bronze text."""
    return F.col(c).cast("string").try_cast("bigint")


def _lookup(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    rows = history.select(as_id(key).alias(key), "load_date", *cols).where(F.col(key).isNotNull())
    latest = latest_per_key(rows, [key], "load_date", ["load_date", *cols])
    return latest.select(key, *cols, F.col("load_date").alias("last_updated_date"))


def silver_companies(companies: DataFrame) -> DataFrame:
    """Newest company row per id; the address is not carried."""
    return _lookup(companies, "company_id", ["company_name"])


def silver_cities(cities: DataFrame) -> DataFrame:
    return _lookup(cities, "city_id", ["city_name"])


def silver_skills(skills: DataFrame) -> DataFrame:
    """Newest skill row per id with its name as normalized text."""
    latest = _lookup(skills, "skill_id", ["skill_name"])
    return latest.select("skill_id", normalize_text("skill_name").alias("skill_name"), "last_updated_date")


def silver_benefits(benefits: DataFrame) -> DataFrame:
    """Newest benefit row per id; the value is normalized text, the name is not."""
    latest = _lookup(benefits, "benefit_id", ["benefit_name", "benefit_value"])
    return latest.select("benefit_id", "benefit_name",
                         normalize_text("benefit_value").alias("benefit_value"), "last_updated_date")


def silver_industries(industries: DataFrame) -> DataFrame:
    return _lookup(industries, "industry_id", ["industry_name"])


def silver_job_functions(job_functions: DataFrame) -> DataFrame:
    return _lookup(job_functions, "job_function_id", ["job_function_name"])


def silver_group_job_functions(groups: DataFrame) -> DataFrame:
    return _lookup(groups, "group_job_function_id", ["group_job_function_name"])


POSTING_COLUMNS = ["job_id", "title", "job_description", "job_requirement", "salary_max", "salary_min",
                   "salary_currency", "company_id", "job_url", "last_updated_date", "job_function_id",
                   "group_job_function_id", "industry_id"]


def latest_postings(postings: DataFrame) -> DataFrame:
    """The extract_postings row of the greatest load date per job, still as text."""
    text_cols = [c for c in ["title", "job_description", "job_requirement", "salary_max", "salary_min",
                             "salary_currency", "company_id", "job_url"] if c in postings.columns]
    rows = postings.select(
        as_id("job_id").alias("job_id"), "load_date", *text_cols,
        as_id("job_function_id").alias("job_function_id"),
        as_id("group_job_function_id").alias("group_job_function_id"),
        as_id("industry_id").alias("industry_id"),
    ).where(F.col("job_id").isNotNull())
    return latest_per_key(rows, ["job_id"], "load_date")


def cleanse_postings(latest: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalized text, integer company id and salaries in USD for latest posting rows.

    Rows without the description and requirement (the narrow path) give the same
    table without those two columns.
    """
    hi, lo, cur = usd_salaries(F.col("salary_max"), F.col("salary_min"), F.col("salary_currency"), cfg)
    texts = [normalize_text(c).alias(c) for c in ("job_description", "job_requirement") if c in latest.columns]
    return latest.select(
        "job_id", "title", *texts,
        hi.alias("salary_max"), lo.alias("salary_min"), cur.alias("salary_currency"),
        integral_value(F.col("company_id")).alias("company_id"),
        "job_url", F.col("load_date").alias("last_updated_date"),
        "job_function_id", "group_job_function_id", "industry_id",
    )


def silver_job_postings(postings: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current postings: newest version of each job, cleansed."""
    return cleanse_postings(latest_postings(postings), cfg)


def silver_job_timelife(timelife: DataFrame, current_postings: DataFrame) -> DataFrame:
    """Newest timeline row per current posting: posted and expiry dates."""
    rows = timelife.select(
        as_id("job_id").alias("job_id"), "load_date",
        F.col("created_key").cast("string").alias("created_key"),
        F.col("expired_key").cast("string").alias("expired_key"),
    ).where(F.col("job_id").isNotNull())
    latest = latest_per_key(rows, ["job_id"], "load_date")
    shaped = latest.select(
        "job_id", from_date_key("created_key").alias("posted_date"),
        from_date_key("expired_key").alias("expiry_date"),
        F.col("load_date").alias("last_updated_date"),
    )
    return drop_orphans(shaped, current_postings, "job_id")


def silver_bridge(pairs: DataFrame, other_key: str, current_postings: DataFrame) -> DataFrame:
    """Distinct (job_id, other_key) pairs over all history whose job is current."""
    rows = pairs.select(as_id("job_id").alias("job_id"), as_id(other_key).alias(other_key)) \
        .where(F.col("job_id").isNotNull() & F.col(other_key).isNotNull()).distinct()
    return drop_orphans(rows, current_postings, "job_id")


# Silver table name -> (its key columns).
SILVER_KEYS = {
    "silver_companies": ["company_id"],
    "silver_cities": ["city_id"],
    "silver_skills": ["skill_id"],
    "silver_benefits": ["benefit_id"],
    "silver_industries": ["industry_id"],
    "silver_job_functions": ["job_function_id"],
    "silver_group_job_functions": ["group_job_function_id"],
    "silver_job_postings": ["job_id"],
    "silver_job_timelife": ["job_id"],
    "silver_job_skills": ["job_id", "skill_id"],
    "silver_job_cities": ["job_id", "city_id"],
    "silver_job_benefits": ["job_id", "benefit_id"],
}

# (child table, column, parent table, parent key) references checked on silver.
SILVER_REFERENCES = [
    ("silver_job_postings", "company_id", "silver_companies", "company_id"),
    ("silver_job_postings", "job_function_id", "silver_job_functions", "job_function_id"),
    ("silver_job_postings", "group_job_function_id", "silver_group_job_functions", "group_job_function_id"),
    ("silver_job_postings", "industry_id", "silver_industries", "industry_id"),
    ("silver_job_timelife", "job_id", "silver_job_postings", "job_id"),
    ("silver_job_skills", "job_id", "silver_job_postings", "job_id"),
    ("silver_job_skills", "skill_id", "silver_skills", "skill_id"),
    ("silver_job_benefits", "job_id", "silver_job_postings", "job_id"),
    ("silver_job_benefits", "benefit_id", "silver_benefits", "benefit_id"),
    ("silver_job_cities", "job_id", "silver_job_postings", "job_id"),
    ("silver_job_cities", "city_id", "silver_cities", "city_id"),
]


def silver_builders(bronze, cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict:
    """Builders of the twelve silver tables from bronze histories keyed by extract name.

    ``bronze`` may be a lazy mapping; each builder touches only the tables it needs.
    """
    built: dict[str, DataFrame] = {}

    def postings() -> DataFrame:
        """Current postings without their long texts: enough for keys and semi joins."""
        if "p" not in built:
            core = bronze["job_postings_core"] if "job_postings_core" in bronze else \
                bronze["job_postings"].drop("job_description", "job_requirement")
            built["p"] = silver_job_postings(core, cfg)
        return built["p"]

    return {
        "silver_companies": lambda: silver_companies(bronze["companies"]),
        "silver_cities": lambda: silver_cities(bronze["cities"]),
        "silver_skills": lambda: silver_skills(bronze["skills"]),
        "silver_benefits": lambda: silver_benefits(bronze["benefits"]),
        "silver_industries": lambda: silver_industries(bronze["industries"]),
        "silver_job_functions": lambda: silver_job_functions(bronze["job_functions"]),
        "silver_group_job_functions": lambda: silver_group_job_functions(bronze["group_job_functions"]),
        "silver_job_postings": lambda: silver_job_postings(bronze["job_postings"], cfg),
        "silver_job_postings_core": postings,
        "silver_job_timelife": lambda: silver_job_timelife(bronze["job_timelife"], postings()),
        "silver_job_skills": lambda: silver_bridge(bronze["job_skills"], "skill_id", postings()),
        "silver_job_cities": lambda: silver_bridge(bronze["job_cities"], "city_id", postings()),
        "silver_job_benefits": lambda: silver_bridge(bronze["job_benefits"], "benefit_id", postings()),
    }


def current_postings(silver) -> DataFrame:
    """Current postings for work that needs no description or requirement text."""
    if "silver_job_postings_core" in silver:
        return silver["silver_job_postings_core"]
    return silver["silver_job_postings"]


def build_silver(bronze, cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """All twelve silver tables from bronze histories keyed by extract name."""
    builders = silver_builders(bronze, cfg)
    return {name: builders[name]() for name in SILVER_KEYS}
