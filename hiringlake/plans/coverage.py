"""Why postings are missing from the marts: what each mart demands, as data, checked in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig

# Reasons for which a posting is left out, in the order in which the first one counts.
REASONS = ["no_date", "before_cutoff", "no_group", "no_function", "no_industry", "no_skill", "no_city", "no_benefit"]

# Mart -> what it demands: reason -> the column that tells whether a posting has it. The marts need a
# row of each lookup, locations only the link, and the training table a name.
DEMANDS = {
    "kpis_over_time": {"no_date": "dated", "before_cutoff": "recent"},
    "industries_analysis": {"no_date": "dated", "before_cutoff": "recent", "no_industry": "industry"},
    "job_functions_analysis": {"no_date": "dated", "before_cutoff": "recent", "no_group": "group"},
    "locations_analysis": {"no_city": "city_linked"},
    "benefits_analysis": {"no_benefit": "benefit"},
    "skills_deep_dive": {"no_date": "dated", "before_cutoff": "recent", "no_group": "group", "no_function": "function",
                         "no_skill": "skill"},
    "ml_training_dataset": {"no_group": "group_named", "no_industry": "industry_named", "no_skill": "skill_named",
                            "no_city": "city_named"},
}


def _linked(gold, bridge: str, dimension: str, key: str, what: str) -> DataFrame:
    """Per posting with a link: whether one leads to a row of the lookup, and to a name."""
    names = gold[dimension].select(key, F.lit(True).alias("found"), F.col(f"{what}_name").isNotNull().alias("named"))
    return gold[bridge].select("job_id", key).join(names, key, "left").groupBy("job_id").agg(
        F.lit(True).alias(f"{what}_linked"), F.max("found").alias(what), F.max("named").alias(f"{what}_named"))


def mart_coverage(gold, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many postings each mart counts, and how many it leaves out for which first reason.

    One row per mart_name and outcome; the postings of a mart add up to the fact's rows.
    """
    rows = gold["fct_job_postings"].select(
        "job_id", "group_job_function_id", "job_function_id", "industry_id", F.col("posted_date_key").isNotNull().alias("dated"),
        (F.col("posted_date_key") >= cfg.cutoff_date_key).alias("recent"))
    for dimension, key, name, what in [
            ("dim_group_job_functions", "group_job_function_id", "group_job_function_name", "group"),
            ("dim_job_functions", "job_function_id", "job_function_name", "function"),
            ("dim_industries", "industry_id", "industry_name", "industry")]:
        rows = rows.join(gold[dimension].select(key, F.lit(True).alias(what), F.col(name).isNotNull().alias(f"{what}_named")),
                         key, "left")
    for bridge, dimension, what in [("fct_job_skills", "dim_skills", "skill"), ("fct_job_cities", "dim_cities", "city"),
                                    ("fct_job_benefits", "dim_benefits", "benefit")]:
        rows = rows.join(_linked(gold, bridge, dimension, f"{what}_id", what), "job_id", "left")

    def outcome(demands: dict[str, str]):
        reasons = [F.when(~F.coalesce(F.col(demands[r]), F.lit(False)), F.lit(r)) for r in REASONS if r in demands]
        return F.coalesce(*reasons, F.lit("counted"))

    outcomes = F.explode(F.array(*[
        F.struct(F.lit(mart).alias("mart_name"), outcome(demands).alias("outcome")) for mart, demands in DEMANDS.items()]))
    return rows.select(outcomes.alias("o")).groupBy("o.mart_name", "o.outcome").agg(F.count("*").alias("postings"))
