"""Analytical reports over the warehouse layers.

Each report is a function of the layers it reads (``Layers`` gives them lazily)
and returns a DataFrame. Windows only run over per-day or per-group aggregates
whose size is bounded by the calendar or the vocabulary, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.functions.salary import is_vnd, salary_amount
from hiringlake.functions.text import normalize_text
from hiringlake.operators.joins import bounded_broadcast
from hiringlake.operators.phrases import find_phrases
from hiringlake.operators.ranking import top_n_per_group
from hiringlake.plans.gold import calendar, dim_date
from hiringlake.plans.marts import MONTH, _distinct_job_kpis, job_levels_of
from hiringlake.plans.silver import current_postings, silver_job_postings
from hiringlake.sources.pages import data_elements


def active_postings_daily(spark: SparkSession, silver: dict[str, DataFrame],
                          cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings live (posted_date <= d < expiry_date) and newly posted on each calendar day.

    Each posting becomes two events, +1 on its posted date and -1 on its expiry date,
    summed per day; a running total over days gives the live count. Work grows with
    postings, and only the per-day table (bounded by the dates spanned) is windowed.
    """
    t = silver["silver_job_timelife"].where(F.col("posted_date").isNotNull() & F.col("expiry_date").isNotNull())
    lives = t.where(F.col("expiry_date") > F.col("posted_date"))
    events = lives.select(F.col("posted_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        lives.select(F.col("expiry_date").alias("day"), F.lit(-1).alias("delta")))
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    posted = t.groupBy(F.col("posted_date").alias("day")).agg(F.count(F.lit(1)).alias("new_postings"))
    days = dim_date(spark, cfg).select(F.col("full_date").alias("day"))
    # Days before the calendar carry postings that are still live inside it.
    timeline = days.unionByName(per_day.select("day")).distinct() \
        .join(per_day, "day", "left").join(posted, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.select(
        "day",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).alias("active_postings"),
        F.coalesce(F.col("new_postings"), F.lit(0)).alias("new_postings"),
    )
    in_calendar = (F.col("day") >= F.lit(cfg.calendar_start)) & (F.col("day") < F.lit(cfg.calendar_end))
    return counted.where(in_calendar & ((F.col("active_postings") > 0) | (F.col("new_postings") > 0))) \
        .select(F.col("day").alias("full_date"), F.col("active_postings").cast("bigint"),
                F.col("new_postings").cast("bigint"))


def rolling_weekly_postings(spark: SparkSession, gold: dict[str, DataFrame],
                            cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Posted counts per day over the span of posted dates, with a trailing 7-day total."""
    cal = calendar(spark, cfg).select("date_key", "full_date")
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key")
    per_day = fact.join(cal, fact["posted_date_key"] == cal["date_key"]) \
        .groupBy("full_date").agg(F.count("job_id").alias("posted"))
    # A global aggregate: exactly one row, safe to broadcast.
    span = per_day.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    days = cal.join(F.broadcast(span), (cal["full_date"] >= span["lo"]) & (cal["full_date"] <= span["hi"])) \
        .select("full_date")
    filled = days.join(per_day, "full_date", "left").fillna(0, ["posted"])
    week = Window.orderBy("full_date").rowsBetween(-6, 0)
    return filled.select("full_date", F.col("posted").cast("bigint"),
                         F.sum("posted").over(week).cast("bigint").alias("posted_7d"))


def skill_names_per_job(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct (job_id, skill_name) of current postings' skills."""
    return silver["silver_job_skills"].join(silver["silver_skills"].select("skill_id", "skill_name"), "skill_id") \
        .select("job_id", "skill_name").distinct()


def skill_cooccurrence(silver: dict[str, DataFrame]) -> DataFrame:
    """Pairs of distinct skill names required together, with posting counts.

    Pairs are formed inside one posting's set of distinct names, which is bounded
    by the skill vocabulary, and counted with map-side combining.
    """
    names = skill_names_per_job(silver)
    a = names.select("job_id", F.col("skill_name").alias("skill_a"))
    b = names.select("job_id", F.col("skill_name").alias("skill_b"))
    pairs = a.join(b, "job_id").where(F.col("skill_a") < F.col("skill_b"))
    together = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))
    per_name = names.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        together
        .join(per_name.select(F.col("skill_name").alias("skill_a"), F.col("n").alias("skill_a_postings")), "skill_a")
        .join(per_name.select(F.col("skill_name").alias("skill_b"), F.col("n").alias("skill_b_postings")), "skill_b")
        .select("skill_a", "skill_b", F.col("postings").cast("bigint"),
                F.col("skill_a_postings").cast("bigint"), F.col("skill_b_postings").cast("bigint"))
    )


def top_skills_per_group(gold: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n most requested skill names per function-group name over all time."""
    fact = gold["fct_job_postings"].select("job_id", "group_job_function_id")
    rows = (
        fact.join(gold["dim_group_job_functions"].select("group_job_function_id", "group_job_function_name"),
                  "group_job_function_id")
        .join(gold["fct_job_skills"].select("job_id", "skill_id"), "job_id")
        .join(gold["dim_skills"].select("skill_id", "skill_name"), "skill_id")
    )
    counts = _distinct_job_kpis(rows, ["group_job_function_name", "skill_name"], with_averages=False)
    ranked = top_n_per_group(counts, ["group_job_function_name"],
                             [F.desc("job_postings_count"), F.asc("skill_name")], n, tie_key="skill_name")
    return ranked.select("group_job_function_name", "place", "skill_name",
                         F.col("job_postings_count").cast("bigint"))


def company_hiring_leaderboard(spark: SparkSession, gold: dict[str, DataFrame], n: int = 20,
                               cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n companies with most postings per posted month, with average top salary."""
    cal = calendar(spark, cfg).select("date_key", *MONTH)
    fact = gold["fct_job_postings"].where(F.col("company_id").isNotNull()) \
        .select("job_id", "company_id", "posted_date_key", "salary_max")
    dated = fact.join(cal, fact["posted_date_key"] == cal["date_key"])
    per_company = dated.groupBy(*MONTH, "company_id").agg(
        F.count("job_id").alias("job_postings_count"), F.avg("salary_max").alias("avg_salary_max"))
    ranked = top_n_per_group(per_company, MONTH, [F.desc("job_postings_count"), F.asc("company_id")], n,
                             tie_key="company_id")
    names = gold["dim_companies"].select("company_id", "company_name")
    return ranked.join(names, "company_id", "left").select(
        *MONTH, "place", "company_id", "company_name",
        F.col("job_postings_count").cast("bigint"), "avg_salary_max")


# Top-salary bands in USD: (label, lower bound included, upper bound excluded).
SALARY_BANDS = [("250-499", 250, 500), ("500-999", 500, 1000), ("1000-1999", 1000, 2000),
                ("2000-4999", 2000, 5000), ("5000+", 5000, None)]


def salary_band(c) -> F.Column:
    expr = F.when(c.isNull(), F.lit("undisclosed"))
    for label, lo, hi in SALARY_BANDS:
        cond = (c >= lo) if hi is None else ((c >= lo) & (c < hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def salary_bands_by_level(gold: dict[str, DataFrame]) -> DataFrame:
    """Share of each seniority level's postings in each top-salary band."""
    rows = gold["fct_job_postings"].select("job_id", "salary_max").join(job_levels_of(gold), "job_id", "left")
    counts = rows.groupBy("job_level", salary_band(F.col("salary_max")).alias("band")) \
        .agg(F.count(F.lit(1)).alias("postings"))
    per_level = Window.partitionBy("job_level")
    return counts.select("job_level", "band", F.col("postings").cast("bigint"),
                         (F.col("postings") / F.sum("postings").over(per_level)).alias("share"))


TRACKED = ["title", "job_description", "job_requirement", "salary_max", "salary_min", "salary_currency",
           "company_id", "job_url", "job_function_id", "group_job_function_id", "industry_id"]


def posting_version_history(postings_history: DataFrame) -> DataFrame:
    """Type-2 history: one row per posting version with the load dates it was valid.

    A version starts on a posting's first load date and wherever a tracked column
    differs (NULL-safe) from the previous load date's row.
    """
    h = postings_history.select("job_id", "load_date", *TRACKED)
    by_job = Window.partitionBy("job_id").orderBy("load_date")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_job))
    flagged = h.withColumn("_new", F.when(F.lag("load_date").over(by_job).isNull(), True).otherwise(changed))
    numbered = flagged.withColumn(
        "version_no", F.sum(F.col("_new").cast("int")).over(by_job.rowsBetween(Window.unboundedPreceding, 0)))
    starts = numbered.where("_new").drop("_new")
    by_version = Window.partitionBy("job_id").orderBy("version_no")
    nxt = F.lead("load_date").over(by_version)
    return starts.select(
        "job_id", F.col("version_no").cast("int"), F.col("load_date").alias("valid_from"),
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"), *TRACKED)


def daily_posting_churn(postings_history: DataFrame) -> DataFrame:
    """Per load date: postings seen, new, returning, and gone since the previous load date."""
    seen = postings_history.select("job_id", "load_date").distinct()
    dates = seen.select("load_date").distinct()
    # One row per load date: a bounded table, numbered in order.
    idx = dates.select("load_date", F.row_number().over(Window.orderBy("load_date")).alias("i"))
    s = seen.join(bounded_broadcast(idx), "load_date")
    by_job = Window.partitionBy("job_id").orderBy("i")
    marked = s.select("load_date", "i",
                      F.lag("i").over(by_job).isNull().alias("is_new"),
                      (F.lead("i").over(by_job) == F.col("i") + 1).alias("stays"))
    per_date = marked.groupBy("load_date", "i").agg(
        F.count(F.lit(1)).alias("seen_jobs"),
        F.count_if("is_new").alias("new_jobs"),
        F.count_if(F.coalesce(F.col("stays"), F.lit(False))).alias("stay_next"),
    )
    prev = Window.orderBy("i")
    return per_date.select(
        "load_date", F.col("seen_jobs").cast("bigint"), F.col("new_jobs").cast("bigint"),
        (F.col("seen_jobs") - F.col("new_jobs")).cast("bigint").alias("returning_jobs"),
        F.coalesce(F.lag(F.col("seen_jobs") - F.col("stay_next")).over(prev), F.lit(0))
        .cast("bigint").alias("gone_jobs"),
    )


def repost_candidates(silver: dict[str, DataFrame]) -> DataFrame:
    """Groups of current postings of one company sharing a normalized title."""
    p = current_postings(silver).where(F.col("company_id").isNotNull()) \
        .select("job_id", "company_id", normalize_text("title").alias("norm_title")) \
        .where(F.col("norm_title") != "")
    dated = p.join(silver["silver_job_timelife"].select("job_id", "posted_date"), "job_id", "left")
    groups = dated.groupBy("company_id", "norm_title").agg(
        F.count(F.lit(1)).alias("postings"),
        F.array_sort(F.collect_list("job_id")).alias("job_ids"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
    )
    return groups.where(F.col("postings") >= 2).select(
        "company_id", "norm_title", F.col("postings").cast("bigint"), "job_ids", "first_posted", "last_posted")


def company_name_variants(companies_history: DataFrame) -> DataFrame:
    """Companies whose extracted name changed across load dates."""
    per_company = companies_history.groupBy("company_id").agg(
        F.array_sort(F.collect_set("company_name")).alias("names"),
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.col("company_name").isNull()).alias("null_dates"),
    )
    return per_company.where(F.size("names") >= 2).select(
        "company_id", "names", F.col("dates").cast("bigint"), F.col("null_dates").cast("bigint"))


def salary_anomalies(silver: dict[str, DataFrame], postings_history: DataFrame,
                     cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current postings whose cleaned salary looks wrong, one row per reason."""
    p = current_postings(silver).select("job_id", "salary_min", "salary_max", "salary_currency",
                                                  "last_updated_date")
    src = postings_history.select(
        "job_id", F.col("load_date").alias("last_updated_date"),
        ((salary_amount("salary_max") > cfg.salary_repair_limit) & ~is_vnd("salary_currency")).alias("_repaired"))
    joined = p.join(src, ["job_id", "last_updated_date"], "left")
    floor = cfg.salary_floor
    reasons = F.array_compact(F.array(
        F.when((F.col("salary_min") > F.col("salary_max")) & (F.col("salary_max") > 0), F.lit("min_above_max")),
        F.when(((F.col("salary_max") > 0) & (F.col("salary_max") < floor))
               | ((F.col("salary_min") > 0) & (F.col("salary_min") < floor)), F.lit("below_floor")),
        F.when(F.col("salary_currency").isNull() & (F.col("salary_max") > 0), F.lit("no_currency")),
        F.when(F.coalesce(F.col("_repaired"), F.lit(False)), F.lit("repaired")),
    ))
    return joined.select("job_id", F.explode(reasons).alias("reason"), "salary_min", "salary_max",
                         "salary_currency")


def silver_as_of(postings_history: DataFrame, as_of, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current postings as they stood after load date ``as_of`` (later dates ignored)."""
    return silver_job_postings(postings_history.where(F.col("load_date") <= F.lit(as_of)), cfg)


def salary_quantiles_by_industry(gold: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of top salaries per industry name.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large industry
    is summarized map-side; its rank error is at most n / accuracy.
    """
    rows = gold["fct_job_postings"].where(F.col("salary_max").isNotNull()).select("industry_id", "salary_max") \
        .join(gold["dim_industries"].select("industry_id", "industry_name"), "industry_id")
    q = F.percentile_approx("salary_max", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("industry_name").agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
    return out.select("industry_name", F.col("postings").cast("bigint"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def approx_distinct_per_month(spark: SparkSession, gold: dict[str, DataFrame],
                              cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct hiring companies and skill names per posted month.

    Both are counted in two steps, distinct pairs first, so no month gathers its
    values in one task and every size gets the same, exact treatment.
    """
    cal = calendar(spark, cfg).select("date_key", *MONTH)
    fact = gold["fct_job_postings"].select("job_id", "company_id", "posted_date_key")
    dated = fact.join(cal, fact["posted_date_key"] == cal["date_key"]).select("job_id", "company_id", *MONTH)
    skills = dated.select("job_id", *MONTH).join(gold["fct_job_skills"].select("job_id", "skill_id"), "job_id") \
        .join(gold["dim_skills"].select("skill_id", "skill_name"), "skill_id")
    out = dated.groupBy(*MONTH).agg(F.count("job_id").alias("postings")) \
        .join(_distinct_values(dated, "company_id", "companies"), MONTH, "left") \
        .join(_distinct_values(skills, "skill_name", "skills"), MONTH, "left")
    return out.select(*MONTH, F.col("postings").cast("bigint"),
                      F.coalesce(F.col("companies"), F.lit(0)).cast("bigint").alias("companies"),
                      F.coalesce(F.col("skills"), F.lit(0)).cast("bigint").alias("skills"))


def _distinct_values(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Distinct non-NULL values per month, counted from distinct (month, value) pairs."""
    return rows.where(F.col(value).isNotNull()).select(*MONTH, value).distinct() \
        .groupBy(*MONTH).agg(F.count(F.lit(1)).alias(name))


def demand_trend(spark: SparkSession, gold: dict[str, DataFrame], bridge: str, dimension: str, key: str,
                 name: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per ``name`` and posted month, with the change from the calendar month
    before (0 postings there when absent). Months without postings give no row."""
    cal = calendar(spark, cfg).select("date_key", *MONTH)
    fact = gold["fct_job_postings"].select("job_id", "posted_date_key")
    rows = fact.join(cal, fact["posted_date_key"] == cal["date_key"]) \
        .join(gold[bridge].select("job_id", key), "job_id") \
        .join(gold[dimension].select(key, name), key)
    counts = _distinct_job_kpis(rows, [name, *MONTH], with_averages=False) \
        .withColumn("_m", F.col("calendar_year") * 12 + F.col("month_number") - 1)
    prev = counts.select(F.col(name).alias("_prev_name"), (F.col("_m") + 1).alias("_prev_m"),
                         F.col("job_postings_count").alias("prev_postings"))
    # NULL names form their own series, as in the other name-grouped reports.
    cond = F.col(name).eqNullSafe(F.col("_prev_name")) & (F.col("_m") == F.col("_prev_m"))
    joined = counts.join(prev, cond, "left").fillna(0, ["prev_postings"])
    return joined.select(
        name, *MONTH, F.col("job_postings_count").cast("bigint").alias("postings"),
        F.col("prev_postings").cast("bigint"),
        (F.col("job_postings_count") - F.col("prev_postings")).cast("bigint").alias("delta"))


def skill_demand_trend(spark: SparkSession, gold: dict[str, DataFrame],
                       cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per skill name and month with the change from the calendar month before."""
    return demand_trend(spark, gold, "fct_job_skills", "dim_skills", "skill_id", "skill_name", cfg)


def city_demand_trend(spark: SparkSession, gold: dict[str, DataFrame],
                      cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings per city name and month with the change from the calendar month before."""
    return demand_trend(spark, gold, "fct_job_cities", "dim_cities", "city_id", "city_name", cfg)


def city_name_conflicts(locations: DataFrame) -> DataFrame:
    """Board location ids that arrive with more than one trimmed city name."""
    per_name = locations.groupBy("api_city_id", "city_name").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_name.groupBy("api_city_id").agg(
        F.array_sort(F.collect_list("city_name")).alias("names"), F.sum("_n").alias("occurrences"))
    return per_id.where(F.size("names") >= 2).select("api_city_id", "names",
                                                     F.col("occurrences").cast("bigint"))


def skill_salary_premium(gold: dict[str, DataFrame]) -> DataFrame:
    """Average top salary of postings that ask for a skill, against all others of the same level.

    The others are the level's totals less the postings with the skill, so no posting is
    joined to the skills that it lacks.
    """
    paid = gold["fct_job_postings"].where(F.col("salary_max").isNotNull()).select("job_id", "salary_max") \
        .join(job_levels_of(gold), "job_id")
    named = gold["fct_job_skills"].select("job_id", "skill_id") \
        .join(gold["dim_skills"].select("skill_id", "skill_name"), "skill_id").select("job_id", "skill_name").distinct()
    asked = paid.join(named, "job_id").groupBy("skill_name", "job_level").agg(
        F.count(F.lit(1)).alias("postings_with"), F.sum("salary_max").alias("_with"))
    levels = paid.groupBy("job_level").agg(F.count(F.lit(1)).alias("_postings"), F.sum("salary_max").alias("_all"))
    others = F.col("_postings") - F.col("postings_with")
    return asked.join(levels, "job_level").select(
        "skill_name", "job_level", "postings_with",
        (F.col("_with") / F.col("postings_with")).alias("avg_salary_with"),
        others.alias("postings_without"),
        F.when(others > 0, (F.col("_all") - F.col("_with")) / others).alias("avg_salary_without"),
    ).withColumn("premium", F.col("avg_salary_with") - F.col("avg_salary_without"))


def posting_lifespan_distribution(spark: SparkSession, gold: dict[str, DataFrame],
                                  cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spread of posting lifespans per posted month and function group name.

    Postings are first counted per lifespan, so the ranking runs over a few counts a group
    instead of its postings. A percentile is a lifespan that occurs, never one in between.
    """
    days, keys = F.col("job_lifespan_days"), [*MONTH, "group_job_function_name"]
    cal = calendar(spark, cfg).select(F.col("date_key").alias("posted_date_key"), *MONTH)
    counts = gold["fct_job_postings"].select("posted_date_key", "group_job_function_id", "job_lifespan_days") \
        .join(cal, "posted_date_key") \
        .join(gold["dim_group_job_functions"].select("group_job_function_id", "group_job_function_name"),
              "group_job_function_id") \
        .groupBy(*keys, "job_lifespan_days").agg(F.count(F.lit(1)).alias("postings")) \
        .withColumn("known", F.when(days.isNotNull(), F.col("postings")).otherwise(0))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("total", F.sum("known").over(group)).withColumn(
        "upto", F.sum("known").over(group.orderBy(days.asc_nulls_first())))

    def percentile(p: int) -> F.Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, days))

    return ranked.groupBy(*keys).agg(
        F.sum("postings").alias("postings"), F.sum("known").alias("with_lifespan"),
        F.when(F.sum("known") > 0, F.sum(days * F.col("known")) / F.sum("known")).alias("avg_days"),
        F.min(days).alias("min_days"), percentile(25).alias("p25_days"), percentile(50).alias("median_days"),
        percentile(75).alias("p75_days"), percentile(90).alias("p90_days"), F.max(days).alias("max_days"))


def crawl_gaps(pages: DataFrame, groups: DataFrame, page_size: int = 50) -> DataFrame:
    """How far each load date's crawl of each function group came.

    A full page means that another one follows, so a crawl that ends with one is unfinished.
    """
    elements = F.size(data_elements(F.col("body")))
    sizes = pages.select("load_date", "group_id", "page_seq", F.when(elements >= 0, elements).alias("n")).distinct()
    crawled = sizes.groupBy("load_date", "group_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("n").isNull()).alias("unreadable_pages"),
        F.sum("n").alias("postings"), F.max_by("n", "page_seq").alias("last"))
    # Every group of the crawl list on every load date: both lists are short.
    due = pages.select("load_date").distinct().crossJoin(bounded_broadcast(groups.select("group_id")))
    found = due.join(crawled, ["load_date", "group_id"], "full")
    status = F.when(F.col("pages").isNull(), "missing").when(F.col("unreadable_pages") > 0, "broken") \
        .when(F.col("last") == page_size, "unfinished").otherwise("complete")
    return found.select("load_date", "group_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "pages", "unreadable_pages", "postings")], status.alias("status"))


def untagged_skill_mentions(silver) -> DataFrame:
    """Skill names that a posting's text mentions but none of its linked skills has.

    One row per job_id and skill_name, with the fields that mention it.
    """
    skills = silver["silver_skills"].select("skill_id", "skill_name")
    texts = silver["silver_job_postings"].select(
        "job_id", normalize_text("title").alias("in_title"), F.col("job_description").alias("in_description"),
        F.col("job_requirement").alias("in_requirement"))
    mentions = find_phrases(texts, "job_id", ["in_title", "in_description", "in_requirement"], skills, "skill_name")
    linked = silver["silver_job_skills"].join(skills, "skill_id").select("job_id", F.col("skill_name").alias("phrase"))
    return mentions.join(linked, ["job_id", "phrase"], "left_anti").select(
        "job_id", F.col("phrase").alias("skill_name"), "in_title", "in_description", "in_requirement")
