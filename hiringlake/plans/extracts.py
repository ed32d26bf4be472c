"""Daily extracts: the thirteen flat tables one load date's sightings produce.

Each function takes posting sightings (``hiringlake.sources.pages.sightings``) of
any number of load dates and returns its extract for every date, keyed by
``load_date``. First- and last-wins use the explicit sighting order
(page_seq, hit_pos) and, for list elements, the position in the list, so results
do not depend on partitioning. All of them tolerate repeated pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.functions.dates import date_key
from hiringlake.functions.ids import integer_value
from hiringlake.functions.text import one_line_value, strip_markup, unicode_trim
from hiringlake.operators.dedup import first_per_key, last_per_key
from hiringlake.operators.numbering import sequence_numbers

SIGHTING_ORDER = ("page_seq", "hit_pos")


def _with_job_id(s: DataFrame) -> DataFrame:
    return s.withColumn("job_id_int", integer_value("job_id"))


def _elements(s: DataFrame, list_col: str) -> DataFrame:
    """One row per element of a list column, with its list position ``pos``."""
    return _with_job_id(s).select(
        "load_date", "page_seq", "hit_pos", "job_id_int",
        F.posexplode(list_col).alias("pos", "e"),
    )


def extract_companies(s: DataFrame) -> DataFrame:
    """Per load date and integer company id: name and address of the first sighting."""
    rows = s.select(
        "load_date", "page_seq", "hit_pos",
        integer_value("company_id").alias("company_id"), "company_name", "address",
    ).where(F.col("company_id").isNotNull())
    return first_per_key(rows, ["load_date", "company_id"], SIGHTING_ORDER,
                         ["company_name", "address"])


def location_elements(s: DataFrame) -> DataFrame:
    """Counting location elements: integer job id, non-zero integer location id and a
    non-empty trimmed city name."""
    e = _elements(s, "working_locations")
    rows = e.select(
        "load_date", "page_seq", "hit_pos", "pos",
        F.col("job_id_int").alias("job_id"),
        integer_value(F.col("e.workingLocationId")).alias("api_city_id"),
        unicode_trim(F.col("e.cityName")).alias("city_name"),
    )
    return rows.where(
        F.col("job_id").isNotNull() & F.col("api_city_id").isNotNull()
        & (F.col("api_city_id") != 0) & F.col("city_name").isNotNull() & (F.col("city_name") != "")
    )


def city_register(locations: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Stable city ids for every name: (city_name, city_id).

    Known names keep their id. New names are numbered after the largest known id in
    order of first occurrence (load date, sighting order, list order), which is the
    numbering a day-by-day run in ascending load dates gives.
    """
    known = known_cities.select("city_name", "city_id")
    first_seen = (
        locations.groupBy("city_name")
        .agg(F.min(F.struct("load_date", "page_seq", "hit_pos", "pos")).alias("first"))
        .join(known, "city_name", "left_anti")
        .select("city_name", "first.*")
    )
    largest = known_cities.agg(F.max("city_id")).first()[0] or 0
    numbered = sequence_numbers(first_seen, ["load_date", "page_seq", "hit_pos", "pos"],
                                start=largest + 1, name="city_id")
    return known.unionByName(numbered.select("city_name", "city_id"))


def skill_elements(s: DataFrame) -> DataFrame:
    e = _elements(s, "skills")
    rows = e.select(
        "load_date", "page_seq", "hit_pos", "pos", F.col("job_id_int").alias("job_id"),
        integer_value(F.col("e.skillId")).alias("skill_id"), F.col("e.skillName").alias("skill_name"),
    )
    return rows.where(F.col("job_id").isNotNull() & F.col("skill_id").isNotNull()
                      & F.col("skill_name").isNotNull())


def extract_skills(s: DataFrame) -> DataFrame:
    """Per load date and skill id: the first counting name, text unchanged."""
    return first_per_key(skill_elements(s), ["load_date", "skill_id"],
                         ["page_seq", "hit_pos", "pos"], ["skill_name"])


def extract_job_skills(s: DataFrame) -> DataFrame:
    return skill_elements(s).select("load_date", "job_id", "skill_id").distinct()


def benefit_elements(s: DataFrame) -> DataFrame:
    e = _elements(s, "benefits")
    vi, en = F.col("e.benefitNameVI"), F.col("e.benefitName")
    rows = e.select(
        "load_date", "page_seq", "hit_pos", "pos", F.col("job_id_int").alias("job_id"),
        integer_value(F.col("e.benefitId")).alias("benefit_id"),
        F.when(vi.isNull() | (vi == ""), en).otherwise(vi).alias("benefit_name"),
        F.col("e.benefitValue").alias("benefit_value_raw"),
    )
    return rows.where(F.col("job_id").isNotNull() & F.col("benefit_id").isNotNull())


def extract_benefits(s: DataFrame) -> DataFrame:
    """Per load date and benefit id: Vietnamese name preferred, value on one line."""
    first = first_per_key(benefit_elements(s), ["load_date", "benefit_id"],
                          ["page_seq", "hit_pos", "pos"], ["benefit_name", "benefit_value_raw"])
    return first.select("load_date", "benefit_id", "benefit_name",
                        one_line_value("benefit_value_raw").alias("benefit_value"))


def extract_job_benefits(s: DataFrame) -> DataFrame:
    return benefit_elements(s).select("load_date", "job_id", "benefit_id").distinct()


def extract_industries(s: DataFrame) -> DataFrame:
    """Per load date and industry id, from the first listed industry of each sighting."""
    head = F.get(F.col("industries"), 0)
    rows = s.select(
        "load_date", "page_seq", "hit_pos",
        integer_value(head["industryV3Id"]).alias("industry_id"),
        head["industryV3Name"].alias("industry_name"),
    ).where(F.col("industry_id").isNotNull() & F.col("industry_name").isNotNull())
    return first_per_key(rows, ["load_date", "industry_id"], SIGHTING_ORDER, ["industry_name"])


def extract_job_functions(s: DataFrame) -> DataFrame:
    f = F.col("job_function")
    rows = s.select(
        "load_date", "page_seq", "hit_pos",
        integer_value(f["jobFunctionV3Id"]).alias("job_function_id"),
        f["jobFunctionV3Name"].alias("job_function_name"),
    ).where(F.col("job_function_id").isNotNull() & F.col("job_function_name").isNotNull())
    return first_per_key(rows, ["load_date", "job_function_id"], SIGHTING_ORDER, ["job_function_name"])


def extract_function_groups(s: DataFrame) -> DataFrame:
    """Per load date: the group each page was requested for, with its name."""
    rows = s.select(
        "load_date", "page_seq", "hit_pos",
        F.col("group_id").alias("group_job_function_id"),
        F.col("group_name").alias("group_job_function_name"),
    ).where(F.col("group_job_function_name").isNotNull() & F.col("group_job_function_id").isNotNull())
    return first_per_key(rows, ["load_date", "group_job_function_id"], SIGHTING_ORDER,
                         ["group_job_function_name"])


def extract_timelife(s: DataFrame) -> DataFrame:
    """Per load date and job: created, approved and expiry date keys of the first sighting."""
    rows = _with_job_id(s).select(
        "load_date", "page_seq", "hit_pos", F.col("job_id_int").alias("job_id"),
        "created_on", "approved_on", "expired_on",
    ).where(F.col("job_id").isNotNull())
    first = first_per_key(rows, ["load_date", "job_id"], SIGHTING_ORDER,
                          ["created_on", "approved_on", "expired_on"])
    return first.select(
        "load_date", "job_id",
        date_key("created_on").alias("created_key"),
        date_key("approved_on").alias("approved_key"),
        date_key("expired_on").alias("expired_key"),
    )


def _optional_id(text) -> tuple:
    """(id, bad): NULL for missing/''/'0', else the integer; ``bad`` if not an integer."""
    missing = text.isNull() | (text == "") | (text == "0")
    value = integer_value(text)
    return F.when(~missing, value), (~missing & value.isNull())


def posting_ids(s: DataFrame) -> DataFrame:
    """Sightings with the three single-valued ids read and a reason when one is bad."""
    fn_text = F.col("job_function")["jobFunctionV3Id"]
    grp_text = F.col("group_id").cast("string")
    ind_text = F.get(F.col("industries"), 0)["industryV3Id"]
    fn, fn_bad = _optional_id(fn_text)
    grp, grp_bad = _optional_id(grp_text)
    ind, ind_bad = _optional_id(ind_text)
    job = integer_value("job_id")
    reason = (
        F.when(job.isNull(), F.lit("bad_job_id"))
        .when(fn_bad | grp_bad | ind_bad, F.lit("bad_dimension_id"))
    )
    raw = (
        F.when(job.isNull(), F.col("job_id"))
        .when(fn_bad, fn_text).when(grp_bad, grp_text).when(ind_bad, ind_text)
    )
    return s.select(
        "*", job.alias("job_id_int"), fn.alias("job_function_id"),
        grp.alias("group_job_function_id"), ind.alias("industry_id"),
        reason.alias("reject_reason"), raw.alias("reject_value"),
    )


POSTING_TEXT_COLUMNS = ["title", "job_description", "job_requirement", "salary_max", "salary_min",
                        "salary_currency", "company_id", "job_url"]


def extract_postings(s: DataFrame, include_text: bool = True) -> DataFrame:
    """Per load date and job: the last counting sighting, markup stripped.

    Markup is stripped after the last-wins aggregate, so only surviving rows pay for
    it. With ``include_text=False`` the description and requirement are left out;
    the other columns are identical, and the long texts never enter the aggregate
    (Spark cannot prune fields of the picked struct), which is what reports that
    need no text use.
    """
    text = ["job_description", "job_requirement"] if include_text else []
    carried = [c for c in POSTING_TEXT_COLUMNS if include_text or c not in ("job_description", "job_requirement")]
    rows = posting_ids(s).where(F.col("reject_reason").isNull()).select(
        "load_date", "page_seq", "hit_pos", F.col("job_id_int").alias("job_id"),
        *carried, "job_function_id", "group_job_function_id", "industry_id",
    )
    last = last_per_key(rows, ["load_date", "job_id"], SIGHTING_ORDER,
                        carried + ["job_function_id", "group_job_function_id", "industry_id"])
    stripped = [strip_markup(c).alias(c) for c in text]
    return last.select(
        "load_date", "job_id", "title", *stripped,
        "salary_max", "salary_min", "salary_currency", "company_id", "job_url",
        "job_function_id", "group_job_function_id", "industry_id",
    )


def strip_sighting_markup(s: DataFrame) -> DataFrame:
    """Each sighting's description and requirement cleaned of HTML (page_seq, hit_pos key)."""
    return s.select(
        "page_seq", "hit_pos",
        strip_markup("job_description").alias("job_description"),
        strip_markup("job_requirement").alias("job_requirement"),
    )


# Name and builder of each daily extract, in the order they are written.
EXTRACTS_WITHOUT_CITIES = {
    "companies": extract_companies,
    "skills": extract_skills,
    "job_skills": extract_job_skills,
    "benefits": extract_benefits,
    "job_benefits": extract_job_benefits,
    "industries": extract_industries,
    "job_functions": extract_job_functions,
    "group_job_functions": extract_function_groups,
    "job_timelife": extract_timelife,
    "job_postings": extract_postings,
}
# The city mapping is written with the extract but never stored in bronze.
NOT_IN_BRONZE = frozenset({"api_city_mapping"})
