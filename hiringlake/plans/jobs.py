"""Warehouse jobs: ingest, rebuild silver, build gold, publish marts, nightly refresh.

Every job reads and writes through a ``Warehouse`` and returns a small summary
DataFrame. Writes replace whole date partitions or whole tables, so re-running a
job after a failure or a lost executor gives the same stored state.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.operators.checks import duplicate_keys, key_report, null_keys, orphan_summary
from hiringlake.operators.joins import bounded_broadcast
from hiringlake.plans import extracts as ex
from hiringlake.plans.gold import GOLD_DIMENSION_KEYS, GOLD_REFERENCES, GOLD_STORAGE_KEYS, build_gold
from hiringlake.plans.marts import PUBLISHED_MARTS
from hiringlake.plans.silver import SILVER_KEYS, SILVER_REFERENCES, build_silver
from hiringlake.sources.pages import read_function_groups, sightings
from hiringlake.sources.storage import Warehouse, ensure_checkpoint_dir, side_by_side

log = logging.getLogger(__name__)

# Extract name -> its columns (after load_date), in the order written.
EXTRACT_COLUMNS = {
    "companies": ["company_id", "company_name", "address"],
    "cities": ["city_id", "city_name"],
    "api_city_mapping": ["api_city_id", "city_id"],
    "job_cities": ["job_id", "city_id"],
    "skills": ["skill_id", "skill_name"],
    "job_skills": ["job_id", "skill_id"],
    "benefits": ["benefit_id", "benefit_name", "benefit_value"],
    "job_benefits": ["job_id", "benefit_id"],
    "industries": ["industry_id", "industry_name"],
    "job_functions": ["job_function_id", "job_function_name"],
    "group_job_functions": ["group_job_function_id", "group_job_function_name"],
    "job_timelife": ["job_id", "created_key", "approved_key", "expired_key"],
    "job_postings": ["job_id", "title", "job_description", "job_requirement", "salary_max", "salary_min",
                     "salary_currency", "company_id", "job_url", "job_function_id", "group_job_function_id",
                     "industry_id"],
}
BRONZE_TABLES = [t for t in EXTRACT_COLUMNS if t not in ex.NOT_IN_BRONZE]

INGEST_SCHEMA = "load_date date, table_name string, row_count bigint, in_bronze boolean"


# -- ingest ----------------------------------------------------------------------
def _page_state(pages: DataFrame) -> DataFrame:
    """(load_date, pages, digest): which pages each date has, to tell when more arrive."""
    return pages.select("load_date", "page_seq").distinct().groupBy("load_date").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page_seq")).alias("digest"))


def done_dates(wh: Warehouse) -> set:
    log = wh.read_or_none("ingest_log")
    if log is None:
        return set()
    return {r[0] for r in log.select("load_date").distinct().collect()}


def daily_extracts(s: DataFrame, register_start: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """All thirteen extracts of the given sightings (any dates) and the new register rows.

    City ids continue the starting register; new names get the next ids in order
    of first occurrence, exactly as a day-by-day run would number them.
    """
    out = {name: fn(s) for name, fn in ex.EXTRACTS_WITHOUT_CITIES.items()}
    loc = ex.location_elements(s)
    known = register_start.select("city_name", "city_id")
    largest = known.agg(F.max("city_id")).first()[0] or 0
    first_seen = (
        loc.groupBy("city_name").agg(F.min(F.struct("load_date", "page_seq", "hit_pos", "pos")).alias("f"))
        .join(known, "city_name", "left_anti").select("city_name", "f.*")
    )
    from hiringlake.operators.numbering import sequence_numbers

    new = sequence_numbers(first_seen, ["load_date", "page_seq", "hit_pos", "pos"], start=largest + 1,
                           name="city_id")
    register = known.unionByName(new.select("city_name", "city_id"))
    out["cities"] = loc.select("load_date", "city_name").distinct().join(register, "city_name") \
        .select("load_date", "city_id", "city_name")
    first = ex.first_per_key(loc, ["load_date", "api_city_id"], ["page_seq", "hit_pos", "pos"], ["city_name"])
    out["api_city_mapping"] = first.join(register, "city_name").select("load_date", "api_city_id", "city_id")
    out["job_cities"] = loc.select("load_date", "job_id", "city_name").distinct().join(register, "city_name") \
        .select("load_date", "job_id", "city_id").distinct()
    new_rows = new.select("city_name", "city_id", F.col("load_date").alias("first_seen"))
    return out, new_rows


def quarantine(pages: DataFrame, s: DataFrame) -> DataFrame:
    """Rejected input: unreadable page bodies and sightings the postings extract drops."""
    from hiringlake.sources.pages import is_data_array

    # A page with sightings is readable, so only the others are parsed again, and only bad ones are compared.
    readable = bounded_broadcast(s.select("load_date", "page_seq", F.lit(True).alias("readable")).distinct(), 1_000_000)
    bad_pages = pages.join(readable, ["load_date", "page_seq"], "left").where(
        F.when(F.col("readable").isNull(), ~is_data_array(F.col("body")))).dropDuplicates(["page_seq"]).select(
        "load_date", "page_seq", F.lit(None).cast("int").alias("hit_pos"),
        F.lit("invalid_body").alias("reason"), F.col("body").alias("raw_value"))
    rejected = ex.posting_ids(s).where(F.col("reject_reason").isNotNull()).select(
        "load_date", "page_seq", "hit_pos", F.col("reject_reason").alias("reason"),
        F.col("reject_value").alias("raw_value")).dropDuplicates(["page_seq", "hit_pos"])
    return bad_pages.unionByName(rejected)


def ingest(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse, upto: dt.date | None = None,
           rerun: dt.date | None = None, only: list[dt.date] | None = None) -> DataFrame:
    """Ingest every load date up to ``upto`` (or of ``only``) that is new or has other pages than when
    it was ingested; also redo ``rerun``.

    The dates to do are processed as one set: extracts are computed for all of
    them in one plan and each bronze table is written once, replacing exactly
    those date partitions. City ids carry over from the stored register, whatever
    the date on which a name was first seen; new names are numbered after it. A date
    is marked done in the ingest log only after all its tables are stored, so a
    stopped run resumes at the first date not done and ends in the same state.
    Returns (load_date, table_name, row_count, in_bronze) for the dates done now.
    """
    ensure_checkpoint_dir(spark)
    pages = inputs["search_pages"]
    state = _page_state(pages).select("load_date", "pages", "digest")
    stored = wh.read_or_none("ingested_pages")
    if stored is not None:
        state = state.join(stored, ["load_date", "pages", "digest"], "left_anti")
    if upto is not None:
        state = state.where(F.col("load_date") <= F.lit(upto))
    if only is not None:
        state = state.where(F.col("load_date").isin(only))
    # One row per load date.
    todo = sorted({r[0] for r in state.select("load_date").collect()} | ({rerun} if rerun else set()))
    if not todo:
        return spark.createDataFrame([], INGEST_SCHEMA)
    start = todo[0]
    if wh.read_or_none("city_register") is None:
        seed = inputs["known_cities"].select("city_name", "city_id", "first_seen")
        wh.replace_partitions(seed, "first_seen", "city_register")
    register = wh.read("city_register").select("city_name", "city_id", "first_seen").checkpoint()
    register_start = register.select("city_name", "city_id")
    day_pages = pages.where(F.col("load_date").isin(todo))
    groups = read_function_groups(inputs["group_feed"])
    s = sightings(_spread(day_pages), groups)
    # The parse feeds fourteen outputs; write it once and read it back, which also
    # cuts the lineage so a lost executor does not re-parse every page.
    staged = f"staging/sightings-{start.isoformat()}"
    wh.replace(s, staged)
    s = wh.read(staged)
    extracts, new_rows = daily_extracts(s, register_start)

    def store(name: str) -> list[tuple]:
        # Laid out a few files per date, kept for the two writes and the count.
        df = wh.date_layout(extracts[name].select("load_date", *EXTRACT_COLUMNS[name])) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        if name not in ex.NOT_IN_BRONZE:
            wh.write_bronze(name, df)
        wh.write_csv(df, "extracts", name, partition="load_date")
        # One row per load date: a small result.
        rows = [(r[0], name, r[1], name not in ex.NOT_IN_BRONZE) for r in df.groupBy("load_date").count().collect()]
        df.unpersist()
        return rows

    counts = [row for rows in side_by_side(store, EXTRACT_COLUMNS) for row in rows]
    wh.replace_partitions(quarantine(day_pages, s), "load_date", "quarantine")
    # A date's partition of the register keeps the names that it already has.
    wh.replace_partitions(register.where(F.col("first_seen").isin(todo)).unionByName(new_rows), "first_seen", "city_register")
    summary = spark.createDataFrame(counts, INGEST_SCHEMA) if counts else spark.createDataFrame([], INGEST_SCHEMA)
    # Dates with no rows in a table still report it, with a zero count.
    grid = spark.createDataFrame([(d, n, n not in ex.NOT_IN_BRONZE) for d in todo for n in EXTRACT_COLUMNS],
                                 "load_date date, table_name string, in_bronze boolean")
    summary = grid.join(summary.drop("in_bronze"), ["load_date", "table_name"], "left") \
        .fillna(0, ["row_count"]).select("load_date", "table_name", "row_count", "in_bronze")
    wh.replace_partitions(summary, "load_date", "ingest_log")
    wh.replace_partitions(_page_state(day_pages), "load_date", "ingested_pages")
    return wh.read("ingest_log").where(F.col("load_date").isin(todo)) \
        .select("load_date", "table_name", F.col("row_count").cast("bigint"), "in_bronze")


def _spread(df: DataFrame) -> DataFrame:
    from hiringlake.plans.layers import spread

    return spread(df)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_history(wh: Warehouse) -> dict[str, DataFrame]:
    """The twelve bronze tables as stored (text columns plus load_date)."""
    out = wh.bronze_tables(BRONZE_TABLES)
    for t, df in out.items():
        if df is None:
            raise FileNotFoundError(f"bronze table missing: {t}")
    return out


# -- silver ----------------------------------------------------------------------
@dataclass
class RunResult:
    summary: DataFrame
    failed: bool


def primary_key_report(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per silver table: key columns, presence, duplicate and NULL keys."""
    rows = []
    for name, keys in SILVER_KEYS.items():
        df = tables.get(name)
        label = F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns")
        if df is None:
            rows.append(spark.range(1).select(*label, F.lit(False).alias("present"),
                                              F.lit(None).cast("bigint").alias("duplicate_keys"),
                                              F.lit(None).cast("bigint").alias("null_keys")))
            continue
        rows.append(key_report(df, keys).select(*label, F.lit(True).alias("present"),
                                                "duplicate_keys", "null_keys"))
    return _union(rows)


def foreign_key_report(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per silver reference: orphan rows and the distinct orphan values."""
    rows = []
    for child, col, parent, key in SILVER_REFERENCES:
        label = (F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(parent).alias("parent_table"))
        c, p = tables.get(child), tables.get(parent)
        if c is None or p is None:
            rows.append(spark.range(1).select(*label, F.lit(None).cast("bigint").alias("orphan_rows"),
                                              F.lit(None).cast("array<bigint>").alias("orphan_values")))
            continue
        rows.append(orphan_summary(c, col, p, key).select(*label, "orphan_rows", "orphan_values"))
    return _union(rows)


def store_silver(wh: Warehouse, bronze: dict[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG) -> None:
    """Build the twelve silver tables from bronze rows and store them, with the newest load date in them."""
    tables = build_silver(bronze, cfg)
    side_by_side(lambda name: wh.replace_keyed(tables[name], SILVER_KEYS[name][0], "silver", name), tables)
    wh.replace(bronze["job_postings"].agg(F.max("load_date").alias("newest")), "silver_state")


def silver_rebuild(spark: SparkSession, wh: Warehouse, cfg: WarehouseConfig = DEFAULT_CONFIG) -> RunResult:
    """Rebuild the twelve silver tables from all bronze, replace them, check keys and references.

    Returns per table: row_count, pk_violations and fk_violations; the run is failed
    when any is non-zero. The key and reference reports are stored beside silver.
    """
    store_silver(wh, bronze_history(wh), cfg)
    stored = {name: wh.silver(name) for name in SILVER_KEYS}
    pk = primary_key_report(spark, stored)
    fk = foreign_key_report(spark, stored)
    wh.replace(pk, "silver_checks", "primary_keys")
    wh.replace(fk, "silver_checks", "foreign_keys")
    pk, fk = wh.read("silver_checks", "primary_keys"), wh.read("silver_checks", "foreign_keys")
    counts = _union([stored[n].agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(n).alias("table_name"), "row_count") for n in SILVER_KEYS])
    fk_sum = fk.groupBy("table_name").agg(F.sum("orphan_rows").alias("fk_violations"))
    summary = counts.join(pk.select("table_name", (F.coalesce("duplicate_keys", F.lit(0))
                                                   + F.coalesce("null_keys", F.lit(0))).alias("pk_violations")),
                          "table_name", "left") \
        .join(fk_sum, "table_name", "left") \
        .select("table_name", F.col("row_count").cast("bigint"),
                F.coalesce("pk_violations", F.lit(0)).cast("bigint").alias("pk_violations"),
                F.coalesce("fk_violations", F.lit(0)).cast("bigint").alias("fk_violations"))
    wh.replace(summary, "silver_checks", "summary")
    summary = wh.read("silver_checks", "summary")
    failed = summary.where((F.col("pk_violations") > 0) | (F.col("fk_violations") > 0)).limit(1).count() > 0
    return RunResult(summary, failed)


# -- gold ------------------------------------------------------------------------
def unique_key_tests(gold: dict[str, DataFrame]) -> DataFrame:
    rows = [duplicate_keys(gold[t], [c]).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                F.col("duplicate_keys").cast("bigint").alias("failures"))
            for t, c in GOLD_DIMENSION_KEYS]
    return _union(rows).withColumn("passed", F.col("failures") == 0)


def not_null_key_tests(gold: dict[str, DataFrame]) -> DataFrame:
    rows = [null_keys(gold[t], [c]).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                           F.col("null_keys").cast("bigint").alias("failures"))
            for t, c in GOLD_DIMENSION_KEYS]
    return _union(rows).withColumn("passed", F.col("failures") == 0)


def relationship_tests(gold: dict[str, DataFrame]) -> DataFrame:
    """References of the given gold tables to their dimensions; tables that are absent are not tested."""
    from hiringlake.operators.checks import orphans

    rows = [orphans(gold[t], c, gold[p], pc).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(p).alias("parent_table"),
        F.lit(pc).alias("parent_column"), "failures") for t, c, p, pc in GOLD_REFERENCES if t in gold]
    return _union(rows).withColumn("passed", F.col("failures") == 0)


def stored_silver(wh: Warehouse) -> dict[str, DataFrame]:
    out = {}
    for n in SILVER_KEYS:
        df = wh.silver(n)
        if df is None:
            raise FileNotFoundError(f"silver table missing: {n}")
        out[n] = df
    return out


def gold_build(spark: SparkSession, wh: Warehouse, cfg: WarehouseConfig = DEFAULT_CONFIG) -> RunResult:
    """Store the thirteen gold tables and run the 30 data tests on them.

    Dimensions are stored and tested first. A fact or bridge that refers to a
    dimension with a failed test is not built; an earlier version of it stays.
    Returns per gold table: row_count (NULL if it was not built) and violations
    (failures of its tests).
    """
    gold = build_gold(spark, stored_silver(wh), cfg)
    stored = {}

    def store(names: list[str]) -> None:
        side_by_side(lambda name: wh.replace_keyed(gold[name], GOLD_STORAGE_KEYS[name], "gold", name), names)
        stored.update({name: wh.gold(name) for name in names})

    dimensions = [name for name, _ in GOLD_DIMENSION_KEYS]
    store(dimensions)
    wh.replace(unique_key_tests(stored).unionByName(not_null_key_tests(stored)).select("table_name", "failures"),
               "gold_checks", "keys")
    key_tests = wh.read("gold_checks", "keys")
    # One row for each test.
    broken = {r.table_name for r in key_tests.where(F.col("failures") > 0).collect()}
    held_back = {t for t, _, parent, _ in GOLD_REFERENCES if parent in broken}
    if held_back:
        log.error("not built, as keys of %s failed their tests: %s", sorted(broken), sorted(held_back))
    dependents = [name for name in gold if name not in dimensions and name not in held_back]
    store(dependents)
    tests = key_tests
    if dependents:
        tests = tests.unionByName(relationship_tests(stored).select("table_name", "failures"))
    wh.replace(tests, "gold_checks", "tests")
    per_table = wh.read("gold_checks", "tests").groupBy("table_name").agg(F.sum("failures").alias("violations"))
    counts = _union([
        (stored[n].agg(F.count(F.lit(1)).alias("row_count")) if n in stored
         else spark.range(1).select(F.lit(None).cast("bigint").alias("row_count")))
        .select(F.lit(n).alias("table_name"), "row_count") for n in gold])
    summary = counts.join(per_table, "table_name", "left").select(
        "table_name", F.col("row_count").cast("bigint"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    wh.replace(summary, "gold_checks", "summary")
    summary = wh.read("gold_checks", "summary")
    failed = summary.where(F.col("violations") > 0).limit(1).count() > 0
    return RunResult(summary, failed)


def stored_gold(wh: Warehouse) -> dict[str, DataFrame]:
    names = ["dim_date", "dim_job", "fct_job_postings", "dim_companies", "dim_cities", "dim_skills",
             "dim_benefits", "dim_industries", "dim_job_functions", "dim_group_job_functions",
             "fct_job_skills", "fct_job_cities", "fct_job_benefits"]
    return {n: wh.gold(n) for n in names}


def marts_publish(spark: SparkSession, wh: Warehouse, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the six marts from stored gold and publish each as one headered CSV output,
    replaced whole. Returns (mart_name, row_count) of what was published."""
    gold = stored_gold(wh)

    def publish(name: str) -> DataFrame:
        wh.write_csv(PUBLISHED_MARTS[name](spark, gold, cfg), "marts", name)
        published = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
            .csv(wh.path("marts", name))
        return published.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("mart_name"), "row_count")

    return _union(side_by_side(publish, PUBLISHED_MARTS))


# -- nightly ----------------------------------------------------------------------
NIGHTLY_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("rows_written", T.LongType())])


def nightly_refresh(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse,
                    upto: dt.date | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest up to ``upto`` (default: newest load date), rebuild silver and gold, publish marts.

    A failed stage stops the later ones, which report 'skipped'; its error is logged.
    """
    if upto is None:
        upto = inputs["search_pages"].agg(F.max("load_date")).first()[0]
    results: list[tuple[str, str, int]] = []
    try:
        ingest(spark, inputs, wh, upto=upto)
        # What ingest_backfill reports: every load date stored up to ``upto``, so a
        # rerun that finds nothing new reports the same rows.
        stored = wh.read("ingest_log").where(F.col("load_date") <= F.lit(upto))
        results.append(("ingest", "ok", _sum(stored, "row_count")))
        ok = True
    except Exception:
        log.exception("stage ingest failed")
        results.append(("ingest", "failed", 0))
        ok = False
    stages = [("silver", lambda: silver_rebuild(spark, wh, cfg)), ("gold", lambda: gold_build(spark, wh, cfg)),
              ("marts", lambda: RunResult(marts_publish(spark, wh, cfg), False))]
    for stage, run in stages:
        if not ok:
            results.append((stage, "skipped", 0))
            continue
        try:
            res = run()
            results.append((stage, "failed" if res.failed else "ok", _sum(res.summary, "row_count")))
            ok = not res.failed
        except Exception:
            log.exception("stage %s failed", stage)
            results.append((stage, "failed", 0))
            ok = False
    return spark.createDataFrame(results, NIGHTLY_SCHEMA)


def _sum(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0])
