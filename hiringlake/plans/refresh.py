"""Stored gold, its reference tests and the published marts, kept current by what a day changed.

A mart is stored as counts and sums per group. These add up over postings, so a new load date takes the
postings that it touched out as they stood before and puts them in as they stand now. A posting is
touched when one of its own rows changed, or when a name or id that it refers to came, went or changed.
The reference tests count orphan rows in the same way. The result equals a full build.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.plans.gold import GOLD_BRIDGES, GOLD_LOOKUPS, GOLD_REFERENCES, GOLD_STORAGE_KEYS, build_gold
from hiringlake.plans.incremental import CHANGE_KEYS, LOOKUPS, changed_keys, row_digests, update_silver
from hiringlake.plans.jobs import relationship_tests, stored_gold, stored_silver
from hiringlake.plans.marts import MONTH, PUBLISHED_MARTS, rows_by_dimension
from hiringlake.sources.storage import Warehouse, ensure_checkpoint_dir, side_by_side

#: Marts with averages: their dimension, its key and its name column.
AVERAGED = {
    "industries_analysis": ("dim_industries", "industry_id", "industry_name"),
    "job_functions_analysis": ("dim_group_job_functions", "group_job_function_id", "group_job_function_name"),
}
COUNT = "job_postings_count"
SUMS = [COUNT, "salary_sum", "salary_count", "lifespan_sum", "lifespan_count"]
AVERAGES = ["avg_salary_max", "avg_lifespan_days"]
POSTING_TABLES = ["dim_job", "fct_job_postings", *GOLD_BRIDGES]


def mart_sums(spark: SparkSession, gold: dict[str, DataFrame], name: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """A mart's groups with counts and sums that add up over disjoint sets of postings."""
    if name not in AVERAGED:
        return PUBLISHED_MARTS[name](spark, gold, cfg)
    rows = rows_by_dimension(spark, gold, *AVERAGED[name], cfg=cfg)
    # Decimals, so that what is taken out again leaves no rounding error behind.
    return rows.groupBy(*MONTH, AVERAGED[name][2], "job_level").agg(
        F.count("job_id").alias(COUNT),
        F.coalesce(F.sum(F.col("salary_max").cast("decimal(28,9)")), F.lit(0)).cast("decimal(38,9)").alias("salary_sum"),
        F.count("salary_max").alias("salary_count"),
        F.coalesce(F.sum("job_lifespan_days"), F.lit(0)).alias("lifespan_sum"), F.count("job_lifespan_days").alias("lifespan_count"))


def mart_of(sums: DataFrame, name: str) -> DataFrame:
    """The mart as published, from its counts and sums."""
    if name in AVERAGED:
        def average(total: str, count: str) -> Column:
            return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))

        sums = sums.select(*[c for c in sums.columns if c not in SUMS], COUNT, average("salary_sum", "salary_count").alias(AVERAGES[0]),
                           average("lifespan_sum", "lifespan_count").alias(AVERAGES[1]))
    order = {"kpis_over_time": MONTH, "benefits_analysis": [F.desc(COUNT), "benefit_name"]}.get(name)
    return sums.orderBy(*order) if order else sums


def _added_up(parts: list[tuple[int, DataFrame]], values: list[str]) -> DataFrame:
    """Rows with equal other columns as one, their values added or, with a sign of -1, taken out."""
    signed = [df.withColumns({v: F.col(v) * sign for v in values}) for sign, df in parts]
    keys = [c for c in parts[0][1].columns if c not in values]
    types = dict(parts[0][1].dtypes)
    return reduce(DataFrame.unionByName, signed).groupBy(*keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])


def _only(tables: dict[str, DataFrame], postings: DataFrame) -> dict[str, DataFrame]:
    """The tables, those about postings cut down to the given ones."""
    return {name: df.join(postings, "job_id", "left_semi") if "job_id" in df.columns else df for name, df in tables.items()}


def _for_marts(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Gold of a few postings without long texts, computed once for all marts and tests."""
    gold = {**gold, "dim_job": gold["dim_job"].select("job_id", "job_level")}
    return {**gold, **dict(zip(POSTING_TABLES, side_by_side(lambda name: gold[name].checkpoint(), POSTING_TABLES)))}


def _newest(wh: Warehouse, *parts: str) -> dt.date | None:
    state = wh.read_or_none(*parts)
    row = None if state is None else state.first()
    return row[0] if row else None


def _publish(wh: Warehouse, version: str) -> None:
    side_by_side(lambda name: wh.write_csv(mart_of(wh.read("mart_sums", version, name), name), "marts", name), PUBLISHED_MARTS)


def _set_newest(wh: Warehouse, d: dt.date) -> None:
    wh.replace(wh.spark.createDataFrame([(d,)], "newest date"), "gold_state")


def reference_report(wh: Warehouse) -> DataFrame:
    """The stored reference tests of gold: failures per child column and parent."""
    return wh.read("mart_sums", _newest(wh, "gold_state").isoformat(), "relationships").withColumn("passed", F.col("failures") == 0)


def store_marts(spark: SparkSession, wh: Warehouse, cfg: WarehouseConfig = DEFAULT_CONFIG) -> None:
    """Publish the marts and test the references of stored gold in full, as the start for :func:`refresh_day`."""
    newest, gold = _newest(wh, "silver_state"), stored_gold(wh)
    side_by_side(lambda name: wh.replace(mart_sums(spark, gold, name, cfg), "mart_sums", newest.isoformat(), name), PUBLISHED_MARTS)
    wh.replace(relationship_tests(gold).drop("passed"), "mart_sums", newest.isoformat(), "relationships")
    _publish(wh, newest.isoformat())
    _set_newest(wh, newest)


def _affected(changed: dict[str, DataFrame], own: DataFrame, gold: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """The changed postings, and those that refer to an id that came, went or changed its name."""
    def referring(dimension: str) -> list[DataFrame]:
        table, key = GOLD_LOOKUPS[dimension], GOLD_STORAGE_KEYS[dimension]
        # No mart shows companies, so only their being there matters.
        columns = [key] if dimension == "dim_companies" else [key, f"{key.removesuffix('_id')}_name"]
        ids = changed[LOOKUPS[table][0]].select(key)
        now, before = (df.select(*columns).join(ids, key, "left_semi") for df in (silver[table], gold[dimension]))
        other = now.exceptAll(before).unionByName(before.exceptAll(now)).select(key).distinct().checkpoint()
        if other.isEmpty():
            return []
        return [gold[child].join(other.withColumnRenamed(key, column), column, "left_semi").select("job_id")
                for child, column, parent, _ in GOLD_REFERENCES if parent == dimension]

    return reduce(DataFrame.unionByName, sum(side_by_side(referring, GOLD_LOOKUPS), [own])).distinct()


def _differences(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many groups a mart had and has, and how many came, went and changed."""
    values = [c for c in before.columns if c in (COUNT, *AVERAGES)]
    keys = [c for c in before.columns if c not in values]
    sides = before.withColumn("now", F.lit(False)).unionByName(after.withColumn("now", F.lit(True)))
    groups = sides.groupBy(*keys).agg(
        F.count_if(~F.col("now")).alias("was"), F.count_if("now").alias("is"),
        *[F.max(F.when(F.col("now") == side, F.col(v))).alias(f"{v}_{side}") for v in values for side in (False, True)])

    def other(v: str) -> Column:
        old, new = F.col(f"{v}_False"), F.col(f"{v}_True")
        return (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new)), F.lit(False))

    was, now = F.col("was") > 0, F.col("is") > 0
    return groups.agg(
        F.count_if(was).alias("rows_before"), F.count_if(now).alias("rows_after"), F.count_if(now & ~was).alias("added"),
        F.count_if(was & ~now).alias("removed"), F.count_if(was & now & reduce(Column.__or__, map(other, values))).alias("changed"),
    ).select(F.lit(name).alias("mart_name"), "*")


def refresh_day(spark: SparkSession, wh: Warehouse, d: dt.date, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Carry bronze day ``d`` through stored silver, gold, reference tests and marts.

    Refuses a day that isn't newer than stored gold, changing nothing. The new sums are complete before
    gold changes, so a run that stopped is ended by calling it again for the same day. Returns
    (mart_name, rows_before, rows_after, added, removed, changed), counting groups.
    """
    ensure_checkpoint_dir(spark)
    last, in_silver = _newest(wh, "gold_state"), _newest(wh, "silver_state")
    if last is None:
        raise ValueError("no stored marts to refresh")
    if d <= last or d < in_silver:
        raise ValueError(f"load date {d} is not newer than stored data ({max(last, in_silver)}); nothing refreshed")
    if last < in_silver < d:
        raise ValueError(f"stored gold ends at {last}, but silver at {in_silver}; refresh that day first")
    changed = changed_keys({}, row_digests(wh, [d]))
    if in_silver < d:
        update_silver(wh, changed, cfg)
        wh.replace(spark.createDataFrame([(d,)], "newest date"), "silver_state")
    silver, gold = stored_silver(wh), stored_gold(wh)
    own = reduce(DataFrame.unionByName, [changed[t].select("job_id") for t, key in CHANGE_KEYS.items() if key == "job_id"]).distinct().checkpoint()
    old, new = last.isoformat(), d.isoformat()

    if _newest(wh, "mart_sums", new, "complete") is None:
        postings = _affected(changed, own, gold, silver).checkpoint()
        before = _for_marts(_only(gold, postings))
        after = _for_marts(build_gold(spark, _only(silver, postings), cfg))

        def add_up(name: str) -> None:
            stored = wh.read("mart_sums", old, name)
            parts = [(1, stored), (-1, mart_sums(spark, before, name, cfg)), (1, mart_sums(spark, after, name, cfg))]
            sums = _added_up(parts, [c for c in stored.columns if c in SUMS])
            wh.replace(sums.where(F.col(COUNT) > 0), "mart_sums", new, name)

        side_by_side(add_up, PUBLISHED_MARTS)
        tests = [(1, wh.read("mart_sums", old, "relationships")), (-1, relationship_tests(before).drop("passed")),
                 (1, relationship_tests(after).drop("passed"))]
        wh.replace(_added_up(tests, ["failures"]), "mart_sums", new, "relationships")
        wh.replace(spark.createDataFrame([(d,)], "newest date"), "mart_sums", new, "complete")

    fresh = build_gold(spark, _only(silver, own), cfg)

    def bring_in(name: str) -> None:
        if name in POSTING_TABLES:
            wh.replace_keys(own, fresh[name], "job_id", "gold", name)
            return
        table, key = GOLD_LOOKUPS[name], GOLD_STORAGE_KEYS[name]
        ids = changed[LOOKUPS[table][0]].select(key)
        wh.replace_keys(ids, silver[table].join(ids, key, "left_semi"), key, "gold", name)

    side_by_side(bring_in, [*POSTING_TABLES, *GOLD_LOOKUPS])
    _publish(wh, new)
    _set_newest(wh, d)
    return reduce(DataFrame.unionByName, [
        _differences(name, *(mart_of(wh.read("mart_sums", version, name), name) for version in (old, new))) for name in PUBLISHED_MARTS])
