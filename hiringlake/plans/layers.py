"""Lazy composition of the warehouse layers straight from the raw inputs.

``Layers`` reads the three raw tables from a folder and exposes sightings, the
daily extracts over every load date (the bronze history), silver and gold as
DataFrames. Nothing is computed until an action runs, and each layer is built at
most once per ``Layers`` object, so a report that needs several of them shares
one plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig
from hiringlake.plans import extracts as ex
from hiringlake.plans.gold import gold_builders
from hiringlake.plans.silver import silver_builders
from hiringlake.sources.pages import read_function_groups, sightings
from hiringlake.sources.storage import ensure_checkpoint_dir


class LazyTables(Mapping):
    """Named DataFrames whose plans are built on first access, then reused."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def read_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw inputs: saved search pages, the function-group list and the city register."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

    return {name: table(name) for name in ("search_pages", "group_feed", "known_cities")}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan with fewer partitions than cores, so parsing uses all of them.

    Pages are large rows in few row groups; a big input already has enough splits
    and is left alone.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if parts < cores else df


def _without_texts(df: DataFrame) -> DataFrame:
    """``df`` with NULL for descriptions and requirements."""
    return df.withColumns({c: F.lit(None).cast("string") for c in ("job_description", "job_requirement")})


class Layers:
    """Raw inputs of one folder and every layer derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, *,
                 inputs: dict[str, DataFrame] | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.cfg = cfg
        self.inputs = inputs if inputs is not None else read_inputs(spark, source_dir)
        # False where the sightings are stored without descriptions and requirements.
        self.texts = True

    @property
    def pages(self) -> DataFrame:
        return self.inputs["search_pages"]

    @property
    def known_cities(self) -> DataFrame:
        return self.inputs["known_cities"]

    @cached_property
    def groups(self) -> DataFrame:
        return read_function_groups(self.inputs["group_feed"])

    @cached_property
    def sightings(self) -> DataFrame:
        """Parsed sightings. Every use parses the pages again, but only the fields and dates it
        needs, and sees files that have arrived since.
        """
        return sightings(spread(self.pages), self.groups)

    def parsed_once(self, texts: bool = False) -> Layers:
        """The same layers over sightings that are parsed now and stored in the checkpoint folder.

        For reports that read many tables, each of which would parse all pages again. Without ``texts``,
        descriptions and requirements are NULL.
        """
        path = f"{ensure_checkpoint_dir(self.spark).rstrip('/')}/sightings-{uuid.uuid4().hex[:12]}"
        (self.sightings if texts else _without_texts(self.sightings)).write.parquet(path)
        stored = Layers(self.spark, inputs=self.inputs, cfg=self.cfg)
        stored.sightings = self.spark.read.parquet(path)
        stored.texts = texts
        return stored

    @cached_property
    def distinct_sightings(self) -> DataFrame:
        """Sightings with repeated pages removed (one row per page_seq, hit_pos)."""
        return self.sightings.dropDuplicates(["page_seq", "hit_pos"])

    def extract(self, name: str) -> DataFrame:
        """One daily extract over every load date (built on first use)."""
        return self.bronze[name] if name in self.bronze else self._city_extract_map[name]

    @cached_property
    def _register(self) -> tuple[DataFrame, DataFrame]:
        locations = ex.location_elements(self.sightings)
        return locations, ex.city_register(locations, self.known_cities)

    @cached_property
    def _city_extract_map(self) -> dict[str, DataFrame]:
        locations, register = self._register
        first = ex.first_per_key(locations, ["load_date", "api_city_id"], ["page_seq", "hit_pos", "pos"],
                                 ["city_name"])
        return {
            "cities": locations.select("load_date", "city_name").distinct()
            .join(register, "city_name").select("load_date", "city_id", "city_name"),
            "api_city_mapping": first.join(register, "city_name").select("load_date", "api_city_id", "city_id"),
            "job_cities": locations.select("load_date", "job_id", "city_name").distinct()
            .join(register, "city_name").select("load_date", "job_id", "city_id").distinct(),
        }

    @cached_property
    def bronze(self) -> LazyTables:
        """The twelve extracts kept in bronze, over every load date."""
        s = self.sightings
        builders = {name: (lambda fn=fn: fn(s)) for name, fn in ex.EXTRACTS_WITHOUT_CITIES.items()}
        for name in ("cities", "job_cities"):
            builders[name] = (lambda name=name: self._city_extract_map[name])
        builders["job_postings_core"] = lambda: ex.extract_postings(s, include_text=False)
        if not self.texts:
            # There is no markup to strip, so no row needs Python.
            builders["job_postings"] = lambda: _without_texts(tables["job_postings_core"])
        tables = LazyTables(builders)
        return tables

    @cached_property
    def silver(self) -> LazyTables:
        return LazyTables(silver_builders(self.bronze, self.cfg))

    @cached_property
    def gold(self) -> LazyTables:
        return LazyTables(gold_builders(self.spark, self.silver, self.cfg))

    def load_dates(self) -> list:
        """Distinct load dates of the pages, ascending (a small list: one per crawl day)."""
        rows = self.pages.select("load_date").distinct().orderBy("load_date").collect()
        return [r[0] for r in rows]
