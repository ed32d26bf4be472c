"""Which fields the saved responses carry on each load date, and with which JSON types.

A field that vanishes, appears or changes its type shows here before it damages the warehouse.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.operators.joins import bounded_broadcast

# A page is a large row, so few go to Python at a time.
PAGES_PER_BATCH = 32
_PAGE = "load_date date, page_seq bigint, group_id bigint, digest bigint"
# How the parser below returns each JSON type; objects are tuples of pairs, so that repeated names stay.
_TYPES = {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_reject)


def _values(element: object) -> Iterator[tuple[str, str]]:
    """(path, type) of every value in an element, itself included."""
    waiting = [("$", element)]
    while waiting:
        path, value = waiting.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, tuple):
            waiting += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]


def _page_fields(body: str | None) -> list[tuple[str, str, int, int]]:
    """(path, type, occurrences, postings) of a page; nothing if it isn't an object with a data array."""
    try:
        page = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return []
    data = dict(page).get("data") if isinstance(page, tuple) else None
    occurrences, postings = Counter(), Counter()
    for element in data if isinstance(data, list) else []:
        found = Counter(_values(element))
        occurrences.update(found)
        postings.update(found.keys())
    return [(*kind, n, postings[kind]) for kind, n in occurrences.items()]


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        pages["found"] = pages.pop("body").map(_page_fields)
        rows = pages.explode("found").dropna(subset="found").reset_index(drop=True)
        found = pd.DataFrame(rows.pop("found").tolist(), columns=["path", "json_type", "occurrences", "postings"])
        yield pd.concat([rows, found], axis=1)


def response_field_profile(pages: DataFrame) -> DataFrame:
    """(load_date, path, json_type, occurrences, postings, share, first_seen) of all values in the postings.

    '$' is a posting itself, '.name' a field and '[]' an element of a list. Each load date with postings
    has a row for every path and type seen on it or before, with 0 occurrences if it has none. Repeated page rows
    count once: what a page holds is a few rows, so these are compared and not the bodies.
    """
    keyed = pages.select("load_date", F.col("page_seq").cast("bigint"), F.col("group_id").cast("bigint"), F.xxhash64("body").alias("digest"), "body")
    found = keyed.mapInPandas(_profile, f"{_PAGE}, path string, json_type string, occurrences bigint, postings bigint").distinct()
    spark, setting = pages.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, PAGES_PER_BATCH)
    try:
        # Read three times below, and small: one row for each date, path and type.
        seen = found.groupBy("load_date", "path", "json_type").agg(
            F.sum("occurrences").alias("occurrences"), F.sum("postings").alias("postings")).checkpoint()
    finally:
        spark.conf.set(setting, before)
    dates = seen.where("path = '$'").groupBy("load_date").agg(F.sum("postings").alias("elements"))
    kinds = seen.groupBy("path", "json_type").agg(F.min("load_date").alias("first_seen"))
    # Every pair that this join makes is a row of the result.
    due = kinds.join(bounded_broadcast(dates), F.col("load_date") >= F.col("first_seen"))
    none = F.lit(0).cast("bigint")
    return due.join(seen, ["load_date", "path", "json_type"], "left").select(
        "load_date", "path", "json_type", F.coalesce("occurrences", none).alias("occurrences"), F.coalesce("postings", none).alias("postings"),
        (F.coalesce("postings", none) / F.col("elements")).alias("share"), "first_seen")
