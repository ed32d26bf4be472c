"""Saved search responses, one file per page, taken up as they arrive in a folder.

A page's file is ``<load date>/<group id>/<page number>.json`` and holds the response body as the site
sent it. Each run reads only files that no finished run has read, and stores their posting sightings in a
part of its own. A run that stops in between is repeated with the same files into the same part, so
no sighting is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiringlake.sources.pages import read_function_groups, sightings
from hiringlake.sources.storage import Warehouse

_PATH = r"/(\d{4}-\d\d-\d\d)/([^/]*)/(-?\d+)\.json$"


def pages_of(files: DataFrame) -> DataFrame:
    """load_date, page_seq, group_id and body of whole-text response files; others than pages are left out.

    A group that is no number is NULL.
    """
    def part(n: int):
        return F.regexp_extract(F.col("_metadata.file_path"), _PATH, n)

    return files.select(part(1).try_cast("date").alias("load_date"), part(3).try_cast("bigint").alias("page_seq"),
                        part(2).try_cast("bigint").alias("group_id"), F.col("value").alias("body")).where("page_seq IS NOT NULL")


def take_up_responses(wh: Warehouse, folder: str, group_feed: DataFrame, files_per_batch: int = 100_000) -> None:
    """Store the sightings of all response files that are new in ``folder``, then stop.

    Files that are empty, can't be read or hold no response give no sightings.
    """
    files = (wh.spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
             .option("ignoreCorruptFiles", True).option("maxFilesPerTrigger", files_per_batch)
             # Files copied with their old times count as new, however old they are.
             .option("maxFileAge", "36500d").load(folder))

    def store(batch: DataFrame, batch_id: int) -> None:
        found = sightings(batch, read_function_groups(group_feed))
        found.write.mode("overwrite").parquet(wh.path("responses", "sightings", f"batch={batch_id}"))

    (pages_of(files).writeStream.foreachBatch(store).option("checkpointLocation", wh.path("responses", "_progress"))
     .trigger(availableNow=True).start().awaitTermination())


def stored_sightings(wh: Warehouse) -> DataFrame:
    """The posting sightings of all response files taken up so far."""
    return wh.read("responses", "sightings").drop("batch")
