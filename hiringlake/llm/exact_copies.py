"""Exact deduplication of documents as they arrive, with state that is kept on disk.

A stream reads the documents. Its keyed state, held by the disk-backed RocksDB store without
expiry, retains for each text digest how many copies came, the smallest document id and where
that document's content lies. Texts with a hit are then compared in full with the content that
the state points to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.sources.storage import ensure_checkpoint_dir

#: The store reserves several MB of disk for each partition unless told not to.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: str = "text") -> Column:
    """A text with each run of white space replaced by one space; null counts as empty.

    The pattern passes over single spaces, which are most of them.
    """
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def first_documents(spark: SparkSession, path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """(digest, keep_id, locator, group_size) of each distinct text in the Parquet table at ``path``.

    Takes in the files that are new since the last call with this ``state_dir`` and updates the
    groups they touch. Copies are counted before the shuffle, so a text with very many copies is
    a few rows per task. A stop between or within batches leaves the state as of the last batch;
    the next call goes on from there.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern that only this path matches: a stream takes a single file by pattern only.
    folder, name = path.rstrip("/").rsplit("/", 1)
    source = f"{folder}/[{name[0]}]{name[1:]}"
    seen = reader.parquet(source).select(
        F.sha2(normalized(), 256).alias("digest"), "doc_id", F.col("_metadata.file_path").alias("locator"))
    groups = seen.groupBy("digest").agg(
        F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("group_size"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state_dir}/groups/{batch_id:08d}")

    before = {key: spark.conf.get(key, None) for key in _STORE}
    for key, value in _STORE.items():
        spark.conf.set(key, value)
    try:
        (groups.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/stream")
         .foreachBatch(store).trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    updates = spark.read.schema("digest string, first struct<doc_id: long, locator: string>, group_size long, batch long") \
        .parquet(f"{state_dir}/groups/*")
    latest = updates.groupBy("digest").agg(F.max_by(F.struct("first", "group_size"), "batch").alias("now"))
    return latest.select("digest", F.col("now.first.doc_id").alias("keep_id"), F.col("now.first.locator").alias("locator"),
                         F.col("now.group_size").alias("group_size"))


def exact_copies(spark: SparkSession, path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document at ``path``.

    Texts are equal when they are identical after :func:`normalized`. The row with the smallest
    ``doc_id`` stays. Ids must be unique and not null; other columns are ignored.
    """
    ensure_checkpoint_dir(spark)
    groups = first_documents(spark, path, state_dir, files_per_batch)
    docs = spark.read.parquet(path).select("doc_id", "text")
    found = docs.select("doc_id", F.sha2(normalized(), 256).alias("digest")).join(groups, "digest").checkpoint()
    # Hits are compared in full; two texts with one digest would stop the job, not merge.
    hits = found.where("group_size > 1 AND doc_id != keep_id").select("doc_id", "keep_id")
    firsts = hits.select("keep_id").distinct().join(docs.withColumnRenamed("doc_id", "keep_id"), "keep_id").withColumnRenamed("text", "first_text")
    compared = hits.join(docs, "doc_id").join(firsts, "keep_id").select(
        F.col("doc_id").alias("id"),
        F.when(~F.col("text").eqNullSafe(F.col("first_text")) & (normalized() != normalized("first_text")),
               F.raise_error(F.lit("two texts share one digest"))).isNull().alias("same"))
    return found.join(compared, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"), F.coalesce("same", F.lit(True)).alias("verified"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    state_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/exact-copies-{uuid.uuid4().hex[:12]}"
    return exact_copies(spark, f"{source_dir}/documents.parquet", state_dir)
