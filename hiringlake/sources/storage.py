"""Warehouse storage layout: bronze, city register, silver, gold, marts and models.

Everything lives under one root folder (a shared file system or object store on a
cluster). Bronze, the quarantine, the ingest log and the city register are
Parquet partitioned by date and replaced one date partition at a time (dynamic
partition overwrite), so re-running a date replaces exactly that date. Silver and
gold are replaced whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; the session must name one (``spark.checkpoint.dir``)."""
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def default_warehouse_root(spark: SparkSession) -> str:
    """``spark.hiringlake.warehouse`` if set, else a new folder under the checkpoint folder."""
    root = spark.conf.get("spark.hiringlake.warehouse", None)
    if root:
        return root
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/hiringlake-{uuid.uuid4().hex[:12]}"


def as_text(df: DataFrame, keep: tuple[str, ...] = ("load_date",)) -> DataFrame:
    """Every column cast to text except ``keep`` (bronze stores extracts as text)."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def side_by_side(work: Callable, items: Iterable, at_once: int = 4) -> list:
    """The results of ``work`` for each item, with a few at a time.

    Storing a small table leaves most of a cluster idle, so tables that don't depend on each other are stored together.
    """
    with ThreadPoolExecutor(at_once) as pool:
        # Each item has Spark's thread settings, such as the job group, as its own copy.
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(work), item) for item in items]
        return [r.result() for r in running]


def key_bucket(key: str, buckets: int) -> Column:
    """The bucket of a keyed table that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class Warehouse:
    """Paths and read/write helpers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, files_per_date: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Files written per date partition (``spark.hiringlake.filesPerDate``, default 4).
        self.files_per_date = files_per_date or int(spark.conf.get("spark.hiringlake.filesPerDate", "4"))
        # Buckets of a keyed table (``spark.hiringlake.keyBuckets``, default 8): a change rewrites the
        # buckets of its keys, so a table should have enough of them for each to suit one task.
        self.key_buckets = int(spark.conf.get("spark.hiringlake.keyBuckets", "8"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- generic ---------------------------------------------------------------
    def exists(self, *parts: str) -> bool:
        try:
            jvm = self.spark._jvm
            p = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
            fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
            return bool(fs.exists(p))
        except AttributeError:
            # No JVM handle (Spark Connect): ask the reader instead.
            try:
                self.spark.read.format("binaryFile").load(self.path(*parts)).limit(1).count()
                return True
            except Exception:
                return False

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def read_or_none(self, *parts: str) -> DataFrame | None:
        if not self.exists(*parts):
            return None
        try:
            return self.read(*parts)
        except AnalysisException:
            return None

    def replace(self, df: DataFrame, *parts: str) -> None:
        """Replace a whole table."""
        df.write.mode("overwrite").parquet(self.path(*parts))

    def replace_partitions(self, df: DataFrame, partition: str, *parts: str) -> None:
        """Replace only the partitions present in ``df``; others stay."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(self.path(*parts)))

    def _write_buckets(self, df: DataFrame, key: str, buckets: int, mode: str, only: set[int] | None, *parts: str) -> None:
        rows = df.withColumns({"key_buckets": F.lit(buckets), "key_bucket": key_bucket(key, buckets)})
        (rows.repartition(buckets, "key_bucket").write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("key_buckets", "key_bucket").parquet(self.path(*parts)))
        # A bucket that lost all its rows, and a table without rows, are files without rows.
        filled = {r[0] for r in rows.select("key_bucket").distinct().collect()} if only else set()
        for bucket in (only - filled if only else {0} if self.read_or_none(*parts) is None else set()):
            df.limit(0).write.mode("overwrite").parquet(
                self.path(*parts, f"key_buckets={buckets}", f"key_bucket={bucket}"))

    def replace_keyed(self, df: DataFrame, key: str, *parts: str) -> None:
        """Replace a whole table, stored in buckets by a hash of ``key`` for :meth:`replace_keys`."""
        self._write_buckets(df, key, self.key_buckets, "static", None, *parts)

    def read_keyed(self, *parts: str) -> DataFrame | None:
        df = self.read_or_none(*parts)
        return None if df is None else df.drop("key_buckets", "key_bucket")

    def replace_keys(self, touched: DataFrame, fresh: DataFrame, key: str, *parts: str) -> None:
        """Put ``fresh`` in the place of all stored rows whose ``key`` is in ``touched``.

        Only the buckets that hold touched keys are read and rewritten.
        """
        stored = self.read(*parts)
        first = stored.select("key_buckets").first()
        buckets = first[0] if first else self.key_buckets
        # At most one row for each bucket.
        hit = {r[0] for r in touched.select(key_bucket(key, buckets)).distinct().collect()}
        if not hit:
            return
        kept = stored.where(F.col("key_bucket").isin(sorted(hit))).drop("key_buckets", "key_bucket").join(
            touched.select(key), key, "left_anti")
        # The rows come from the files that the write replaces.
        rows = kept.unionByName(fresh).select(*fresh.columns).checkpoint()
        self._write_buckets(rows, key, buckets, "dynamic", hit, *parts)

    def date_layout(self, df: DataFrame) -> DataFrame:
        """Rows of one load date spread over ``files_per_date`` hash buckets.

        A date-partitioned write then makes at most that many files per date,
        instead of one per task and date, and a large date still spreads over
        several tasks.
        """
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(self.files_per_date))
        return df.repartition(F.col("load_date"), bucket)

    # -- layers ----------------------------------------------------------------
    def bronze(self, table: str) -> DataFrame | None:
        """The stored rows of a bronze table, if it has any."""
        return self.bronze_tables([table])[table]

    def bronze_tables(self, tables: Iterable[str]) -> dict[str, DataFrame | None]:
        """The stored rows of bronze tables, None for one without any.

        A date that was ingested again without rows for a table keeps its old
        files, because a write replaces only partitions it has rows for; the ingest
        log tells that these rows no longer count. Finding the files of many dates takes
        longer than planning a read, so the log is read once, and tables side by side.
        """
        log = self.read_or_none("ingest_log")

        def rows_of(table: str) -> DataFrame | None:
            rows = self.read_or_none("bronze", table)
            if rows is None or log is None:
                return rows
            emptied = log.where((F.col("table_name") == table) & (F.col("row_count") == 0)).select(
                F.col("load_date").alias("_emptied"))
            return rows.join(emptied, F.col("load_date") == F.col("_emptied"), "left_anti")

        tables = list(tables)
        return dict(zip(tables, side_by_side(rows_of, tables)))

    def write_bronze(self, table: str, df: DataFrame) -> None:
        self.replace_partitions(as_text(df), "load_date", "bronze", table)

    def silver(self, table: str) -> DataFrame | None:
        return self.read_keyed("silver", table)

    def gold(self, table: str) -> DataFrame | None:
        return self.read_keyed("gold", table)

    def write_csv_files(self, tables: dict[str, DataFrame], *folder: str) -> None:
        """Write each table as one CSV file ``<name>.csv`` in a folder, in place of the file of that name.

        All files are written aside first and moved into the folder at the end, each in one step. A
        run that fails while writing leaves the earlier files as they are, and a reader never
        sees half a file. One task writes a file, so this is for tables of a day's size.
        """
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        fs = jvm.org.apache.hadoop.fs
        aside = fs.Path(self.path(*folder[:-1], f".writing-{uuid.uuid4().hex}"))
        conf = self.spark._jsc.hadoopConfiguration()
        system, files = aside.getFileSystem(conf), fs.FileContext.getFileContext(aside.toUri(), conf)
        rename = getattr(fs, "Options$Rename")
        replacing = gateway.new_array(rename, 1)
        replacing[0] = rename.OVERWRITE
        try:
            written = {}
            for name, df in tables.items():
                self.write_csv(df.repartition(1), *folder[:-1], aside.getName(), name)
                [part] = system.globStatus(fs.Path(aside, f"{name}/part-*"))
                written[name] = part.getPath()
            system.mkdirs(fs.Path(self.path(*folder)))
            for name, part in written.items():
                files.rename(part, fs.Path(self.path(*folder, f"{name}.csv")), replacing)
        finally:
            system.delete(aside, True)

    def write_csv(self, df: DataFrame, *parts: str, partition: str | None = None) -> None:
        """Headered UTF-8 CSV; quotes, commas and line breaks inside values survive."""
        w = (df.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        if partition:
            w = w.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
        w.csv(self.path(*parts))

    def read_csv_text(self, columns: list[str], *parts: str) -> DataFrame:
        """Read a headered CSV with every column as text; only empty fields are NULL."""
        from pyspark.sql.types import StringType, StructField, StructType

        schema = StructType([StructField(c, StringType()) for c in columns])
        path = self.path(*parts)
        if not self.exists(*parts):
            raise FileNotFoundError(f"required extract missing: {path}")
        return (self.spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("escape", '"').option("encoding", "UTF-8").option("enforceSchema", False)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
