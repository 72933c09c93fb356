"""A stored table of each user's first paid advance, kept current from newly loaded rows.

Several reports need every user's first paid advance over all history
(new against repeat users, activation). Computed from scratch, that is an
aggregate over every paid advance ever made. The store keeps the answer
as ``(user_id, first_at)`` and a refresh reads only the advances loaded
after the previous refresh: their per-user minimum is merged into the
stored table with one more minimum. A late row with an earlier
``created_at`` lowers the stored time, since ``min`` is order-free.

Each refresh writes a new version folder and then a small pointer to it,
so a refresh never overwrites the table it reads, and a failed refresh
leaves the previous version current. Old versions are left for the
deployment's retention to remove.

For a folder of tables, each version also lists the source files that it
holds, with their sizes and times. A refresh reads new files only; if one
that it knows was replaced or deleted, it builds the table anew. Reports use
the stored table by themselves while its list is that of the folder.

Tables given as DataFrames have no files. Their rows are taken to land in
``loaded_at`` order: a row loaded later never carries a ``loaded_at`` at or
before one a refresh has already seen. Rows without a ``loaded_at`` count in
the first build only.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.config import PAID_STATUS
from paylens.sources.reports import new_version, report_location
from paylens.sources.tables import SCHEMAS, Tables, open_tables, table_path, ts_literal

FIRST_TIMES_SCHEMA = "user_id bigint, first_at timestamp_ntz"
POINTER_SCHEMA = "path string, loaded_through string, at long"
POINTER = "_current"
STORE = "first_paid_times"


def current_first_times(spark: SparkSession, store: str) -> tuple[str, datetime] | None:
    """``(version folder, loaded_through)`` of the store's current version, or None if it has none."""
    try:
        rows = spark.read.schema(POINTER_SCHEMA).json(f"{store}/{POINTER}").orderBy(F.desc("at")).take(1)
    except AnalysisException:
        return None
    if not rows:
        return None
    return rows[0]["path"], datetime.fromisoformat(rows[0]["loaded_through"])


def paid_minimums(advances: DataFrame) -> DataFrame:
    """``user_id`` and ``first_at``: each user's first paid advance among some rows."""
    paid = advances.filter((F.col("status") == F.lit(PAID_STATUS)) & F.col("user_id").isNotNull())
    return paid.groupBy("user_id").agg(F.min("created_at").alias("first_at"))


def source_files(t: Tables) -> DataFrame:
    """Path, size and time of each file of advances; their content isn't read."""
    files = t.spark.read.format("binaryFile").load(table_path(t.folder, "advances"))
    return files.select("path", "length", "modificationTime")


def _files_of(spark: SparkSession, version: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{version}_files")
    except AnalysisException:
        return None


def stored_first_times(t: Tables) -> DataFrame | None:
    """The folder's maintained table if it was made from exactly the present files, else None."""
    current = t.folder and current_first_times(t.spark, report_location(t.spark, t.folder, STORE))
    known = _files_of(t.spark, current[0]) if current else None
    if known is None:
        return None
    differ = known.unionByName(source_files(t)).groupBy(*known.columns).count().filter("count != 2")
    return t.spark.read.schema(FIRST_TIMES_SCHEMA).parquet(current[0]) if differ.isEmpty() else None


def _publish(spark: SparkSession, store: str, version: str, through: datetime) -> DataFrame:
    pointer = spark.createDataFrame([(version, through.isoformat(sep=" "), time.time_ns())], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").json(f"{store}/{POINTER}")
    return spark.read.schema(FIRST_TIMES_SCHEMA).parquet(version)


def _merged(previous: DataFrame, more: DataFrame) -> DataFrame:
    return previous.unionByName(more).groupBy("user_id").agg(F.min("first_at").alias("first_at"))


def _refresh_from_files(t: Tables, store: str) -> DataFrame:
    spark, version = t.spark, new_version(store)
    # Listed before anything is read: a file that lands meanwhile is new to the next refresh.
    source_files(t).write.parquet(f"{version}_files")
    now, current = spark.read.parquet(f"{version}_files"), current_first_times(spark, store)
    known = _files_of(spark, current[0]) if current else None
    if known is None or not known.subtract(now).isEmpty():
        firsts = paid_minimums(t.advances)
    else:
        previous = spark.read.schema(FIRST_TIMES_SCHEMA).parquet(current[0])
        paths = [r["path"] for r in now.subtract(known).select("path").collect()]
        if not paths:
            return previous
        firsts = _merged(previous, paid_minimums(spark.read.schema(SCHEMAS["advances"]).parquet(*paths)))
    firsts.write.parquet(version)
    return _publish(spark, store, version, datetime(1970, 1, 1))


def first_paid_times_refresh(t: Tables, store: str) -> DataFrame:
    """Bring the stored first paid advance per user up to date and return it.

    The first refresh aggregates all paid advances; later ones read only
    what is new: new files of a folder, or else rows loaded at the stored
    high-water mark or after it, and rows without a load time. If nothing
    is new, the current version is returned unchanged.
    """
    if t.folder:
        return _refresh_from_files(t, store)
    spark = t.spark
    current = current_first_times(spark, store)
    rows = t.advances
    if current is not None:
        rows = rows.filter(F.col("loaded_at").isNull() | (F.col("loaded_at") >= ts_literal(current[1])))
    paid = rows.filter((F.col("status") == F.lit(PAID_STATUS)) & F.col("user_id").isNotNull())
    through = paid.agg(F.max("loaded_at")).first()[0] or (current[1] if current else datetime(1970, 1, 1))
    mins = paid_minimums(rows)
    if current is not None:
        previous = spark.read.schema(FIRST_TIMES_SCHEMA).parquet(current[0])
        known = previous.select("user_id", F.col("first_at").alias("known_at"))
        news = mins.join(known, "user_id", "left").filter(F.col("known_at").isNull() | (F.col("first_at") < F.col("known_at")))
        if news.isEmpty():
            return previous
        mins = _merged(previous, mins)
    version = new_version(store)
    mins.write.parquet(version)
    return _publish(spark, store, version, through)


def first_paid_times_refresh_job(spark: SparkSession, path: str) -> DataFrame:
    return first_paid_times_refresh(open_tables(spark, path), report_location(spark, path, STORE))
