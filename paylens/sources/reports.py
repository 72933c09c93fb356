"""Report hand-off: JSON result files, month-partitioned history, output folders.

Reports are written as JSON records carrying their parameters (as-of date,
destination, ...) and read back with a declared schema, so a consumer gets
typed rows and a malformed record fails the read instead of turning into
zeros. Stored history is Parquet partitioned by month, where a rerun
replaces only the months it recomputed.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

OUTPUT_DIR_KEY = "spark.paylens.outputDir"
PUBLISHED = "at long, version string"


def output_root(spark: SparkSession) -> str:
    """Shared folder for the reports and state tables this library writes.

    ``spark.paylens.outputDir`` wins; otherwise it is a ``paylens`` folder
    under the cluster's ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``), or else under the warehouse folder.
    """
    conf = spark.sparkContext.getConf()
    explicit = conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    shared = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/paylens"


def new_version(store: str) -> str:
    """A folder under ``store`` that no earlier write has used."""
    return f"{store.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, store: str, version: str) -> None:
    """Make ``version`` the one that readers of ``store`` find.

    Publications are only added, and earlier versions stay, so a frame read
    from one goes on working and readers never meet a half-written table.
    """
    now = spark.createDataFrame([(time.time_ns(), version.rsplit("/", 1)[1])], PUBLISHED)
    now.coalesce(1).write.mode("append").json(f"{store.rstrip('/')}/_published")


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder published last under ``store``, or None."""
    store = store.rstrip("/")
    try:
        last = spark.read.schema(PUBLISHED).json(f"{store}/_published").orderBy(F.desc("at")).first()
    except AnalysisException:
        return None
    return f"{store}/{last.version}" if last else None


def publish_table(df: DataFrame, store: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version of ``store``, publish it and return it read back."""
    version = new_version(store)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(version)
    publish_version(df.sparkSession, store, version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def report_location(spark: SparkSession, source: str, name: str) -> str:
    """Folder of one report for one source folder (each source keeps its own history)."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def _param_type(value) -> DataType:
    return DateType() if hasattr(value, "isoformat") and not hasattr(value, "hour") else StringType()


def report_json_export(df: DataFrame, params: dict, path: str) -> DataFrame:
    """Write ``df`` as JSON records with ``params`` as leading columns; return them read back.

    Each export is a new version under ``path``; the returned frame reads
    its own version with the declared schema, which also cuts the lineage.
    """
    spark = df.sparkSession
    fields = [StructField(k, _param_type(v), True) for k, v in params.items()]
    lits = [F.lit(v).cast(f.dataType).alias(k) for (k, v), f in zip(params.items(), fields)]
    out = df.select(*lits, *df.columns)
    version = new_version(path)
    out.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(version)
    publish_version(spark, path, version)
    return report_json_scan(spark, version, StructType(fields + [f for f in df.schema.fields]))


def report_json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read saved JSON results (a report's current version, or one folder) as typed rows; a malformed record raises."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(current_version(spark, path) or path)
    )


def month_partition_upsert(df: DataFrame, path: str, month_col: str = "month") -> DataFrame:
    """Replace the stored months present in ``df``; keep the others; return the whole store.

    The result is a new version of the store, which holds one small report
    row set a month. An empty ``df`` changes no month.
    """
    spark = df.sparkSession
    stored = current_version(spark, path)
    if stored:
        schema = StructType([f for f in df.schema.fields if f.name != month_col] + [StructField(month_col, StringType())])
        earlier = spark.read.schema(schema).parquet(stored).select(*df.columns)
        df = df.unionByName(earlier.join(df.select(month_col).distinct(), month_col, "left_anti"))
    return publish_table(df, path, partition_by=month_col)


def publish_document(document: DataFrame, store: str) -> None:
    """Write the one text of ``document`` (column ``value``) as the new version of a stored document."""
    version = new_version(store)
    document.select("value").coalesce(1).write.text(version)
    publish_version(document.sparkSession, store, version)


def stored_document(spark: SparkSession, store: str) -> DataFrame | None:
    """The document published last under ``store`` as one ``value``, or None."""
    version = current_version(spark, store)
    return spark.read.text(version, wholetext=True) if version else None


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under ``path`` and return the written table.

    For an intermediate result that several branches of one plan read:
    they read the written files instead of each recomputing it from the
    sources, the lineage stops at the files, and a lost executor re-reads
    them rather than rerunning the upstream stages.
    """
    folder = new_version(path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
