"""Structured Streaming versions of the month-to-date measures and 24-hour conversions.

Both read Parquet files landing in a folder (one or more files per load)
with the declared schemas, and count every row however late it lands.

* Month-to-date: each micro-batch stores its paid advances of the two
  periods that no earlier batch has stored, with the segment from the static
  employer dimension (broadcast), and then publishes the totals of all
  stored ones.
* Conversions: each micro-batch stores its messages and advances by week,
  then pairs its new rows with the stored rows of the weeks around them.
  A batch reads only the weeks that it touches.

What must be kept for repeated and late rows lies in tables, not in executor
state, so it may outgrow memory. These tables are partitioned by batch, so a
batch replayed after a stop replaces its own rows and nothing counts twice.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import day_number, in_campaign_scope, recipient_id, spread
from paylens.functions.periods import mtd_periods, period_tag
from paylens.operators.dimensions import with_segment
from paylens.operators.filters import PAID_STATUS
from paylens.operators.intervals import interval_pairs
from paylens.sources.reports import current_version, publish_table
from paylens.sources.tables import SCHEMAS, Tables


PAID = "txn_id bigint, user_id bigint, amount decimal(18,2), period string, segment string, batch bigint"
EVENTS = "kind string, id bigint, user_id bigint, at timestamp_ntz, week bigint, batch bigint"
PAIRS = "touch_id bigint, txn_id bigint, user_id bigint, sent_at timestamp_ntz, created_at timestamp_ntz, batch bigint"


def read_landing(spark: SparkSession, path: str, table: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of one batch; a replay of the batch replaces them.

    The batch's partition is named here. Were it a column, Spark would sort
    all rows by it first and hold them for that.
    """
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch={batch_id}")


def _total_batch(t: Tables, paid: str, totals: str):
    """A micro-batch writer that stores new advances and publishes the totals of all stored ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.schema(PAID).parquet(paid).filter(F.col("batch") < batch_id).select("txn_id")
        new = with_segment(batch.dropDuplicates(["txn_id"]).join(before, "txn_id", "left_anti"), t, "txn")
        _write_batch(new.select("txn_id", "user_id", "amount", "period", "segment"), paid, batch_id)
        upto = batch.sparkSession.read.schema(PAID).parquet(paid).filter(F.col("batch") <= batch_id)
        publish_table(upto.groupBy("segment", "period").agg(
            F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("txns"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("volume"),
        ), totals)

    return write


def stream_mtd_transactions(t: Tables, landing: str, as_of: date, out_dir: str, checkpoints: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Maintain month-to-date users, advances and volume per segment and period from landing files.

    Runs until every file in ``landing`` is processed, then returns the
    result table. Rerun it after more files land to continue from the
    checkpoints. However late a row lands, it counts: only advances of the
    two periods are kept to drop repeats, so no watermark is needed.
    """
    spark = t.spark
    tag, keep = period_tag("created_at", mtd_periods(as_of))
    raw = read_landing(spark, landing, "advances", files_per_batch)
    landed = raw.filter(keep & (F.col("status") == F.lit(PAID_STATUS))).withColumn("period", tag)
    paid = f"{out_dir}/paid"
    # The table exists, if empty, before the first batch reads it.
    spark.createDataFrame([], PAID).write.mode("append").partitionBy("batch").parquet(paid)
    q = (
        landed.select("txn_id", "user_id", "company_id", "amount", "period")
        .writeStream.foreachBatch(_total_batch(t, paid, f"{out_dir}/totals"))
        .option("checkpointLocation", f"{checkpoints}/paid")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return mtd_stream_result(spark, out_dir)


def mtd_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current month-to-date table written by ``stream_mtd_transactions``."""
    return spark.read.parquet(current_version(spark, f"{out_dir}/totals")).select(
        "segment", "period", "users", "txns", "volume"
    )


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per message and per advance, grouped in all shuffle partitions rather than in whole input splits."""
    return spread(rows, "kind", "id").dropDuplicates(["kind", "id"])


def _pair_batch(events: str, pairs: str, window: timedelta):
    """A micro-batch writer that stores new events and the pairs they complete."""
    reach = ceil(window / timedelta(days=7))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("week", F.floor(day_number("at") / F.lit(7)))
        # Calendar weeks: a few values, however many rows a batch has.
        weeks = {r["week"] for r in rows.select("week").distinct().collect()}
        around = sorted({w + d for w in weeks for d in range(-reach, reach + 1)})
        before = spark.read.schema(EVENTS).parquet(events).filter(
            (F.col("batch") < batch_id) & F.col("week").isin(around)
        )
        new = distinct_events(rows).join(before, ["kind", "id", "week"], "left_anti")
        _write_batch(new.repartition("week", "user_id"), events, batch_id, "week")

        stored = spark.read.schema(EVENTS).parquet(events).filter(F.col("week").isin(around))
        new, upto = stored.filter(F.col("batch") == batch_id), stored.filter(F.col("batch") <= batch_id)

        def touches(of: DataFrame) -> DataFrame:
            return of.filter(F.col("kind") == "touch").select(
                F.col("id").alias("touch_id"), "user_id", F.col("at").alias("sent_at"))

        def advances(of: DataFrame) -> DataFrame:
            return of.filter(F.col("kind") == "advance").select(
                F.col("id").alias("txn_id"), "user_id", F.col("at").alias("created_at"))

        def matched(sent: DataFrame, paid: DataFrame) -> DataFrame:
            return interval_pairs(advances(paid), touches(sent), "user_id", "created_at", "sent_at", -window,
                                  timedelta(0), include_start=True, include_end=False)

        found = matched(new, upto).unionByName(matched(before, new))
        _write_batch(found.select("touch_id", "txn_id", "user_id", "sent_at", "created_at"), pairs, batch_id)

    return write


def stream_touch_conversions(t: Tables, touch_landing: str, advance_landing: str, out_path: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain every (campaign message, paid advance within 24 hours) pair of one user under ``out_path``.

    Runs until every landed file is processed and returns the pair table;
    a later run continues from the checkpoint without repeating pairs.
    However late a message or an advance lands, its pairs are found.
    """
    spark = t.spark
    rules = t.settings.campaign
    events, pairs = f"{out_path}/events", f"{out_path}/pairs"
    touches = read_landing(spark, touch_landing, "touches", files_per_batch).filter(
        in_campaign_scope("journey_name", rules)
    ).select(F.lit("touch").alias("kind"), F.col("touch_id").alias("id"),
             recipient_id("user_id").alias("user_id"), F.col("sent_at").alias("at"))
    advances = read_landing(spark, advance_landing, "advances", files_per_batch).filter(
        F.col("status") == F.lit(PAID_STATUS)
    ).select(F.lit("advance").alias("kind"), F.col("txn_id").alias("id"), "user_id", F.col("created_at").alias("at"))
    landed = touches.unionByName(advances).filter(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    # Both tables exist, if empty, before the first batch reads them.
    spark.createDataFrame([], EVENTS).write.mode("append").partitionBy("batch", "week").parquet(events)
    spark.createDataFrame([], PAIRS).write.mode("append").partitionBy("batch").parquet(pairs)
    q = (
        landed.writeStream.foreachBatch(_pair_batch(events, pairs, rules.conversion_window))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(PAIRS).parquet(pairs).drop("batch")
