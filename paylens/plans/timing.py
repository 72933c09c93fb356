"""When advances happen, and how they are repaid through payroll.

* Heatmaps of paid advances by hour and weekday, hour and month, hour and
  segment: single aggregates over the de-duplicated paid advances.
* Payroll reconciliation: advances of month M against payroll deductions
  of month M+1 per document and employer group, with a running balance
  per (document, group) ordered by payroll month; the repayment shortfall
  rolls it up per group and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.operators.dimensions import company_dimension, with_segment
from paylens.operators.filters import paid_advances
from paylens.sources.tables import Tables, open_tables


def hour_weekday_heatmap(t: Tables) -> DataFrame:
    """Paid advances by weekday (0 = Monday) and hour of day: count and volume."""
    adv = paid_advances(t, None, ("created_at", "amount"))
    return adv.groupBy(
        F.weekday("created_at").cast("int").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("volume"),
    )


def hourly_by_month(t: Tables) -> DataFrame:
    adv = paid_advances(t, None, ("created_at",))
    return adv.groupBy(
        F.date_format("created_at", "yyyy-MM").alias("month"), F.hour("created_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("txns"))


def hourly_by_segment(t: Tables) -> DataFrame:
    adv = with_segment(paid_advances(t, None, ("company_id", "created_at")), t, "txn")
    return adv.groupBy("segment", F.hour("created_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("txns")
    )


def payroll_reconciliation(t: Tables) -> DataFrame:
    """Advances of each month against the next month's payroll deductions, with a running balance.

    The advance side needs a known user, that user's document and a company
    with a group; its key is (document, group, first day of the next
    month). Keys of either side form rows; a missing side is 0.
    """
    adv = paid_advances(t, F.col("user_id").isNotNull(), ("user_id", "company_id", "created_at", "amount"))
    # One row per (user, company, month) before any join: a heavy account
    # reaches the joins as a few rows, not as all of its advances.
    per_user = adv.groupBy(
        "user_id", "company_id", F.add_months(F.trunc("created_at", "month"), 1).alias("payroll_month")
    ).agg(F.sum("amount").alias("amount"))
    docs = t.app_users.filter(F.col("document").isNotNull()).select("user_id", "document")
    groups = company_dimension(t).filter(F.col("account_id").isNotNull()).select("company_id", "account_id")
    side = per_user.join(docs, "user_id").join(groups, "company_id")
    advanced = side.groupBy("document", "account_id", "payroll_month").agg(F.sum("amount").alias("advanced"))
    deducted = t.deductions.groupBy("document", "account_id", "payroll_month").agg(F.sum("amount").alias("deducted"))
    keys = ["document", "account_id", "payroll_month"]
    rows = advanced.join(deducted, keys, "full").select(
        *keys,
        F.coalesce("advanced", F.lit(0)).cast("decimal(28,2)").alias("advanced"),
        F.coalesce("deducted", F.lit(0)).cast("decimal(28,2)").alias("deducted"),
    )
    w = Window.partitionBy("document", "account_id").orderBy("payroll_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows = rows.withColumn("balance", F.sum(F.col("advanced") - F.col("deducted")).over(w).cast("decimal(38,2)"))
    state = F.when(F.col("balance") > 0, "debt").when(F.col("balance") < 0, "credit").otherwise("settled")
    return rows.withColumn("state", state)


def repayment_shortfall(reconciliation: DataFrame) -> DataFrame:
    """Per employer group and payroll month: how much of the advanced money payroll took back.

    From the reconciliation rows (one per document, group and month):
    documents with a row, advanced and deducted volume, the shortfall (the
    sum over documents of what was advanced and not deducted that month,
    never negative per document), the documents whose running balance is
    in debt, and their share of the month's documents in percent (2 places).
    """
    short = F.greatest(F.col("advanced") - F.col("deducted"), F.lit(0))
    out = reconciliation.groupBy("account_id", "payroll_month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("advanced").cast("decimal(28,2)").alias("advanced"),
        F.sum("deducted").cast("decimal(28,2)").alias("deducted"),
        F.sum(short).cast("decimal(28,2)").alias("shortfall"),
        F.count(F.when(F.col("state") == "debt", 1)).alias("debt_documents"),
    )
    return out.withColumn("debt_share_pct", F.round(F.col("debt_documents") * 100.0 / F.col("documents"), 2))


def hour_weekday_heatmap_job(spark: SparkSession, path: str) -> DataFrame:
    return hour_weekday_heatmap(open_tables(spark, path))


def hourly_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return hourly_by_month(open_tables(spark, path))


def hourly_by_segment_job(spark: SparkSession, path: str) -> DataFrame:
    return hourly_by_segment(open_tables(spark, path))


def payroll_reconciliation_job(spark: SparkSession, path: str) -> DataFrame:
    return payroll_reconciliation(open_tables(spark, path))


def repayment_shortfall_job(spark: SparkSession, path: str) -> DataFrame:
    return repayment_shortfall(payroll_reconciliation(open_tables(spark, path)))
