"""Which advances payroll hasn't paid back yet, and for how long they have been due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.operators.dimensions import company_dimension
from paylens.operators.filters import paid_advances
from paylens.sources.reports import publish_table, report_location
from paylens.sources.tables import Tables, open_tables, ts_literal

#: A person's debts to one employer group are repaid together.
DEBTOR = ["document", "account_id"]


def owed_before(advances: DataFrame) -> DataFrame:
    """``advances`` with ``older``: what the debtor had taken before each one, by time and then id.

    Totals run within a day and over the days before it, so that no task
    holds all advances of one debtor.
    """
    dated = advances.withColumn("day", F.to_date("created_at"))
    days = dated.groupBy(*DEBTOR, "day").agg(F.sum("amount").alias("of_day"))
    previous = Window.partitionBy(*DEBTOR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*DEBTOR, "day", F.coalesce(F.sum("of_day").over(previous), F.lit(0)).alias("days_before"))
    same_day = Window.partitionBy(*DEBTOR, "day").orderBy("created_at", "txn_id").rowsBetween(Window.unboundedPreceding, 0)
    dated = dated.withColumn("in_day", F.sum("amount").over(same_day) - F.col("amount"))
    rows = dated.join(days, [*DEBTOR, "day"])
    return rows.withColumn("older", F.col("days_before") + F.col("in_day")).drop("day", "days_before", "in_day")


def covered_by_month(t: Tables, last: date) -> DataFrame:
    """Per debtor, ``covered`` in total up to ``last``, and ``steps``: each payroll month with the total up to it."""
    deducted = t.deductions.filter((F.col("payroll_month") <= F.lit(last)) & (F.col("amount") > 0))
    months = deducted.groupBy(*DEBTOR, "payroll_month").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(*DEBTOR).orderBy("payroll_month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("total", F.sum("amount").over(so_far))
    return months.groupBy(*DEBTOR).agg(
        F.max("total").alias("covered"), F.array_sort(F.collect_list(F.struct("payroll_month", "total"))).alias("steps")
    )


def debt_aging(t: Tables, last: date) -> DataFrame:
    """Every paid advance due by the payroll of ``last`` (the first of a month): what is repaid, open and overdue.

    All deductions of a person at an employer group repay their advances
    there, the oldest first; what exceeds them repays nothing. An advance is
    due in the month after it was taken and settled in the first month whose
    deductions cover it and all older ones, though not before it is due.
    """
    advances = paid_advances(
        t, (F.col("created_at") < ts_literal(last)) & (F.col("amount") > 0), ("user_id", "company_id", "created_at", "amount")
    )
    people = t.app_users.filter("document IS NOT NULL").select("user_id", "document")
    groups = company_dimension(t).filter("account_id IS NOT NULL").select("company_id", "account_id")
    owed = owed_before(advances.join(people, "user_id").join(groups, "company_id"))
    rows = owed.join(covered_by_month(t, last), DEBTOR, "left")
    left_over = F.coalesce("covered", F.lit(0)) - F.col("older")
    rows = rows.withColumn("repaid", F.greatest(F.least("amount", left_over), F.lit(0)).cast("decimal(28,2)"))
    rows = rows.withColumn("open_amount", (F.col("amount") - F.col("repaid")).cast("decimal(28,2)"))
    rows = rows.withColumn("due_month", F.add_months(F.trunc("created_at", "month"), 1))
    covering = F.get(F.filter("steps", lambda step: step.total >= F.col("older") + F.col("amount")), F.lit(0))
    is_open = F.col("open_amount") > 0
    return rows.select(
        "txn_id",
        *DEBTOR,
        "amount",
        "due_month",
        "repaid",
        "open_amount",
        F.when(~is_open, F.greatest(covering.payroll_month, "due_month")).alias("settled_month"),
        F.when(is_open, F.months_between(F.lit(last), "due_month").cast("int")).alias("months_overdue"),
    )


def open_by_group(debts: DataFrame) -> DataFrame:
    """Per employer group and months overdue: open advances and their amount."""
    return debts.filter("open_amount > 0").groupBy("account_id", "months_overdue").agg(
        F.count(F.lit(1)).alias("advances"), F.sum("open_amount").cast("decimal(28,2)").alias("open_amount")
    )


def debt_aging_job(spark: SparkSession, path: str) -> DataFrame:
    """The debts at the latest payroll, stored together with their totals per employer group."""
    t = open_tables(spark, path)
    debts = publish_table(debt_aging(t, t.settings.dates.last_payroll), report_location(spark, path, "debt_aging"))
    publish_table(open_by_group(debts), report_location(spark, path, "debt_aging_by_group"))
    return debts
