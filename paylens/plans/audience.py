"""Lists of employees by the step that they haven't taken yet, for campaigns to address."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import flag
from paylens.functions.periods import month_start
from paylens.operators.filters import paid_advances
from paylens.plans.eligibility import activity_snapshot, employed_members, latest_account_per_document
from paylens.sources.reports import publish_table, report_location
from paylens.sources.tables import Tables, open_tables, ts_literal


def next_step_audience(t: Tables, as_of: date) -> DataFrame:
    """Each active employee's document with the first ``stage`` that applies, and their latest advance and message.

    ``no_account``, ``no_limit``, ``inactive`` (not active at the latest snapshot),
    ``not_transacting`` (no paid advance this month), else ``transacting``. Advances
    and messages reduce to one row a user before they meet the employees, so
    an account with very many of them weighs no more than any other.
    """
    end = ts_literal(as_of + timedelta(days=1))
    people = employed_members(t).groupBy("document").agg(F.max("has_limit").alias("has_limit"))
    people = people.join(latest_account_per_document(t), "document", "left")
    advances = paid_advances(t, F.col("created_at") < end, ("user_id", "created_at"))
    advances = advances.groupBy("user_id").agg(F.max("created_at").alias("last_advance"))
    # Recipients are text here: only the exact id is the user's.
    messages = t.touches.filter(F.col("sent_at") < end).groupBy(F.trim("user_id").alias("recipient")).agg(
        F.max("sent_at").alias("last_message")
    )
    rows = people.join(activity_snapshot(t, as_of), "user_id", "left").join(advances, "user_id", "left")
    rows = rows.join(messages, F.col("user_id").cast("string") == F.col("recipient"), "left")
    stage = (
        F.when(F.col("user_id").isNull(), "no_account")
        .when(~F.col("has_limit"), "no_limit")
        .when(~flag("mau_any"), "inactive")
        .when(~flag(F.col("last_advance") >= ts_literal(month_start(as_of))), "not_transacting")
        .otherwise("transacting")
    )
    return rows.select("document", "user_id", stage.alias("stage"), "last_advance", "last_message")


def next_step_audience_job(spark: SparkSession, path: str) -> DataFrame:
    """The audience on the usage page's date, stored with a folder for each stage's list."""
    t = open_tables(spark, path)
    store = report_location(spark, path, "next_step_audience")
    return publish_table(next_step_audience(t, t.settings.dates.usage_as_of), store, partition_by="stage")
