"""What campaigns bring in, and whether messaging people more often still pays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.config import Buckets
from paylens.functions.columns import bucket_label, bucket_ordinal, flag, round_half_up, safe_ratio
from paylens.operators.filters import first_paid_time, paid_advances, scope_touches
from paylens.operators.intervals import MICROS_PER_DAY, as_micros, count_in_range, micros
from paylens.plans.attribution import asof_last_touch, channel_cac, converting_touches
from paylens.sources.tables import Tables, open_tables

#: Messages that a recipient got in the time before another one.
PRESSURE_BANDS = Buckets((0, 1, 3, 6, 12), ("0", "1", "2-3", "4-6", "7-12", "13+"), True)


def campaign_return(t: Tables) -> DataFrame:
    """Per journey: messages and their cost, and the paid advances credited to it.

    The advances of one user at one instant are credited to the journey of
    the last message before them, and to no other. Messages without a user
    cost money too; journeys without conversions stay.
    """
    touches = scope_touches(t, None, ("journey_name", "channel", "is_delivered"))
    sent = touches.groupBy("journey_name", "channel").agg(
        F.count(F.lit(1)).alias("sent"), F.count(F.when(F.col("is_delivered"), 1)).alias("delivered"), F.lit(0).alias("converted")
    )
    journeys = channel_cac(sent, t.prices).groupBy("journey_name").agg(
        F.sum("sent").alias("sent"), F.sum("delivered").alias("delivered"), F.sum("cost").alias("cost")
    )
    paid = paid_advances(t, None, ("user_id", "created_at", "amount")).filter("user_id IS NOT NULL")
    paid = paid.groupBy("user_id", "created_at").agg(F.sum("amount").alias("amount"))
    credited = asof_last_touch(t).select("user_id", "created_at", "touch_id").join(paid, ["user_id", "created_at"])
    credited = credited.join(first_paid_time(t), "user_id", "left").join(touches.select("touch_id", "journey_name"), "touch_id")
    # One row per user and journey before users are counted.
    per_user = credited.groupBy("journey_name", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("created_at") == F.col("first_at"), 1)).alias("firsts"), F.sum("amount").alias("amount")
    )
    won = per_user.groupBy("journey_name").agg(
        F.sum("n").alias("conversions"), F.count(F.lit(1)).alias("users"), F.sum("firsts").alias("first_conversions"), F.sum("amount").alias("volume")
    )
    none = F.lit(0)
    return journeys.join(won, "journey_name", "left").select(
        "journey_name", "sent", "delivered", "cost",
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("conversions", "users", "first_conversions")],
        F.coalesce("volume", none).cast("decimal(28,2)").alias("volume"),
        safe_ratio("cost", "users").alias("cac"),
    )


def contact_pressure(t: Tables, before: timedelta = timedelta(days=7)) -> DataFrame:
    """Per channel, and by how many messages the recipient got in the week before: what became of the messages."""
    touches = scope_touches(t, None, ("user", "channel", "sent_at", "is_delivered", "is_opened", "is_clicked")).filter("user IS NOT NULL")
    counted = count_in_range(
        touches, touches.select("user", "sent_at"), ["user"], micros("sent_at"), micros("sent_at"),
        1 - as_micros(before), -1, MICROS_PER_DAY, "before",
    )
    advances = paid_advances(t, None, ("user_id", "created_at"))
    rows = converting_touches(counted, advances, t.settings.campaign.conversion_window)
    rows = rows.withColumn("band", bucket_label(bucket_ordinal("before", PRESSURE_BANDS), PRESSURE_BANDS))
    out = rows.groupBy("channel", "band").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("user").alias("users"),
        *[F.count(F.when(flag(f"is_{name}"), 1)).alias(name) for name in ("delivered", "opened", "clicked")],
        F.count(F.when(F.col("conversions") > 0, 1)).alias("converted"),
    )
    return out.withColumn("rate_pct", round_half_up(safe_ratio(F.col("converted") * 100, "messages"), 2))


def campaign_return_job(spark: SparkSession, path: str) -> DataFrame:
    return campaign_return(open_tables(spark, path))


def contact_pressure_job(spark: SparkSession, path: str) -> DataFrame:
    return contact_pressure(open_tables(spark, path))
