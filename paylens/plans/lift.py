"""Did a campaign cause advances, or would its recipients have taken them anyway?

Recipients are compared with people who had as many recent advances on the
same day but got no message that week. Counting those people on every day
would take a row per person and day; instead each person's standing is a
step function that changes only with their own events, and the groups are
running sums of the steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.config import Buckets
from paylens.functions.columns import bucket_ordinal, day_number, spread
from paylens.operators.filters import paid_advances, scope_touches
from paylens.sources.reports import report_location, stage_table
from paylens.sources.tables import Tables, open_tables

#: Advances in the days before tell how likely another one is: 0, 1, 2-3 or 4+.
LEVELS = Buckets((0, 1, 3), ("0", "1", "2-3", "4+"), True)
LEVEL_DAYS = 90
OUTCOME_DAYS = 7
COUNTS = ("recent", "coming", "messages", "accounts")


def _steps(events: DataFrame, *steps: tuple[int, str | None, Column]) -> DataFrame:
    """Changes to a person's counts: ``(days after the event, count, change)``; without a count only the day is noted."""
    rows = [
        F.struct(
            (F.col("day") + after).alias("day"),
            *[(change if name == count else F.lit(0)).cast("bigint").alias(name) for name in COUNTS],
        )
        for after, count, change in steps
    ]
    return events.select("user_id", F.inline(F.array(*rows)))


def standings(advances: DataFrame, messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per person and day of change, what holds from that day until before ``next_day``.

    ``level`` of recent advances, ``success`` (an advance in the days
    after), ``known`` (the account was open before the day began) and
    ``quiet`` (no message on the day or in the days after). Days with a
    message always have a row. All inputs have ``user_id`` and ``day``, and
    advances their number ``n``.
    """
    one, none = F.lit(1), F.lit(0)
    changes = _steps(
        advances, (1, "recent", F.col("n")), (LEVEL_DAYS + 1, "recent", -F.col("n")), (-OUTCOME_DAYS, "coming", one), (0, "coming", -one)
    )
    changes = changes.unionByName(_steps(messages, (-OUTCOME_DAYS, "messages", one), (0, None, none), (1, "messages", -one)))
    changes = changes.unionByName(_steps(accounts, (1, "accounts", one)))
    days = spread(changes, "user_id").groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    person = Window.partitionBy("user_id").orderBy("day")
    so_far = person.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("user_id", "day", F.lead("day").over(person).alias("next_day"), *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
    return days.select(
        "user_id", "day", "next_day",
        bucket_ordinal("recent", LEVELS).alias("level"),
        (F.col("coming") > 0).alias("success"),
        (F.col("accounts") > 0).alias("known"),
        (F.col("messages") == 0).alias("quiet"),
    )


def comparison_groups(people: DataFrame) -> DataFrame:
    """Per level and day of change: the share of successes among people without a message, where there are any.

    Every row of ``people`` enters its day, counted or not, so each day on
    which somebody got a message has its group.
    """
    counted = (F.col("known") & F.col("quiet")).cast("bigint")
    won = (F.col("known") & F.col("quiet") & F.col("success")).cast("bigint")
    enter = F.struct(F.col("day").alias("day"), counted.alias("n"), won.alias("won"))
    leave = F.struct(F.col("next_day").alias("day"), (-counted).alias("n"), (-won).alias("won"))
    changes = people.select("level", F.inline(F.array(enter, leave))).filter("day IS NOT NULL")
    days = changes.groupBy("level", "day").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
    so_far = Window.partitionBy("level").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("level", "day", F.sum("n").over(so_far).alias("n"), F.sum("won").over(so_far).alias("won"))
    return days.filter("n > 0").select("level", "day", (F.col("won") / F.col("n")).alias("share"))


def campaign_lift(t: Tables, work_dir: str) -> DataFrame:
    """Per journey: recipients, how many took an advance in the week after its first message, and how many were to be expected.

    Recipients without an account open by then, or without anybody to
    compare them with, are left out. People's standings are kept under ``work_dir``.
    """
    touches = scope_touches(t, None, ("user", "journey_name", "sent_at")).filter("user IS NOT NULL")
    touches = touches.select(F.col("user").alias("user_id"), "journey_name", day_number("sent_at").alias("day"))
    advances = paid_advances(t, None, ("user_id", "created_at")).filter("user_id IS NOT NULL")
    advances = advances.groupBy("user_id", day_number("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    accounts = t.app_users.filter("user_id IS NOT NULL AND opened_at IS NOT NULL")
    accounts = accounts.groupBy("user_id").agg(day_number(F.min("opened_at")).alias("day"))
    people = stage_table(standings(advances, touches.select("user_id", "day").distinct(), accounts), work_dir)
    recipients = touches.groupBy("journey_name", "user_id").agg(F.min("day").alias("day"))
    known = spread(people.filter("known").select("user_id", "day", "level", "success"), "user_id", "day")
    reached = spread(recipients, "user_id", "day").join(known, ["user_id", "day"])
    reached = reached.groupBy("journey_name", "day", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("success"), 1)).alias("won")
    )
    lift = reached.join(comparison_groups(people), ["day", "level"]).groupBy("journey_name").agg(
        F.sum("n").alias("recipients"), F.sum("won").alias("converted"), F.sum(F.col("n") * F.col("share")).alias("expected")
    )
    return lift.withColumn("lift_pct", (F.col("converted") - F.col("expected")) / F.col("recipients") * 100)


def campaign_lift_job(spark: SparkSession, path: str) -> DataFrame:
    return campaign_lift(open_tables(spark, path), report_location(spark, path, "campaign_lift_standings"))
