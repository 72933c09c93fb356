"""How many different people took an advance or got a message in any span of days.

People can't be added up over days. So the store keeps a DataSketches HLL
sketch of each day's people instead of a number: sketches of several days
unite into that of all of them. A span is answered from its days' sketches,
however many advances and messages lie behind them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.functions.columns import day_number, recipient_id
from paylens.operators.dimensions import with_segment
from paylens.operators.filters import paid_advances
from paylens.sources.reports import publish_table, report_location
from paylens.sources.tables import Tables, open_tables

#: A sketch has 2^14 buckets: its standard error is 0.8%, and small counts are nearly exact.
LG_BUCKETS = 14
EVERYBODY = "(all)"


def daily_people(t: Tables) -> DataFrame:
    """The store: per ``measure``, ``part`` and ``day`` the ``people`` as a sketch.

    ``advance`` has users of paid advances by segment, ``message`` has
    recipients of all messages by channel.
    """
    advances = with_segment(paid_advances(t, None, ("user_id", "company_id", "created_at")), t, "txn")
    rows = advances.select(
        F.lit("advance").alias("measure"), F.col("segment").alias("part"), F.to_date("created_at").alias("day"), "user_id"
    ).union(t.touches.select(F.lit("message"), "channel", F.to_date("sent_at"), recipient_id("user_id")))
    # One row per person and day goes into the sketches.
    rows = rows.filter("user_id IS NOT NULL").distinct()
    return rows.groupBy("measure", "part", "day").agg(F.hll_sketch_agg("user_id", LG_BUCKETS).alias("people"))


def _with_everybody(store: DataFrame) -> DataFrame:
    everybody = store.groupBy("measure", "day").agg(F.hll_union_agg("people").alias("people"))
    return store.unionByName(everybody.withColumn("part", F.lit(EVERYBODY)))


def people_between(store: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per ``measure`` and ``part``, the ``users`` of a span of days, both included; from the store alone."""
    span = store.filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return _with_everybody(span).groupBy("measure", "part").agg(
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("users")
    )


def period_user_counts(store: DataFrame, first: date, last: date, spans: tuple[int, ...]) -> DataFrame:
    """``people_between`` for every span of so many ``days`` that ends on a day from ``first`` to ``last``.

    Spans without anybody have no row.
    """
    rows = _with_everybody(store).withColumn("asked", F.lit(False))
    every_day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    asked = rows.select("measure", "part").distinct().select("measure", "part", every_day, F.lit(True).alias("asked"))
    rows = rows.unionByName(asked, allowMissingColumns=True).withColumn("number", day_number("day"))
    by_day = Window.partitionBy("measure", "part").orderBy("number")
    united = [F.hll_union_agg("people").over(by_day.rangeBetween(1 - days, 0)) for days in spans]
    counts = F.array(*[F.struct(F.lit(days).alias("days"), F.hll_sketch_estimate(u).alias("users")) for days, u in zip(spans, united)])
    rows = rows.select("measure", "part", F.col("day").alias("last_day"), "asked", counts.alias("counts")).filter("asked")
    return rows.select("measure", "part", "last_day", F.inline("counts")).filter("users > 0")


def period_user_counts_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    store = publish_table(daily_people(t), report_location(spark, path, "daily_people"))
    dates = t.settings.dates
    return period_user_counts(store, dates.counts_from, dates.counts_to, dates.count_spans)
