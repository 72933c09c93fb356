"""How much will each employer's people have been paid by the end of the month?"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.periods import add_months, month_start
from paylens.operators.filters import paid_advances
from paylens.sources.tables import Tables, open_tables, ts_literal

#: Earlier months whose endings are learned from.
LEARNED_MONTHS = 3
#: Volume a day this month, in the 30 days before it, and in the 60 before those, for the days still to come.
PACES = ("this_month", "month_before", "earlier")


def known_by(advances: DataFrame, as_of: date) -> DataFrame:
    """Per employer, what was known when ``as_of`` began, and ``rest``: what its month's total came to beyond that.

    Advances that had happened but not yet landed were unknown then.
    """
    start, following = month_start(as_of), add_months(month_start(as_of), 1)
    ahead = (following - as_of).days
    amount = F.coalesce("amount", F.lit(0))
    known = (F.col("created_at") < ts_literal(as_of)) & (F.col("loaded_at") < ts_literal(as_of))

    def volume(first: date, end: date):
        inside = (F.col("created_at") >= ts_literal(first)) & (F.col("created_at") < ts_literal(end))
        return F.sum(F.when(inside & known, amount).otherwise(0))

    def pace(first: date, end: date):
        return volume(first, end).cast("double") * ahead / max(1, (end - first).days)

    month, quarter = start - timedelta(days=30), start - timedelta(days=90)
    of_month = (F.col("created_at") >= ts_literal(start)) & (F.col("created_at") < ts_literal(following))
    return advances.groupBy("company_id").agg(
        F.max(known).alias("known"),
        volume(start, as_of).cast("decimal(28,2)").alias("so_far"),
        pace(start, as_of).alias("this_month"),
        pace(month, start).alias("month_before"),
        pace(quarter, month).alias("earlier"),
        F.sum(F.when(of_month & ~known, amount).otherwise(0)).cast("double").alias("rest"),
    ).filter("known").drop("known")


def month_end_projection(t: Tables, as_of: date) -> DataFrame:
    """``company_id``, ``so_far`` and ``projected``: paid volume of the month of ``as_of``, before that day and in all.

    What is still to come is a weighted sum of the employer's recent paces.
    The weights are learned from how earlier months went on after the same
    day, and fitted on sums over the cluster. Large employers vary more, so
    they count less than their size. Without earlier months the pace of this
    one goes on. Nothing created or landed from ``as_of`` on is read.
    """
    now = ts_literal(as_of)
    landed = (F.col("created_at") < now) & (F.col("loaded_at") < now) & F.col("company_id").isNotNull()
    advances = paid_advances(t, landed, ("company_id", "created_at", "loaded_at", "amount"))
    size = sum(F.col(c) for c in PACES)
    vectors = VectorAssembler(inputCols=list(PACES), outputCol="paces")
    past = [known_by(advances, add_months(as_of, -n)) for n in range(1, LEARNED_MONTHS + 1)]
    examples = past[0].unionByName(past[1]).unionByName(past[2]).filter(size > 0).withColumn("weight", 1 / F.sqrt(size))
    current = vectors.transform(known_by(advances, as_of))
    if examples.isEmpty():
        coming = F.col("this_month")
    else:
        fit = LinearRegression(featuresCol="paces", labelCol="rest", weightCol="weight", fitIntercept=False, solver="normal", regParam=1e-6)
        current = fit.fit(vectors.transform(examples)).transform(current)
        coming = F.greatest("prediction", F.lit(0.0))
    return current.select("company_id", "so_far", (F.col("so_far").cast("double") + coming).alias("projected"))


def month_end_projection_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return month_end_projection(t, t.settings.dates.projection_as_of)
