"""Which earlier customers will take a paid advance in the coming month.

A logistic regression learns from past months: what was known of each user
when a month began, and whether they took an advance in it. Everything is
counted per user and month first, so one pass over advances and messages
serves all months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import flag, recipient_id, spread
from paylens.functions.periods import add_months
from paylens.operators.filters import paid_advances
from paylens.sources.reports import new_version, publish_version, report_json_export, report_location, stage_table
from paylens.sources.tables import Tables, open_tables, ts_literal

#: Months whose outcomes are learned from.
LEARNED_MONTHS = 6
#: Counts of the last so many months are told apart.
SPANS = (1, 3, 6, 12)
FEATURES = [*(f"advances_{n}" for n in SPANS), *(f"messages_{n}" for n in (1, 3)), "opened_3", "active_months", "recency", "history", "tenure", "rate"]


def monthly_behaviour(t: Tables, before: date) -> DataFrame:
    """Per user and month, paid advances and messages received, all before a day."""
    end = ts_literal(before)
    advances = paid_advances(t, F.col("created_at") < end, ("user_id", "created_at")).filter("user_id IS NOT NULL")
    advances = advances.groupBy("user_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("advances"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    messages = t.touches.filter(F.col("sent_at") < end).select("touch_id", "sent_at", "is_opened", recipient_id("user_id").alias("user_id"))
    messages = spread(messages.filter("user_id IS NOT NULL"), "touch_id").distinct().groupBy("user_id", F.trunc("sent_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(flag("is_opened"), 1)).alias("opened")
    )
    return advances.unionByName(messages, allowMissingColumns=True)


def known_at(t: Tables, behaviour: DataFrame, months: list[date]) -> DataFrame:
    """What was known of each earlier customer at the start of each of ``months``, and ``label``: an advance in it.

    Only rows of earlier months count for the features.
    """
    starts = F.array(*[F.lit(m) for m in months])
    rows = spread(behaviour, "user_id").withColumn("at", F.explode(F.filter(starts, lambda m: m >= F.col("month"))))
    age = F.months_between("at", "month")
    past = age > 0

    def count(column: str, span: int):
        return F.coalesce(F.sum(F.when(past & (age <= span), F.col(column))), F.lit(0))

    users = rows.groupBy("user_id", "at").agg(
        *[count("advances", n).alias(f"advances_{n}") for n in SPANS],
        *[count("messages", n).alias(f"messages_{n}") for n in (1, 3)],
        count("opened", 3).alias("opened_3"),
        F.count(F.when(past, F.col("advances"))).alias("active_months"),
        F.sum(F.when(past, F.col("advances"))).alias("all"),
        F.min(F.when(past, F.col("first"))).alias("first"),
        F.max(F.when(past, F.col("last"))).alias("last"),
        F.max((age == 0) & F.col("advances").isNotNull()).cast("double").alias("label"),
    ).filter("first IS NOT NULL")
    opened = t.app_users.groupBy("user_id").agg(F.min("opened_at").alias("opened_at"))
    users = users.join(opened, "user_id", "left")
    since = F.when(F.col("opened_at") < F.col("at"), F.col("opened_at"))
    users = users.withColumn("history", F.datediff("at", "first")).withColumn("recency", F.datediff("at", "last"))
    users = users.withColumn("tenure", F.datediff("at", F.coalesce(since, "first"))).withColumn("rate", 30 * F.col("all") / F.col("history"))
    return users.select("user_id", "at", "label", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def fit_propensity(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="counts")
    scaler = StandardScaler(inputCol="counts", outputCol="features")
    return Pipeline(stages=[assembler, scaler, LogisticRegression(regParam=0.001, maxIter=100)]).fit(examples)


def scored(model: PipelineModel, users: DataFrame) -> DataFrame:
    return model.transform(users).withColumn("score", vector_to_array("probability")[1])


def advance_propensity(t: Tables, as_of: date, out_dir: str) -> DataFrame:
    """``user_id`` and ``score``: each earlier customer's probability of a paid advance in the month from ``as_of``.

    The model is stored as a new version under ``out_dir``. Its quality is
    written beside it: that of the same model fitted without the last full
    month, judged on that month. Nothing that happened from ``as_of`` on is read.
    """
    out_dir = out_dir.rstrip("/")
    months = [add_months(as_of, -n) for n in range(LEARNED_MONTHS, -1, -1)]
    known = stage_table(known_at(t, monthly_behaviour(t, as_of), months), f"{out_dir}_known")
    learned, last = known.filter(F.col("at") < F.lit(as_of)), months[-2]
    coming = known.filter(F.col("at") == F.lit(as_of))
    outcomes = {(r["at"] == last, r["label"]) for r in learned.select("at", "label").distinct().collect()}
    if len({label for _, label in outcomes}) < 2:  # nothing to tell apart: everybody gets the share seen
        share = learned.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return coming.select("user_id", F.lit(share).alias("score"))
    if all({(is_last, 0.0), (is_last, 1.0)} <= outcomes for is_last in (True, False)):
        judged = scored(fit_propensity(learned.filter(F.col("at") < F.lit(last))), learned.filter(F.col("at") == F.lit(last)))
        area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(judged)
        quality = judged.agg(F.count(F.lit(1)).alias("users"), F.avg("label").alias("share"), F.avg("score").alias("mean_score"))
        report_json_export(quality.withColumn("area_under_roc", F.lit(area)), {"month": last}, f"{out_dir}_quality")
    model, version = fit_propensity(learned), new_version(out_dir)
    model.write().save(version)
    publish_version(t.spark, out_dir, version)
    return scored(model, coming).select("user_id", "score")


def advance_propensity_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return advance_propensity(t, t.settings.dates.propensity_as_of, report_location(spark, path, "propensity"))
