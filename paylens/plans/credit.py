"""Credit for paid advances shared among all channels on the way there.

A user's messages form paths that end with an advance or without one. Seen
as a Markov chain over channels, a channel's effect is the share of
conversions that would be lost without it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.functions.columns import safe_ratio
from paylens.operators.filters import advance_events, paid_advances, scope_touches
from paylens.operators.intervals import as_micros, asof_latest, micros
from paylens.sources.tables import Tables, open_tables


def path_steps(t: Tables) -> DataFrame:
    """How often (``n``) paths go from a ``channel`` to ``next``, and what became of the path there.

    ``ended`` is ``converted``, ``lost`` or null, where the path goes on to
    ``next``. After an end, ``next`` begins the user's next path. A null
    ``channel`` stands before a user's first message. There are at most a
    few rows for each pair of channels.

    The message after each one is found within its day or is the first of
    the user's next day with any, so no task holds all messages of a user.
    """
    window = t.settings.campaign.lookback_window
    touches = scope_touches(t).withColumn("channel", F.upper(F.trim("channel"))).filter("user IS NOT NULL AND channel IS NOT NULL")
    advances = advance_events(paid_advances(t, None, ("user_id", "created_at"))).withColumnRenamed("user_id", "user")
    latest_first = [("channel", False), ("touch_id", False)]
    won = asof_latest(advances, touches, ["user"], "created_at", "sent_at", window, ["touch_id"], latest_first)
    won = won.select("touch_id", F.lit(True).alias("converted")).distinct()

    place = F.struct("sent_at", "channel", "touch_id")
    dated = touches.select("user", F.to_date("sent_at").alias("day"), place.alias("this"))
    days = dated.groupBy("user", "day").agg(F.min("this").alias("first"))
    by_day = Window.partitionBy("user").orderBy("day")
    days = days.withColumn("later", F.lead("first").over(by_day)).withColumn("opens", F.lag("day").over(by_day).isNull())
    in_day = F.lead("this").over(Window.partitionBy("user", "day").orderBy("this"))
    rows = dated.withColumn("following", in_day).join(days.select("user", "day", "later"), ["user", "day"])
    rows = rows.select("this.*", F.coalesce("following", "later").alias("following")).join(won, "touch_id", "left")
    stops = F.col("following").isNull() | (micros("following.sent_at") - micros("sent_at") >= as_micros(window))
    ended = F.when(F.col("converted"), "converted").when(stops, "lost")
    steps = rows.select("channel", F.col("following.channel").alias("next"), ended.alias("ended"))
    opening = days.filter("opens").select(F.lit(None).cast("string").alias("channel"), F.col("first.channel").alias("next"), F.lit("lost").alias("ended"))
    return steps.unionByName(opening).groupBy("channel", "next", "ended").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(starts: np.ndarray, moves: np.ndarray, converted: np.ndarray) -> np.ndarray:
    """Per channel, the share of conversions lost if every step into it led nowhere.

    ``starts`` and ``converted`` hold each channel's probability of beginning
    a path and of converting next, ``moves`` those of a step to each other.
    """

    def reached(without: int | None = None) -> float:
        kept = np.arange(len(starts)) != (-1 if without is None else without)
        return float(starts * kept @ np.linalg.solve(np.eye(len(starts)) - moves * kept, converted))

    everything = reached() if len(starts) else 0.0
    return np.array([1 - reached(k) / everything if everything > 0 else 0.0 for k in range(len(starts))])


def multi_touch_credit(t: Tables) -> DataFrame:
    """Per channel: its messages, its effect, and its part of all converted paths in proportion to that.

    Only the counts of steps between channels reach the driver.
    """
    steps = Counter({(r.channel, r.next, r.ended): r.n for r in path_steps(t).collect()})
    names = sorted({channel for channel, _, _ in steps if channel is not None})
    at = {name: i for i, name in enumerate(names)}
    touches, starts, converted, moves = np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at)), np.zeros((len(at), len(at)))
    for (channel, following, ended), n in steps.items():
        if channel is not None:
            touches[at[channel]] += n
            converted[at[channel]] += n * (ended == "converted")
        if following is not None and ended is not None:
            starts[at[following]] += n
        elif following is not None:
            moves[at[channel], at[following]] += n
    effects = removal_effects(starts / max(starts.sum(), 1), moves / np.maximum(touches, 1)[:, None], converted / np.maximum(touches, 1))
    rows = [(name, int(n), float(effect)) for name, n, effect in zip(names, touches, effects)]
    out = t.touches.sparkSession.createDataFrame(rows, "channel string, touches long, effect double")
    share = safe_ratio("effect", F.lit(float(effects.sum())))
    return out.withColumn("credit", share * float(converted.sum()))


def multi_touch_credit_job(spark: SparkSession, path: str) -> DataFrame:
    return multi_touch_credit(open_tables(spark, path))
