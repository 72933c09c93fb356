"""Attribution and acquisition cost: which messages preceded paid advances.

* 24-hour conversion: a message converts when its recipient has a paid
  advance in ``(sent_at, sent_at + 24h]``. Conversion flags come from
  ``count_in_range``, which counts matches per message without forming
  message x advance pairs, so a heavily messaged account costs no more
  than its rows.
* 7-day last touch: each advance event (user, instant) takes the latest
  campaign message in ``(created_at - 7d, created_at]`` through
  ``asof_latest``; paths take the latest message per channel the same way.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.functions.columns import day_number, percent_change, round_half_up, safe_ratio
from paylens.functions.periods import add_months, month_start, time_range
from paylens.operators.dimensions import bounded_broadcast, with_segment
from paylens.operators.filters import active_members, advance_events, first_paid_time, paid_advances, scope_touches
from paylens.operators.intervals import as_micros, asof_latest, count_in_range, count_so_far, interval_pairs, micros
from paylens.sources.reports import month_partition_upsert, report_json_export, report_location
from paylens.sources.tables import Tables, open_tables, ts_literal

MICROS_PER_DAY = 86_400_000_000


def _month_window(as_of: date) -> tuple[Column, Column]:
    """From the first of the month up to (not including) the as-of day."""
    return time_range("sent_at", month_start(as_of), as_of), time_range("created_at", month_start(as_of), as_of)


def converting_touches(touches: DataFrame, advances: DataFrame, window: timedelta) -> DataFrame:
    """Add ``conversions``: paid advances of the recipient in ``(sent_at, sent_at + window]``."""
    targets = advances.select(F.col("user_id").alias("user"), "created_at")
    return count_in_range(
        touches, targets, ["user"], micros("sent_at"), micros("created_at"),
        1, as_micros(window), MICROS_PER_DAY, "conversions",
    )


def converting_advances(advances: DataFrame, touches: DataFrame, window: timedelta) -> DataFrame:
    """Add ``touches_before``: messages of the user in ``[created_at - window, created_at)``."""
    targets = touches.select(F.col("user").alias("user_id"), "sent_at")
    return count_in_range(
        advances, targets, ["user_id"], micros("created_at"), micros("sent_at"),
        -as_micros(window), -1, MICROS_PER_DAY, "touches_before",
    )


def channel_conversion(t: Tables, as_of: date) -> DataFrame:
    """Per channel this month: sent, delivered, users converted within 24 h, rate."""
    touch_window, adv_window = _month_window(as_of)
    touches = scope_touches(t, touch_window, ("user", "channel", "sent_at", "is_delivered"))
    adv = paid_advances(t, adv_window, ("user_id", "created_at"))
    flagged = converting_touches(touches, adv, t.settings.campaign.conversion_window)
    out = flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered"),
        F.countDistinct(F.when(F.col("conversions") > 0, F.col("user"))).alias("converted"),
    )
    return out.withColumn("rate_pct", round_half_up(safe_ratio(F.col("converted") * 100, "sent"), 2))


def segment_conversion(t: Tables, as_of: date) -> DataFrame:
    """Per segment of active employees: reached, converted, rate, converted volume and ticket.

    Employees take the segment of their company's own group; pension
    companies drop out. Each converting advance counts once per segment.
    """
    touch_window, adv_window = _month_window(as_of)
    window = t.settings.campaign.conversion_window
    touches = scope_touches(t, touch_window, ("user", "sent_at")).filter(F.col("user").isNotNull())
    adv = paid_advances(t, adv_window, ("user_id", "created_at", "amount")).filter(F.col("user_id").isNotNull())
    members = with_segment(active_members(t.members, with_account=True), t, "own")
    user_segments = members.filter(F.col("segment").isNotNull()).select("user_id", "segment").distinct()

    reached = touches.select(F.col("user").alias("user_id")).distinct()
    converted = (
        converting_touches(touches, adv, window).filter(F.col("conversions") > 0)
        .select(F.col("user").alias("user_id")).distinct()
    )
    conv_adv = converting_advances(adv, touches, window).filter(F.col("touches_before") > 0)
    # One row per user before meeting the segments: volume and advance count.
    conv_adv = conv_adv.groupBy("user_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))

    r = user_segments.join(reached, "user_id").groupBy("segment").agg(F.count(F.lit(1)).alias("reached"))
    c = user_segments.join(converted, "user_id").groupBy("segment").agg(F.count(F.lit(1)).alias("converted"))
    v = user_segments.join(conv_adv, "user_id").groupBy("segment").agg(
        F.sum("amount").alias("volume"), F.sum("n").alias("_n")
    )
    out = r.join(c, "segment", "left").join(v, "segment", "left")
    return out.select(
        "segment",
        "reached",
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        round_half_up(safe_ratio(F.coalesce("converted", F.lit(0)) * 100, "reached"), 2).alias("rate_pct"),
        F.coalesce("volume", F.lit(0)).cast("decimal(28,2)").alias("volume"),
        round_half_up(safe_ratio("volume", "_n"), 0).alias("ticket"),
    )


def channel_cac(conversion: DataFrame, prices: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Message cost from unit prices and cost per converted user, per channel.

    Prices match on the trimmed, upper-cased channel; an unpriced channel costs 0.
    """
    p = prices.select(
        F.upper(F.trim("channel")).alias("_key"), F.col("unit_price").cast("double").alias("_price"), "basis"
    )
    joined = conversion.withColumn("_key", F.upper(F.trim("channel"))).join(
        bounded_broadcast(p, max_rows), "_key", "left"
    )
    units = F.when(F.col("basis") == "sent", F.col("sent")).when(F.col("basis") == "delivered", F.col("delivered"))
    cost = F.coalesce(F.col("_price") * units, F.lit(0.0))
    out = joined.withColumn("cost", cost.cast("double"))
    return out.withColumn("cac", safe_ratio("cost", "converted")).drop("_key", "_price", "basis")


def blended_cac(channel_costs: DataFrame) -> DataFrame:
    """One row: total sent, converted and cost, blended cost per user and overall rate."""
    tot = channel_costs.agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
    )
    return tot.select(
        "sent", "converted", "cost",
        safe_ratio("cost", "converted").alias("cac"),
        safe_ratio(F.col("converted") * 100, "sent").alias("rate_pct"),
    )


def _attribution_inputs(t: Tables, start: date, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Advance events from ``start`` to before the as-of day, and the messages that can precede them."""
    look = t.settings.campaign.lookback_window
    adv = paid_advances(t, time_range("created_at", start, as_of), ("user_id", "created_at"))
    events = advance_events(adv)
    lower = ts_literal(start) - F.expr(f"INTERVAL {look.days} DAYS")
    window = (F.col("sent_at") > lower) & (F.col("sent_at") < ts_literal(as_of))
    touches = scope_touches(t, window, ("user", "channel", "sent_at")).filter(F.col("user").isNotNull())
    return events, touches.withColumnRenamed("user", "user_id")


def last_touches(events: DataFrame, touches: DataFrame, lookback: timedelta, keep_all: bool = False) -> DataFrame:
    """Each event's latest message in the look-back window (ties: channel, then id).

    Events without a message drop out, or get NULLs with ``keep_all``.
    """
    return asof_latest(
        events, touches, ["user_id"], "created_at", "sent_at", lookback,
        ["touch_id", "channel"], [("channel", True), ("touch_id", True)], keep_all,
    )


def last_touch_attribution(t: Tables, start: date, as_of: date) -> DataFrame:
    """Per month, last channel and first-or-repeat kind: distinct users."""
    events, touches = _attribution_inputs(t, start, as_of)
    last = last_touches(events, touches, t.settings.campaign.lookback_window)
    # Events reduce to one row per (user, month, channel) before meeting the
    # first-advance times. Events are distinct instants and none precedes
    # the user's first advance, so only the earliest can be "first" and
    # the group has "repeat" events whenever it has any other.
    per = last.groupBy("user_id", F.date_format("created_at", "yyyy-MM").alias("month"), "channel").agg(
        F.min("created_at").alias("earliest"), F.count(F.lit(1)).alias("n")
    )
    per = per.join(first_paid_time(t), "user_id", "left")
    first = F.coalesce(F.col("earliest") == F.col("first_at"), F.lit(False))
    kinds = F.array(F.when(first, "first"), F.when(F.col("n") > first.cast("int"), "repeat"))
    rows = per.select("month", "channel", F.explode(kinds).alias("kind")).filter(F.col("kind").isNotNull())
    return rows.groupBy("month", "channel", "kind").agg(F.count(F.lit(1)).alias("users"))


def conversion_paths(t: Tables, start: date, as_of: date) -> DataFrame:
    """Per advance event: distinct channels of the prior 7 days, the last one and the path.

    The latest message per (event, channel) comes from ``asof_latest`` keyed
    by user and channel, so an event meets at most one row per channel.
    """
    events, touches = _attribution_inputs(t, start, as_of)
    lookback = t.settings.campaign.lookback_window
    # Each event meets the channels its user was messaged on in its own
    # look-back bucket or the one before, which hold every message of its
    # window; the bucket in the key spreads a heavily messaged account.
    width = max(1, lookback.days + (1 if lookback.seconds or lookback.microseconds else 0))
    sent_bucket = F.floor(day_number("sent_at") / F.lit(width))
    channels = touches.select(
        "user_id", "channel", F.explode(F.array(sent_bucket, sent_bucket + 1)).alias("_wk")
    ).distinct()
    events = events.withColumn("_wk", F.floor(day_number("created_at") / F.lit(width)))
    per_channel = asof_latest(
        events.join(channels, ["user_id", "_wk"]).drop("_wk"), touches, ["user_id", "channel"],
        "created_at", "sent_at", lookback, [], [],
    )
    entry = F.struct(
        (-micros("sent_at")).alias("k"), F.col("channel").isNull().alias("n"), F.col("channel").alias("c")
    )
    grouped = per_channel.groupBy("user_id", "created_at").agg(
        F.count("channel").alias("n_channels"), F.array_sort(F.collect_list(entry)).alias("_s")
    )
    named = F.filter("_s", lambda x: x["c"].isNotNull())
    return grouped.select(
        "user_id",
        "created_at",
        F.date_format("created_at", "yyyy-MM").alias("month"),
        "n_channels",
        F.col("_s")[0]["c"].alias("last_channel"),
        F.array_join(F.transform(named, lambda x: x["c"]), "+").alias("path"),
    )


def channel_mix(paths: DataFrame) -> DataFrame:
    return paths.groupBy("month", "n_channels").agg(
        F.count(F.lit(1)).alias("conversions"), F.countDistinct("user_id").alias("users")
    )


def last_channel_summary(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("last_channel").isNotNull()).groupBy("month", "last_channel").agg(
        F.count(F.lit(1)).alias("conversions"), F.countDistinct("user_id").alias("users")
    )


def top_channel_paths(paths: DataFrame, k: int) -> DataFrame:
    """Per month the ``k`` paths with most conversions (ties: path ascending)."""
    agg = paths.filter(F.col("path") != "").groupBy("month", "path").agg(
        F.count(F.lit(1)).alias("conversions"), F.countDistinct("user_id").alias("users")
    )
    w = Window.partitionBy("month").orderBy(F.col("conversions").desc(), F.col("path"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "path", "conversions", "users")


def path_breakdowns(paths: DataFrame, k: int) -> DataFrame:
    """The three path breakdowns stacked as ``(dim, month, key, conversions, users)``.

    ``dim`` is ``channels`` (key: number of channels), ``last_channel``
    (key: the last channel; events without one drop) or ``path`` (key: one
    of the month's ``k`` paths with most conversions, ties by path; empty
    paths drop). All three come from one grouping-sets aggregate, so the
    paths are computed once; the dropped rows are whole groups, so they
    drop after aggregating.
    """
    n = F.col("n_channels").cast("string")
    sets = paths.select("month", "user_id", n.alias("n_channels"), "last_channel", "path").groupingSets(
        [["month", "n_channels"], ["month", "last_channel"], ["month", "path"]],
        "month", "n_channels", "last_channel", "path",
    ).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("user_id").alias("users"),
        F.grouping("n_channels").alias("_gn"),
        F.grouping("last_channel").alias("_gl"),
    )
    dim = F.when(F.col("_gn") == 0, "channels").when(F.col("_gl") == 0, "last_channel").otherwise("path")
    key = F.when(F.col("_gn") == 0, F.col("n_channels")).when(F.col("_gl") == 0, F.col("last_channel")).otherwise(
        F.col("path")
    )
    rows = sets.select(dim.alias("dim"), "month", key.alias("key"), "conversions", "users")
    rows = rows.filter(
        (F.col("dim") == "channels")
        | ((F.col("dim") == "last_channel") & F.col("key").isNotNull())
        | ((F.col("dim") == "path") & (F.col("key") != ""))
    )
    rank = F.row_number().over(Window.partitionBy("dim", "month").orderBy(F.col("conversions").desc(), "key"))
    ranked = rows.withColumn("_rank", F.when(F.col("dim") == "path", rank))
    return ranked.filter(F.col("_rank").isNull() | (F.col("_rank") <= k)).drop("_rank")


def touch_conversion_pairs(t: Tables) -> DataFrame:
    """Every (message, paid advance) of one user with the advance in the next 24 hours."""
    touches = scope_touches(t).filter(F.col("user").isNotNull()).withColumnRenamed("user", "user_id")
    adv = paid_advances(t, None, ("user_id", "created_at", "amount")).filter(F.col("user_id").isNotNull())
    pairs = interval_pairs(adv, touches, "user_id", "created_at", "sent_at", -t.settings.campaign.conversion_window,
                           timedelta(0), include_start=True, include_end=False)
    return pairs.select("touch_id", "txn_id", "user_id", "channel", "sent_at", "created_at", "amount")


def lookback_touch_pairs(t: Tables) -> DataFrame:
    """Every (paid advance, message) of one user with the message in the 7 days up to it, ranked.

    Messages are numbered per user in time order, and each advance knows how
    many came up to it. A pair's rank is the difference, so the pairs, which
    far outnumber both tables, are neither moved nor sorted.
    """
    touches = scope_touches(t).filter(F.col("user").isNotNull()).withColumnRenamed("user", "user_id")
    adv = paid_advances(t, None, ("user_id", "created_at")).filter(F.col("user_id").isNotNull())
    events = touches.select("user_id", F.col("sent_at").alias("at"), F.lit(False).alias("paid"), "channel",
                            F.col("touch_id").alias("id"))
    events = events.unionByName(adv.select("user_id", F.col("created_at").alias("at"), F.lit(True).alias("paid"),
                                           F.lit(None).cast("string").alias("channel"), F.col("txn_id").alias("id")))
    # The newest message ranks first: of one instant, the first channel and id come last. Advances follow messages.
    order = [F.col("paid"), F.col("channel").desc_nulls_first(), F.col("id").desc()]
    numbered = count_so_far(events, "user_id", "at", ~F.col("paid"), order, "n")
    adv = numbered.filter("paid").select("user_id", F.col("id").alias("txn_id"), F.col("at").alias("created_at"),
                                         F.col("n").alias("n_touches"))
    touches = numbered.filter("NOT paid").select("user_id", F.col("id").alias("touch_id"), F.col("at").alias("sent_at"),
                                                 "channel", F.col("n").alias("place"))
    look = t.settings.campaign.lookback_window
    pairs = interval_pairs(adv, touches, "user_id", "created_at", "sent_at", -look, timedelta(0))
    rank = (F.col("n_touches") - F.col("place") + F.lit(1)).cast("int")
    return pairs.select("txn_id", "touch_id", "user_id", "created_at", "sent_at", "channel", rank.alias("rank"))


def asof_last_touch(t: Tables) -> DataFrame:
    """Per paid-advance event over all history, its latest message of the prior 7 days."""
    adv = paid_advances(t, None, ("user_id", "created_at"))
    touches = scope_touches(t).filter(F.col("user").isNotNull()).withColumnRenamed("user", "user_id")
    last = last_touches(advance_events(adv), touches, t.settings.campaign.lookback_window)
    return last.select("user_id", "created_at", "touch_id", "sent_at", "channel")


def attribution_history_upsert(t: Tables, start: date, as_of: date, store: str) -> DataFrame:
    """Merge the monthly attribution into stored history; recomputed months replace stored ones."""
    rows = last_touch_attribution(t, start, as_of).select("month", "channel", "kind", "users")
    return month_partition_upsert(rows, store)


def channel_cost(t: Tables, as_of: date) -> DataFrame:
    conv = channel_conversion(t, as_of)
    return channel_cac(conv, t.prices).select(
        "channel", "sent", "delivered", "converted", "rate_pct", "cost", "cac"
    )


def channel_segment_cac(t: Tables, as_of: date) -> DataFrame:
    """Per channel and employee segment this month: messages, converted users, cost and cost per user.

    Messages and conversions are judged as in ``channel_conversion``. A
    recipient's segment comes from their active employments under the
    employer's own group rule (as in ``segment_conversion``); a recipient
    in two segments counts in both, so segment costs may add up to more
    than the channel's. Recipients with no segment (or no parsable id)
    are ``unsegmented``. Messages reduce to one row per (user, channel)
    before meeting the segments.
    """
    touch_window, adv_window = _month_window(as_of)
    touches = scope_touches(t, touch_window, ("user", "channel", "sent_at", "is_delivered"))
    adv = paid_advances(t, adv_window, ("user_id", "created_at"))
    flagged = converting_touches(touches, adv, t.settings.campaign.conversion_window)
    per_user = flagged.groupBy("user", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("d"),
        F.max(F.col("conversions") > 0).alias("conv"),
    )
    members = with_segment(active_members(t.members, with_account=True), t, "own")
    segments = members.filter(F.col("segment").isNotNull()).select(F.col("user_id").alias("user"), "segment").distinct()
    rows = per_user.join(segments, "user", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("unsegmented"))
    )
    conv = rows.groupBy("channel", "segment").agg(
        F.sum("n").alias("sent"),
        F.sum("d").alias("delivered"),
        F.count(F.when(F.col("conv") & F.col("user").isNotNull(), 1)).alias("converted"),
    )
    conv = conv.withColumn("rate_pct", round_half_up(safe_ratio(F.col("converted") * 100, "sent"), 2))
    return channel_cac(conv, t.prices).select(
        "channel", "segment", "sent", "delivered", "converted", "rate_pct", "cost", "cac"
    )


def channel_conversion_trend(t: Tables, as_of: date, months: int) -> DataFrame:
    """Per month and channel over the last ``months`` months: conversion, cost and its change.

    Each month is judged the way ``channel_conversion`` judges the current
    one: messages and advances of that month only (the current month up to
    before the as-of day), a message converting when its recipient has a
    paid advance of the same month in the next 24 hours. All months come
    from one scan of each table; the month is part of the matching key, so
    a message never meets an advance of another month. ``cac_change_pct``
    compares each month's cost per converted user with the month before, and
    is NULL where the channel sent nothing in that month.
    """
    first = add_months(month_start(as_of), -(months - 1))
    month = F.date_format("sent_at", "yyyy-MM")
    touches = scope_touches(t, time_range("sent_at", first, as_of), ("user", "channel", "sent_at", "is_delivered"))
    touches = touches.withColumn("month", month)
    adv = paid_advances(t, time_range("created_at", first, as_of), ("user_id", "created_at"))
    targets = adv.select(
        F.col("user_id").alias("user"), F.date_format("created_at", "yyyy-MM").alias("month"), "created_at"
    )
    flagged = count_in_range(
        touches, targets, ["user", "month"], micros("sent_at"), micros("created_at"),
        1, as_micros(t.settings.campaign.conversion_window), MICROS_PER_DAY, "conversions",
    )
    conv = flagged.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered"),
        F.countDistinct(F.when(F.col("conversions") > 0, F.col("user"))).alias("converted"),
    )
    conv = conv.withColumn("rate_pct", round_half_up(safe_ratio(F.col("converted") * 100, "sent"), 2))
    priced = channel_cac(conv, t.prices)
    by_month = Window.partitionBy("channel").orderBy("month")
    follows = F.add_months(F.to_date(F.lag("month").over(by_month), "yyyy-MM"), 1) == F.to_date("month", "yyyy-MM")
    before = F.when(follows, F.lag("cac").over(by_month))
    return priced.select(
        "month", "channel", "sent", "delivered", "converted", "rate_pct", "cost", "cac",
        percent_change(F.col("cac"), before).alias("cac_change_pct"),
    )


def channel_cost_refresh(t: Tables, as_of: date, out_dir: str) -> DataFrame:
    """Per-channel conversion and cost this month, published as a JSON report."""
    rows = channel_cost(t, as_of)
    return report_json_export(rows, {"as_of": as_of}, out_dir).select(*rows.columns)


# Jobs over a folder of source tables, on the standard report dates.

def channel_conversion_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return channel_conversion(t, t.settings.dates.as_of)


def segment_conversion_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return segment_conversion(t, t.settings.dates.as_of)


def channel_cac_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return channel_cac(channel_conversion(t, t.settings.dates.as_of), t.prices).select(
        "channel", "sent", "delivered", "converted", "cost", "cac"
    )


def blended_cac_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return blended_cac(channel_cac(channel_conversion(t, t.settings.dates.as_of), t.prices))


def last_touch_attribution_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    return last_touch_attribution(t, d.attribution_start, d.as_of)


def conversion_paths_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    return conversion_paths(t, d.attribution_start, d.as_of)


def channel_mix_job(spark: SparkSession, path: str) -> DataFrame:
    return channel_mix(conversion_paths_job(spark, path))


def last_channel_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return last_channel_summary(conversion_paths_job(spark, path))


def top_channel_paths_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    return top_channel_paths(conversion_paths(t, d.attribution_start, d.as_of), t.settings.campaign.top_paths)


def path_breakdowns_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    return path_breakdowns(conversion_paths(t, d.attribution_start, d.as_of), t.settings.campaign.top_paths)


def touch_conversion_pairs_job(spark: SparkSession, path: str) -> DataFrame:
    return touch_conversion_pairs(open_tables(spark, path))


def lookback_touch_pairs_job(spark: SparkSession, path: str) -> DataFrame:
    return lookback_touch_pairs(open_tables(spark, path))


def asof_last_touch_job(spark: SparkSession, path: str) -> DataFrame:
    return asof_last_touch(open_tables(spark, path))


def attribution_history_upsert_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    store = report_location(spark, path, "attribution_history")
    return attribution_history_upsert(t, d.attribution_start, d.as_of, store)


def channel_cost_refresh_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return channel_cost_refresh(t, t.settings.dates.as_of, report_location(spark, path, "channel_cost"))


def channel_conversion_trend_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return channel_conversion_trend(t, t.settings.dates.as_of, t.settings.dates.trend_months)


def channel_segment_cac_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return channel_segment_cac(t, t.settings.dates.as_of)
