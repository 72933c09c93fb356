"""Eligibility and usage profile: who can use the product, who does, how often and how much.

"Has a limit" means an enabled, non-resigned credit-limit record. App
activity is read from the daily snapshot a fixed number of days before the
as-of date. Every measure reduces to one row per user (or per document)
before the final counts, so counts of distinct people are sums of flags
and no step multiplies rows by several distinct aggregates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.config import FREQUENCY_BUCKETS, PAYOUT_DESTINATIONS, RECENCY_BUCKETS, VALUE_BUCKETS, Buckets
from paylens.functions.columns import bucket_label, bucket_ordinal, flag, round_half_even, round_half_up, safe_ratio
from paylens.functions.periods import months_back_start, month_start, rolling_year_start, time_range
from paylens.operators.dimensions import with_segment
from paylens.operators.filters import PAID_STATUS, active_members, first_paid_time, paid_advances
from paylens.sources.reports import report_json_export, report_location, stage_table
from paylens.sources.tables import Tables, open_tables

_ADV = ("user_id", "company_id", "created_at", "amount", "destination")


def limited_members(t: Tables) -> DataFrame:
    """``member_id`` of every employment with an enabled, non-resigned limit."""
    cl = t.credit_limits.filter(flag("is_enabled") & F.col("resigned_on").isNull())
    return cl.select("member_id").distinct().withColumn("has_limit", F.lit(True))


def activity_snapshot(t: Tables, as_of: date) -> DataFrame:
    """Per user, the app and general activity flags of the snapshot date."""
    day = as_of - timedelta(days=t.settings.dates.snapshot_lag_days)
    snap = t.activity_daily.filter(F.col("metric_date") == F.lit(day))
    return snap.groupBy("user_id").agg(
        F.max(flag("is_mau_app")).alias("mau_app"), F.max(flag("is_mau_any")).alias("mau_any")
    )


def _month_to_end(as_of: date) -> Column:
    return time_range("created_at", month_start(as_of), as_of + timedelta(days=1))


def employed_members(t: Tables) -> DataFrame:
    """Active employments whose company exists, with their limit flag."""
    companies = t.companies.select("company_id").distinct()
    active = active_members(t.members).join(companies, "company_id", "left_semi")
    return active.join(limited_members(t), "member_id", "left").withColumn("has_limit", flag("has_limit"))


def eligibility_funnel(t: Tables, as_of: date) -> DataFrame:
    """One row of distinct users: all, with and without a limit, active, and transacting.

    A user with two jobs can be both with and without a limit. Transacting
    counts every user with a paid advance this month, employee or not.
    """
    base = employed_members(t).filter(F.col("user_id").isNotNull())
    per_user = base.groupBy("user_id").agg(
        F.max("has_limit").alias("lim"), F.max(~F.col("has_limit")).alias("nolim")
    ).withColumn("member", F.lit(True))
    per_user = per_user.join(activity_snapshot(t, as_of), "user_id", "left")
    txn = paid_advances(t, _month_to_end(as_of), ("user_id",)).filter(F.col("user_id").isNotNull())
    txn_users = txn.select("user_id").distinct().withColumn("txn", F.lit(True))
    users = per_user.join(txn_users, "user_id", "full")
    m = flag("member")

    def count_if(c: Column) -> Column:
        return F.count(F.when(c, 1))

    return users.agg(
        count_if(m).alias("all_users"),
        count_if(m & flag("lim")).alias("with_limit"),
        count_if(m & flag("nolim")).alias("without_limit"),
        count_if(m & flag("mau_app")).alias("mau_app"),
        count_if(m & flag("mau_any")).alias("mau_any"),
        count_if(m & flag("mau_app") & flag("lim")).alias("mau_app_with_limit"),
        count_if(m & flag("mau_any") & flag("lim")).alias("mau_any_with_limit"),
        count_if(flag("txn")).alias("transacting"),
    )


def account_coverage(t: Tables) -> DataFrame:
    """Active employment rows: total, with a linked account and without one."""
    active = active_members(t.members)
    return active.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("user_id").alias("with_account"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("without_account"),
    )


def latest_account_per_document(t: Tables) -> DataFrame:
    """``(document, user_id)``: the latest-opened account (NULL opening last, ties highest id)."""
    best = F.max(F.struct(F.col("opened_at").isNotNull().alias("o"), F.col("opened_at"), F.col("user_id")))
    return (
        t.app_users.filter(F.col("document").isNotNull())
        .groupBy("document")
        .agg(best.alias("_b"))
        .select("document", F.col("_b.user_id").alias("user_id"))
    )


def eligibility_by_segment(t: Tables, as_of: date) -> DataFrame:
    """Per segment: employees, account holders, limit split, activity by limit, transacting."""
    members = with_segment(employed_members(t), t, "member")
    per_doc = members.groupBy("segment", "document").agg(F.max("has_limit").alias("lim"))
    per_doc = per_doc.join(latest_account_per_document(t), "document", "left")
    per_doc = per_doc.join(activity_snapshot(t, as_of).select("user_id", "mau_any"), "user_id", "left")
    has_user = F.col("user_id").isNotNull()
    mau = flag("mau_any")
    stages = per_doc.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(has_user, 1)).alias("users"),
        F.count(F.when(has_user & F.col("lim"), 1)).alias("with_limit"),
        F.count(F.when(has_user & ~F.col("lim"), 1)).alias("without_limit"),
        F.count(F.when(has_user & F.col("lim") & mau, 1)).alias("mau_with_limit"),
        F.count(F.when(has_user & ~F.col("lim") & mau, 1)).alias("mau_without_limit"),
    )
    txn = paid_advances(t, _month_to_end(as_of), ("user_id", "company_id")).filter(F.col("user_id").isNotNull())
    transacting = with_segment(txn, t, "member").groupBy("segment").agg(
        F.countDistinct("user_id").alias("transacting")
    )
    out = stages.join(transacting, "segment", "full")
    counts = ["members", "users", "with_limit", "without_limit", "mau_with_limit", "mau_without_limit", "transacting"]
    out = out.select("segment", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("no_account", F.col("members") - F.col("users")).select(
        "segment", "members", "users", "no_account", *counts[2:]
    )


def _pct(num: str, den: str) -> Column:
    return round_half_even(safe_ratio(F.col(num) * 100, den, None)).cast("bigint")


def eligibility_rates(t: Tables, as_of: date) -> DataFrame:
    """Whole-number stage rates overall and per segment, plus overall drop-offs.

    Overall: account = active rows with an account / all active rows;
    limit, activity and transacting rates from the eligibility funnel
    (general activity flag). Per segment the same rates from the segment
    table. Drop-offs are 100 minus each stage's rate against the stage
    before it. Rates may pass 100: stages mix rows and people.
    """
    f = eligibility_funnel(t, as_of)
    cov = account_coverage(t)
    overall = f.unionByName(cov, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in f.columns + cov.columns]
    )
    overall = overall.select(
        F.lit("overall").alias("scope"),
        _pct("with_account", "total").alias("account_pct"),
        _pct("with_limit", "all_users").alias("limit_pct"),
        _pct("mau_any", "all_users").alias("mau_pct"),
        _pct("transacting", "mau_any_with_limit").alias("transacting_pct"),
        _pct("without_account", "total").alias("no_account_pct"),
        _pct("without_limit", "all_users").alias("no_limit_pct"),
        (F.lit(100) - _pct("with_account", "total")).alias("drop_account_pct"),
        (F.lit(100) - _pct("with_limit", "with_account")).alias("drop_limit_pct"),
        (F.lit(100) - _pct("mau_any_with_limit", "with_limit")).alias("drop_mau_pct"),
        (F.lit(100) - _pct("transacting", "mau_any_with_limit")).alias("drop_transacting_pct"),
    )
    seg = eligibility_by_segment(t, as_of).withColumn(
        "mau", F.col("mau_with_limit") + F.col("mau_without_limit")
    )
    per_segment = seg.select(
        F.col("segment").alias("scope"),
        _pct("users", "members").alias("account_pct"),
        _pct("with_limit", "users").alias("limit_pct"),
        _pct("mau", "users").alias("mau_pct"),
        _pct("transacting", "mau_with_limit").alias("transacting_pct"),
        _pct("no_account", "members").alias("no_account_pct"),
        _pct("without_limit", "users").alias("no_limit_pct"),
    )
    return overall.unionByName(per_segment, allowMissingColumns=True)


def _window_year(t: Tables, as_of: date) -> Column:
    start = rolling_year_start(as_of, t.settings.dates.history_months)
    return time_range("created_at", start, as_of + timedelta(days=1))


def monthly_history(t: Tables, as_of: date) -> DataFrame:
    """This month and the twelve before: users, advances, volume in millions, ticket."""
    start = months_back_start(as_of, t.settings.dates.history_months)
    adv = paid_advances(t, time_range("created_at", start, as_of + timedelta(days=1)), _ADV)
    m = adv.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("_vol"),
    )
    return m.select(
        "month", "users", "txns",
        round_half_up(F.coalesce("_vol", F.lit(0)) / F.lit(1_000_000), 1).alias("volume_mm"),
        round_half_up(safe_ratio("_vol", "txns"), 0).alias("ticket"),
    )


def user_profile(t: Tables, as_of: date) -> DataFrame:
    """Per user over the rolling year: advances, days since the last, mean amount, volume."""
    adv = paid_advances(t, _window_year(t, as_of), _ADV).filter(F.col("user_id").isNotNull())
    return adv.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.datediff(F.lit(as_of), F.to_date(F.max("created_at"))).alias("days_since_last"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("volume"),
    )


def _bucketed(df: DataFrame, value: str, buckets: Buckets) -> DataFrame:
    o = bucket_ordinal(value, buckets)
    return df.withColumn("ordinal", o.cast("int")).withColumn("bucket", bucket_label("ordinal", buckets))


def frequency_distribution(t: Tables, as_of: date) -> DataFrame:
    """Users of the rolling year by number of paid advances, with the mean count."""
    prof = _bucketed(user_profile(t, as_of), "n", FREQUENCY_BUCKETS)
    return prof.groupBy("bucket", "ordinal").agg(
        F.count(F.lit(1)).alias("users"), round_half_up(F.avg("n"), 1).alias("mean_n")
    )


def value_distribution(t: Tables, as_of: date) -> DataFrame:
    """Paid advances of the rolling year by amount bucket: count, users and ticket."""
    adv = _bucketed(paid_advances(t, _window_year(t, as_of), _ADV), "amount", VALUE_BUCKETS)
    return adv.groupBy("bucket", "ordinal").agg(
        F.count(F.lit(1)).alias("txns"),
        F.countDistinct("user_id").alias("users"),
        round_half_up(F.avg(F.col("amount").cast("double")), 2).alias("ticket"),
    )


def recency_distribution(t: Tables, as_of: date) -> DataFrame:
    """Users of the rolling year by days since their last paid advance."""
    prof = _bucketed(user_profile(t, as_of), "days_since_last", RECENCY_BUCKETS)
    return prof.groupBy("bucket", "ordinal").agg(
        F.count(F.lit(1)).alias("users"),
        round_half_up(F.avg(F.col("n") / F.lit(12) * 100), 1).alias("monthly_frequency_pct"),
        round_half_up(F.avg("mean_amount"), 2).alias("mean_ticket"),
    )


def destination_mix(t: Tables, as_of: date) -> DataFrame:
    """Paid volume in millions per month and payout destination, one column each."""
    start = months_back_start(as_of, t.settings.dates.destination_months)
    cond = time_range("created_at", start, as_of + timedelta(days=1)) & F.col("destination").isin(
        *PAYOUT_DESTINATIONS
    )
    adv = paid_advances(t, cond, _ADV).withColumn("month", F.date_format("created_at", "yyyy-MM"))
    wide = adv.groupBy("month").pivot("destination", list(PAYOUT_DESTINATIONS)).agg(F.sum("amount"))
    return wide.select(
        "month",
        *[round_half_up(F.coalesce(F.col(d), F.lit(0)) / F.lit(1_000_000), 2).alias(d) for d in PAYOUT_DESTINATIONS],
    )


def retention_cohorts(t: Tables, as_of: date) -> DataFrame:
    """Per cohort of first paid advance month: users still taking advances in each later month.

    A user's cohort is the month of their first paid advance ever
    (``first_paid_time``); cohorts start in the ``history_months`` months
    before the as-of month, up to it. ``months_after`` 0 is the cohort
    month itself (every member is active); then each later month up to the
    as-of month counts the cohort's users with a paid advance in it.
    ``retention_pct`` is that count over the cohort size (1 place). Every
    input is one row per user or per (user, month), so a heavy account
    weighs like any other.
    """
    first_month = months_back_start(as_of, t.settings.dates.history_months)
    end = as_of + timedelta(days=1)
    cohort = first_paid_time(t).filter(time_range("first_at", first_month, end)).select(
        "user_id", F.trunc("first_at", "month").alias("cohort")
    )
    active = paid_advances(t, time_range("created_at", first_month, end), ("user_id", "created_at")).filter(
        F.col("user_id").isNotNull()
    ).select("user_id", F.trunc("created_at", "month").alias("month")).distinct()
    rows = cohort.join(active, "user_id").filter(F.col("month") >= F.col("cohort"))
    counts = rows.groupBy(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_after"),
    ).agg(F.count(F.lit(1)).alias("users"))
    sizes = cohort.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    out = counts.join(sizes, "cohort")
    return out.select(
        "cohort", "months_after", "cohort_users", "users",
        round_half_up(safe_ratio(F.col("users") * 100, "cohort_users"), 1).alias("retention_pct"),
    )


def _with_page_advances(t: Tables, as_of: date, out_dir: str) -> Tables:
    """The page's tables with advances cut to the paid rows of its widest window, written once.

    Every section reads only paid advances from the start of the destination
    window (the earliest) to the end of the as-of day, so the sections read
    that written slice instead of each scanning the whole advances table.
    """
    start = months_back_start(as_of, max(t.settings.dates.destination_months, t.settings.dates.history_months))
    window = time_range("created_at", start, as_of + timedelta(days=1))
    paid = t.advances.filter((F.col("status") == F.lit(PAID_STATUS)) & window)
    staged = stage_table(paid, f"{out_dir.rstrip('/')}_advances")
    frames = {name: t.table(name) for name in ("members", "app_users", "credit_limits", "activity_daily",
                                                "companies", "accounts")}
    frames["advances"] = staged
    sliced = Tables(t.spark, t.folder, frames=frames, settings=t.settings)
    # First-advance times need all history, so they still come from the full tables.
    return sliced.use_first_times(first_paid_time(t))


def usage_profile_refresh(t: Tables, as_of: date, out_dir: str) -> DataFrame:
    """Refresh the usage page: every section as JSON rows of one report.

    Sections: eligibility funnel, coverage, segment table, rates, monthly
    history and the frequency, value, recency and destination
    distributions. Each row carries its section name and its fields as a
    JSON object.
    """
    t = _with_page_advances(t, as_of, out_dir)
    sections = {
        "eligibility_funnel": eligibility_funnel(t, as_of),
        "account_coverage": account_coverage(t),
        "eligibility_by_segment": eligibility_by_segment(t, as_of),
        "eligibility_rates": eligibility_rates(t, as_of),
        "monthly_history": monthly_history(t, as_of),
        "frequency_distribution": frequency_distribution(t, as_of),
        "value_distribution": value_distribution(t, as_of),
        "recency_distribution": recency_distribution(t, as_of),
        "destination_mix": destination_mix(t, as_of),
    }
    rows = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("payload"))
        rows = part if rows is None else rows.unionByName(part)
    return report_json_export(rows, {"as_of": as_of}, out_dir)


# Jobs over a folder of source tables, on the standard usage-page date.

def eligibility_funnel_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return eligibility_funnel(t, t.settings.dates.usage_as_of)


def account_coverage_job(spark: SparkSession, path: str) -> DataFrame:
    return account_coverage(open_tables(spark, path))


def eligibility_by_segment_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return eligibility_by_segment(t, t.settings.dates.usage_as_of)


def eligibility_rates_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return eligibility_rates(t, t.settings.dates.usage_as_of)


def monthly_history_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return monthly_history(t, t.settings.dates.usage_as_of)


def user_profile_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return user_profile(t, t.settings.dates.usage_as_of)


def frequency_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return frequency_distribution(t, t.settings.dates.usage_as_of)


def value_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return value_distribution(t, t.settings.dates.usage_as_of)


def recency_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return recency_distribution(t, t.settings.dates.usage_as_of)


def destination_mix_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return destination_mix(t, t.settings.dates.usage_as_of)


def usage_profile_refresh_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return usage_profile_refresh(t, t.settings.dates.usage_as_of, report_location(spark, path, "usage_profile"))


def retention_cohorts_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return retention_cohorts(t, t.settings.dates.usage_as_of)
