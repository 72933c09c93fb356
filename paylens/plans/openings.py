"""Account openings: employees who opened an account, by day, segment, employer and region.

``member_openings`` gives one row per account of an employee; the cube
aggregates them per month, day, segment, employer label and region and is
stored as a table. The page views (facets, KPIs, monthly, daily, shares,
month-to-date and top employers) read only the cube, which is small; the
few scalars they need (latest months, latest day) come back from one
aggregate and become literal filters.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.config import UNKNOWN_REGION
from paylens.functions.columns import direction, percent_change, round_half_up, safe_ratio
from paylens.functions.periods import add_months, month_start, time_range
from paylens.operators.dimensions import company_segments, with_segment
from paylens.operators.filters import first_paid_time
from paylens.sources.reports import publish_table, report_location, stage_table
from paylens.sources.tables import Tables, open_tables

CUBE_KEYS = ["month", "day", "segment", "employer", "region"]


def latest_member_per_document(t: Tables) -> DataFrame:
    """Per document: its highest-id employment and its latest-opened account.

    Both picks combine map-side, so a document with very many rows never
    lands whole in one task; the employment pick is ``max_by`` on the
    (unique) member id, whose fixed-width buffer keeps a hash aggregate.
    """
    m = t.members.groupBy("document").agg(
        F.max("member_id").alias("member_id"),
        F.max_by("company_id", "member_id").alias("company_id"),
        F.max_by("resigned_on", "member_id").alias("resigned_on"),
    )
    best = F.max(F.struct(F.col("opened_at").isNotNull().alias("o"), F.col("opened_at"), F.col("user_id")))
    u = t.app_users.filter(F.col("document").isNotNull()).groupBy("document").agg(best.alias("_u"))
    return m.join(u, "document", "left").select(
        "document", "member_id", "company_id", "resigned_on", F.col("_u.user_id").alias("user_id"),
    )


def company_segments_report(t: Tables) -> DataFrame:
    """Per employer: segment under both rules, region and upper-cased label."""
    return company_segments(t).select("company_id", "segment_txn", "segment_member", "region", "employer")


def member_openings(t: Tables) -> DataFrame:
    """Per account of an employee: opening time, segment, region and employer label.

    The employer is that of the document's highest-id employment.
    """
    latest = t.members.groupBy("document").agg(
        F.max("member_id").alias("member_id"), F.max_by("company_id", "member_id").alias("company_id")
    )
    users = t.app_users.filter(F.col("document").isNotNull()).select("user_id", "document", "opened_at")
    rows = with_segment(latest.join(users, "document"), t, "txn", extra=("employer", "region"))
    return rows.select(
        "user_id", "document", "member_id", "opened_at", "segment", "employer",
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
    )


def activation_status(t: Tables) -> DataFrame:
    """Per account: first paid advance on the opening day, later, or never."""
    users = t.app_users.select("user_id", F.to_date("opened_at").alias("opened_day"))
    firsts = first_paid_time(t).select("user_id", F.to_date("first_at").alias("first_day"))
    rows = users.join(firsts, "user_id", "left")
    status = (
        F.when(F.col("first_day") == F.col("opened_day"), "same_day")
        .when(F.col("first_day") > F.col("opened_day"), "later")
        .otherwise("never")
    )
    return rows.select("user_id", "opened_day", "first_day", status.alias("status"))


def first_advance_time(t: Tables) -> DataFrame:
    """Per user: time of the first paid advance ever and how many advances share it.

    Counts per (user, instant) first, then the earliest instant per user:
    two map-side-combined aggregates instead of a window over each user.
    """
    paid = t.advances.filter((F.col("status") == "FINISH") & F.col("user_id").isNotNull())
    per_instant = paid.groupBy("user_id", "created_at").agg(F.countDistinct("txn_id").alias("n"))
    # Instants are unique per user here, so ``min_by`` has no ties.
    return per_instant.groupBy("user_id").agg(
        F.min("created_at").alias("first_at"), F.min_by("n", "created_at").alias("at_first")
    )


def openings_cube(t: Tables, as_of: date, days: int) -> DataFrame:
    """Openings per month, day, segment, employer and region for recent months.

    Keeps the months after that of ``as_of - days`` up to the as-of month.
    """
    first = add_months(month_start(as_of - timedelta(days=days)), 1)
    end = add_months(month_start(as_of), 1)
    rows = member_openings(t).filter(
        time_range("opened_at", first, end) & F.col("employer").isNotNull()
    )
    return rows.groupBy(
        F.date_format("opened_at", "yyyy-MM").alias("month"),
        F.dayofmonth("opened_at").alias("day"),
        "segment", "employer", "region",
    ).agg(F.count(F.lit(1)).alias("openings"))


def openings_cube_refresh(t: Tables, as_of: date, days: int, path: str) -> DataFrame:
    """Build the cube and publish it as the new version of the stored cube."""
    return publish_table(openings_cube(t, as_of, days), path).select(*CUBE_KEYS, "openings")


def cube_calendar(cube: DataFrame) -> tuple[str | None, str | None, int | None]:
    """Latest month, the month before it in the cube, and the latest day with data in the latest."""
    months = [r["month"] for r in cube.select("month").distinct().orderBy(F.col("month").desc()).limit(2).collect()]
    if not months:
        return None, None, None
    last_day = cube.filter(F.col("month") == months[0]).agg(F.max("day")).first()[0]
    return months[0], months[1] if len(months) > 1 else None, last_day


def openings_facets(cube: DataFrame) -> DataFrame:
    """Filter choices: each (month, segment, employer) with the month's latest day with data."""
    last = cube.groupBy("month").agg(F.max("day").alias("last_day"))
    return cube.select("month", "segment", "employer").distinct().join(last, "month").select(
        "month", "segment", "employer", F.col("last_day").cast("int")
    )


def in_view(segment: str | None, employer: str | None) -> Column:
    """The page's filters; None keeps all."""
    cond = F.lit(True)
    if segment is not None:
        cond = cond & (F.col("segment") == segment)
    if employer is not None:
        cond = cond & (F.col("employer") == employer)
    return cond


def openings_kpis(cube: DataFrame, segment: str | None = None, employer: str | None = None) -> DataFrame:
    """Filtered totals, per segment, latest and previous month of the unfiltered cube, change."""
    latest, previous, _ = cube_calendar(cube)
    f = cube.filter(in_view(segment, employer))

    def total(c=None):
        v = F.col("openings") if c is None else F.when(c, F.col("openings"))
        return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")

    out = f.agg(
        total().alias("total"),
        *[total(F.col("segment") == s).alias(s) for s in ("public", "private", "group", "pension")],
        total(F.col("month") == F.lit(latest)).alias("latest"),
        total(F.col("month") == F.lit(previous)).alias("previous"),
    )
    return out.withColumn("change_pct", percent_change("latest", "previous"))


def openings_monthly(cube: DataFrame, segment: str | None = None, employer: str | None = None) -> DataFrame:
    """Filtered openings per month of the unfiltered cube, 0 where none."""
    v = F.when(in_view(segment, employer), F.col("openings"))
    return cube.groupBy("month").agg(F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias("openings"))


def openings_segment_share(cube: DataFrame, segments: tuple[str, ...], segment: str | None = None,
                           employer: str | None = None) -> DataFrame:
    """Filtered count and percent share (1 place) of each known segment; 0 % when there are none."""
    per = cube.filter(in_view(segment, employer)).groupBy("segment").agg(F.sum("openings").alias("n"))
    spine = cube.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    rows = spine.join(per, "segment", "left").withColumn("openings", F.coalesce("n", F.lit(0)).cast("bigint"))
    # One window over the known segments (a handful of rows).
    total = F.sum("openings").over(Window.partitionBy())
    return rows.select(
        "segment", "openings", round_half_up(safe_ratio(F.col("openings") * 100, total), 1).alias("share_pct")
    )


def openings_daily(cube: DataFrame, month: str | None = None, segment: str | None = None,
                   employer: str | None = None) -> DataFrame:
    """Filtered daily openings of one month and their mean over days with data.

    The default month is the latest of the unfiltered cube.
    """
    month = month or cube_calendar(cube)[0]
    days = cube.filter((F.col("month") == F.lit(month)) & in_view(segment, employer)).groupBy("day").agg(
        F.sum("openings").cast("bigint").alias("openings")
    )
    # One window over the days of one month (at most 31 rows).
    mean = F.avg("openings").over(Window.partitionBy())
    return days.select("day", "openings", round_half_up(mean, 0).cast("bigint").alias("mean"))


def _current_and_previous(cube: DataFrame) -> DataFrame:
    latest, previous, last_day = cube_calendar(cube)
    upto = cube.filter(F.col("day") <= F.lit(last_day))
    return upto.withColumn(
        "period",
        F.when(F.col("month") == F.lit(latest), "cur").when(F.col("month") == F.lit(previous), "prev"),
    ).filter(F.col("period").isNotNull())


def openings_mtd(cube: DataFrame, segments: tuple[str, ...], segment: str | None = None,
                 employer: str | None = None) -> DataFrame:
    """Per known segment: filtered openings of the latest two months up to the latest day with data, and direction.

    The months and the day are those of the unfiltered cube.
    """
    rows = _current_and_previous(cube).filter(in_view(segment, employer))
    per = rows.groupBy("segment").agg(
        F.sum(F.when(F.col("period") == "cur", F.col("openings"))).alias("c"),
        F.sum(F.when(F.col("period") == "prev", F.col("openings"))).alias("p"),
    )
    spine = cube.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    out = spine.join(per, "segment", "left").select(
        "segment",
        F.coalesce("c", F.lit(0)).cast("bigint").alias("cur"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("prev"),
    )
    return out.withColumn("change_pct", percent_change("cur", "prev")).withColumn("direction", direction("cur", "prev"))


def openings_top_employers(cube: DataFrame, k: int, segment: str | None = None,
                           employer: str | None = None) -> DataFrame:
    """Per segment, the ``k`` employers with most openings this month to date, with % of the leader."""
    cur = _current_and_previous(cube).filter((F.col("period") == "cur") & in_view(segment, employer))
    per = cur.groupBy("segment", "employer").agg(F.sum("openings").cast("bigint").alias("openings"))
    w = Window.partitionBy("segment").orderBy(F.col("openings").desc(), F.col("employer"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    leader = F.max("openings").over(Window.partitionBy("segment"))
    return ranked.select(
        "segment", F.col("rank").cast("int"), "employer", "openings",
        round_half_up(safe_ratio(F.col("openings") * 100, leader), 0).cast("bigint").alias("pct_of_leader"),
    )


# Jobs over a folder of source tables, on the standard report date.

def _cube(spark: SparkSession, path: str) -> tuple[Tables, DataFrame]:
    """The cube, written once: the views read it several times."""
    t = open_tables(spark, path)
    cube = openings_cube(t, t.settings.dates.as_of, t.settings.dates.openings_days)
    return t, stage_table(cube, report_location(spark, path, "openings_views"))


def company_segments_job(spark: SparkSession, path: str) -> DataFrame:
    return company_segments_report(open_tables(spark, path))


def latest_member_per_document_job(spark: SparkSession, path: str) -> DataFrame:
    return latest_member_per_document(open_tables(spark, path))


def first_advance_time_job(spark: SparkSession, path: str) -> DataFrame:
    return first_advance_time(open_tables(spark, path))


def member_openings_job(spark: SparkSession, path: str) -> DataFrame:
    return member_openings(open_tables(spark, path))


def activation_status_job(spark: SparkSession, path: str) -> DataFrame:
    return activation_status(open_tables(spark, path))


def openings_cube_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return openings_cube(t, t.settings.dates.as_of, t.settings.dates.openings_days)


def openings_cube_refresh_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    d = t.settings.dates
    return openings_cube_refresh(t, d.as_of, d.openings_days, report_location(spark, path, "openings_cube"))


def openings_facets_job(spark: SparkSession, path: str) -> DataFrame:
    return openings_facets(_cube(spark, path)[1])


def openings_kpis_job(spark: SparkSession, path: str) -> DataFrame:
    return openings_kpis(_cube(spark, path)[1], segment="public")


def openings_monthly_job(spark: SparkSession, path: str) -> DataFrame:
    return openings_monthly(_cube(spark, path)[1], segment="private")


def openings_segment_share_job(spark: SparkSession, path: str) -> DataFrame:
    t, cube = _cube(spark, path)
    return openings_segment_share(cube, t.settings.segments.known_segments)


def openings_daily_job(spark: SparkSession, path: str) -> DataFrame:
    return openings_daily(_cube(spark, path)[1])


def openings_mtd_job(spark: SparkSession, path: str) -> DataFrame:
    t, cube = _cube(spark, path)
    return openings_mtd(cube, t.settings.segments.known_segments)


def openings_top_employers_job(spark: SparkSession, path: str) -> DataFrame:
    t, cube = _cube(spark, path)
    return openings_top_employers(cube, t.settings.dates.top_employers)
