"""Table health: is each source fresh, free of daily gaps and not shrinking?

The profile is one aggregate per table (row count and latest time), all
in one plan; a table that cannot be read becomes an error row instead of
failing the whole monitor. Row counts of static tables are compared with
an append-only Parquet log; each run appends its own counts under its
check time, and compares only with checks made before it, so rerunning a
check gives the same answer and a drop alarms exactly once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import Window

from paylens.config import HealthRules
from paylens.functions.columns import round_half_even
from paylens.operators.intervals import micros
from paylens.sources.reports import report_location
from paylens.sources.tables import SCHEMAS, Tables, open_tables, ts_literal

PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("latest", TimestampNTZType()),
        StructField("error", StringType()),
    ]
)
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def table_profile(t: Tables, specs: tuple[tuple[str, str | None], ...]) -> DataFrame:
    """Per table: all rows (repeats included), latest time, or an error row if unreadable.

    A spec without a time column profiles only the row count. Each table is
    aggregated on its own, once, so one with damaged files costs only its own row.
    """
    rows = []
    for name, col in specs:
        latest = F.max(col) if col else F.lit(None).cast("timestamp_ntz")
        try:
            rows.append((name, *t.table(name).agg(F.count(F.lit(1)), latest).first(), None))
        except Exception as err:
            text = str(err).splitlines()
            rows.append((name, None, None, f"{type(err).__name__}: {text[0] if text else ''}"))
    return t.spark.createDataFrame(rows, PROFILE_SCHEMA)


def _age_us(latest: Column, now: datetime) -> Column:
    return micros(ts_literal(now)) - micros(latest)


def freshness_status(profile: DataFrame, now: datetime, rules: HealthRules) -> DataFrame:
    """Age of each table's latest row against ``now``, and ok, warn or error."""
    age = _age_us(F.col("latest"), now)
    status = (
        F.when(F.col("error").isNotNull() | F.col("latest").isNull(), "error")
        .when(age <= F.lit(rules.ok_hours * HOUR_US), "ok")
        .when(age <= F.lit(rules.warn_hours * HOUR_US), "warn")
        .otherwise("error")
    )
    return profile.select(
        "table_name",
        "latest",
        F.floor(age / F.lit(HOUR_US)).cast("bigint").alias("age_hours"),
        F.floor(age / F.lit(DAY_US)).cast("bigint").alias("age_days"),
        status.alias("status"),
    )


def health_summary(statuses: DataFrame) -> DataFrame:
    """Tables per status, % ok (half to even) and the overall label; warnings never change it."""
    counts = statuses.agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "warn", 1)).alias("warn"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error"),
        F.count(F.lit(1)).alias("total"),
    )
    pct = round_half_even(F.try_divide(F.col("ok") * 100.0, F.col("total"))).cast("bigint")
    label = F.when(F.col("error") == 0, "healthy").when(F.col("error") <= 2, "attention").otherwise("critical")
    return counts.select("ok", "warn", "error", "total", F.coalesce(pct, F.lit(0)).alias("ok_pct"), label.alias("label"))


def daily_volume_gaps(t: Tables, day: date, rules: HealthRules) -> DataFrame:
    """Rows per table for each of the days before ``day``, flagging missing days."""
    first = day - timedelta(days=rules.gap_days)
    counts = None
    for name, col in rules.gap_tables:
        df = t.table(name)
        if name == "advances":
            df = df.filter(F.col("status") == "FINISH")
        part = (
            df.filter((F.col(col) >= ts_literal(first)) & (F.col(col) < ts_literal(day)))
            .groupBy(F.to_date(col).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("table_name", F.lit(name))
        )
        counts = part if counts is None else counts.unionByName(part)
    spine = t.spark.createDataFrame(
        [(name, first + timedelta(days=i)) for name, _ in rules.gap_tables for i in range(rules.gap_days)],
        "table_name string, day date",
    )
    rows = spine.join(counts, ["table_name", "day"], "left").withColumn("rows", F.coalesce("n", F.lit(0)).cast("bigint"))
    rows = rows.withColumn("missing", F.col("rows") == 0)
    return rows.select(
        "table_name", "day", "rows", "missing",
        F.max("missing").over(Window.partitionBy("table_name")).alias("table_has_gap"),
    )


def load_lateness(t: Tables, rules: HealthRules) -> DataFrame:
    """Per table and event day: rows by how many whole days after the event they landed.

    Days late = floor((loaded_at - event time) / 24 h). Rows are counted as
    they landed (repeats included). ``same_day`` holds rows under one day
    late (and any loaded before their event), then 1-7, 8-30 and over 30
    days; rows without a load time count only in ``rows``. ``late_pct`` is
    the share of rows one day or more late, in percent (2 places).
    """
    parts = None
    for name, col in rules.loaded_tables:
        late = F.floor((micros("loaded_at") - micros(col)) / F.lit(DAY_US))
        part = t.table(name).filter(F.col(col).isNotNull()).select(
            F.lit(name).alias("table_name"), F.to_date(col).alias("day"), late.alias("_late")
        )
        parts = part if parts is None else parts.unionByName(part)

    def rows_where(c: Column) -> Column:
        return F.count(F.when(c, 1))

    d = F.col("_late")
    out = parts.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        rows_where(d < 1).alias("same_day"),
        rows_where(d.between(1, 7)).alias("late_1_7d"),
        rows_where(d.between(8, 30)).alias("late_8_30d"),
        rows_where(d > 30).alias("late_over_30d"),
        F.max(d).cast("bigint").alias("max_days_late"),
    )
    late_rows = F.col("late_1_7d") + F.col("late_8_30d") + F.col("late_over_30d")
    return out.withColumn("late_pct", F.round(late_rows * 100.0 / F.col("rows"), 2))


LOG_SCHEMA = SCHEMAS["row_count_log"]


def read_count_log(t: Tables, store: str) -> DataFrame:
    """The source row-count log plus the rows this library appended to ``store``."""
    base = t.row_count_log
    try:
        own = t.spark.read.schema(LOG_SCHEMA).parquet(store)
    except Exception:
        return base
    return base.unionByName(own)


def append_counts(spark: SparkSession, counts: list[tuple[str, int]], now: datetime, store: str,
                  known: set[str]) -> None:
    """Append ``(table, count)`` checks made at ``now`` that the store does not hold yet."""
    rows = [(name, n, now) for name, n in counts if n is not None and name not in known]
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(store)


def _previous_counts(log: DataFrame, now: datetime) -> DataFrame:
    before = log.filter(F.col("checked_at") < ts_literal(now))
    last = before.groupBy("table_name").agg(F.max(F.struct("checked_at", "row_count")).alias("_l"))
    return last.select("table_name", F.col("_l.row_count").alias("previous"))


def _already_logged(log: DataFrame, now: datetime) -> set[str]:
    same = log.filter(F.col("checked_at") == ts_literal(now)).select("table_name").distinct()
    return {r["table_name"] for r in same.collect()}


def row_count_drift(t: Tables, tables: tuple[str, ...], now: datetime, store: str) -> DataFrame:
    """Static tables: compare today's row count with the last logged one; shrinking is an error.

    Today's counts are then appended to the log store under ``now``.
    """
    log = read_count_log(t, store)
    profile = table_profile(t, tuple((name, None) for name in tables))
    result = profile.join(_previous_counts(log, now), "table_name", "left")
    status = (
        F.when(F.col("error").isNotNull(), "error")
        .when(F.col("previous").isNull() | (F.col("row_count") >= F.col("previous")), "ok")
        .otherwise("error")
    )
    rows = result.select("table_name", "row_count", "previous", status.alias("status")).collect()
    append_counts(t.spark, [(r["table_name"], r["row_count"]) for r in rows], now, store, _already_logged(log, now))
    return t.spark.createDataFrame(rows, "table_name string, row_count bigint, previous bigint, status string")


def table_health_check(t: Tables, now: datetime, rules: HealthRules, store: str) -> DataFrame:
    """The daily monitor: freshness for timestamped tables, drift for static ones, one row each.

    This run's row counts are appended to the log store.
    """
    log = read_count_log(t, store)
    timed = table_profile(t, rules.monitor_tables)
    fresh = freshness_status(timed, now, rules).join(timed.select("table_name", "row_count"), "table_name")
    fresh = fresh.select("table_name", "row_count", "latest", "age_days", "status")
    static = table_profile(t, tuple((name, None) for name in rules.monitor_static_tables))
    drift = static.join(_previous_counts(log, now), "table_name", "left").select(
        "table_name", "row_count", F.lit(None).cast("timestamp_ntz").alias("latest"),
        F.lit(None).cast("bigint").alias("age_days"),
        F.when(F.col("error").isNotNull(), "error")
        .when(F.col("previous").isNull() | (F.col("row_count") >= F.col("previous")), "ok")
        .otherwise("error").alias("status"),
    )
    rows = fresh.unionByName(drift).collect()
    append_counts(t.spark, [(r["table_name"], r["row_count"]) for r in rows], now, store, _already_logged(log, now))
    return t.spark.createDataFrame(
        rows, "table_name string, row_count bigint, latest timestamp_ntz, age_days bigint, status string"
    )


# Jobs over a folder of source tables, at the standard monitor time.

def table_profile_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return table_profile(t, t.settings.health.timed_tables)


def freshness_status_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    h = t.settings.health
    return freshness_status(table_profile(t, h.timed_tables), t.settings.dates.monitor_now, h)


def health_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return health_summary(freshness_status_job(spark, path))


def daily_volume_gaps_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return daily_volume_gaps(t, t.settings.dates.gap_day, t.settings.health)


def row_count_drift_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    store = report_location(spark, path, "row_count_log")
    return row_count_drift(t, t.settings.health.static_tables, t.settings.dates.monitor_now, store)


def table_health_check_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    store = report_location(spark, path, "row_count_log")
    return table_health_check(t, t.settings.dates.monitor_now, t.settings.health, store)


def load_lateness_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return load_lateness(t, t.settings.health)
