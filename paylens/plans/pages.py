"""Whole documents for the static pages, so that the pages needn't count anything.

* The attribution page is one nested JSON document with a month a key. It
  keeps the attribution of months that a run doesn't compute.
* The openings page has a row for every choice of its filters. All choices
  come from one aggregate over the openings cube.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.functions.columns import direction, percent_change, round_half_up, safe_ratio
from paylens.plans.attribution import (
    channel_mix,
    conversion_paths,
    last_channel_summary,
    last_touch_attribution,
    top_channel_paths,
)
from paylens.plans.openings import cube_calendar, openings_cube
from paylens.sources.reports import publish_document, report_json_export, report_location, stage_table, stored_document
from paylens.sources.tables import open_tables

PAGE_PARTS = {
    "attribution": "array<struct<kind:string,channel:string,users:bigint>>",
    "mix": "array<struct<n_channels:bigint,conversions:bigint,users:bigint>>",
    "last": "array<struct<channel:string,conversions:bigint,users:bigint>>",
    "paths": "array<struct<path:string,conversions:bigint,users:bigint>>",
}
#: What the stored document has under each month.
PAGE_MONTH = (
    "struct<attribution:map<string,map<string,bigint>>,"
    f"mix:{PAGE_PARTS['mix']},last:map<string,struct<conversions:bigint,users:bigint>>,paths:{PAGE_PARTS['paths']}>"
)
#: Key of users whose last message had no channel; the other channels are in upper case.
NO_CHANNEL = "(none)"


def _folded(rows: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Per month, its ``rows`` as one array of structs of the page part ``name``, in ``order``."""
    kind = PAGE_PARTS[name]
    fields = [f.split(":")[0] for f in kind[len("array<struct<") : -2].split(",")]
    entry = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.struct(*fields).alias("entry"))
    entries = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"])
    return rows.groupBy("month").agg(entries.cast(kind).alias(name))


def attribution_months(attribution: DataFrame, mix: DataFrame, last: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per month found in any of the four reports, with that month's rows of each; empty arrays where none."""
    users = attribution.groupBy("month", "kind", F.upper("channel").alias("channel")).agg(F.sum("users").alias("users"))
    parts = [
        _folded(users, "attribution", [F.col("kind"), F.col("channel").isNull(), F.col("channel")]),
        _folded(mix, "mix", [F.col("n_channels")]),
        _folded(last.withColumnRenamed("last_channel", "channel"), "last", [F.col("channel")]),
        _folded(paths, "paths", [F.col("rank")]),
    ]
    months = functools.reduce(lambda a, b: a.join(b, "month", "full"), parts)
    return months.select("month", *[F.coalesce(name, F.expr(f"CAST(array() AS {kind})")).alias(name) for name, kind in PAGE_PARTS.items()])


def _keyed_month(months: DataFrame) -> DataFrame:
    """``months`` with attribution keyed by kind and channel, and last channels by channel."""

    def of_kind(kind: Column) -> Column:
        same = F.filter("attribution", lambda a: a["kind"] == kind)
        channel = lambda a: F.coalesce(a["channel"], F.lit(NO_CHANNEL))
        return F.struct(kind, F.map_from_entries(F.transform(same, lambda a: F.struct(channel(a), a["users"]))))

    kinds = F.array_distinct(F.transform("attribution", lambda a: a["kind"]))
    last = F.transform("last", lambda a: F.struct(a["channel"], F.struct(a["conversions"], a["users"])))
    return months.select(
        "month", F.map_from_entries(F.transform(kinds, of_kind)).alias("attribution"), "mix",
        F.map_from_entries(last).alias("last"), "paths",
    )


def publish_attribution_page(months: DataFrame, store: str) -> None:
    """Merge ``months`` into the page's stored document.

    Months whose attribution wasn't computed now keep what they had. The
    other three parts are replaced whole: months without new rows lose them.
    Without any ``months`` the document stays as it is.
    """
    spark = months.sparkSession
    if months.isEmpty():
        return
    merged = _keyed_month(months)
    stored = stored_document(spark, store)
    if stored is not None:
        kept = stored.select(F.explode(F.from_json("value", f"map<string,{PAGE_MONTH}>")).alias("month", "was"))
        kept = kept.select("month", F.col("was.attribution").alias("before")).filter(F.size("before") > 0)
        merged = merged.join(kept, "month", "full").withColumn(
            "attribution", F.when(F.size("attribution") > 0, F.col("attribution")).otherwise(F.col("before"))
        )
    entry = F.struct("month", F.struct("attribution", "mix", "last", "paths").cast(PAGE_MONTH))
    document = merged.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry), _by_month))).alias("value"))
    publish_document(document, store)


def _by_month(a: Column, b: Column) -> Column:
    return F.when(a["month"] < b["month"], -1).when(a["month"] > b["month"], 1).otherwise(0)


def openings_page(cube: DataFrame, segments: tuple[str, ...]) -> DataFrame:
    """All figures of the openings page for every choice of segment and employer (NULL: any) with openings.

    ``monthly`` has every month of the cube; ``daily``, ``mean``, ``cur`` and ``prev``
    are those of the latest month and the one before it, cut at the latest day
    with data. ``share_pct`` is a known segment's part of the openings under
    the same employer choice, ``rank`` an employer's place in its segment.
    """
    latest, previous, last_day = cube_calendar(cube)
    months = sorted(r["month"] for r in cube.select("month").distinct().collect())  # a handful, whatever the filters
    sets = [["month", "day", *choice] for choice in (["segment", "employer"], ["segment"], ["employer"], [])]
    days = cube.groupingSets(sets, "month", "day", "segment", "employer").agg(F.sum("openings").alias("openings"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("openings"))), F.lit(0)).cast("bigint")

    month, day = F.col("month"), F.col("day").cast("int").alias("day")
    per_month = [F.struct(F.lit(m).alias("month"), total(month == m).alias("openings")) for m in months]
    current = F.when(month == F.lit(latest), F.struct(day, F.col("openings").cast("bigint").alias("openings")))
    rows = days.groupBy("segment", "employer").agg(
        (F.array(*per_month) if per_month else F.expr("CAST(array() AS array<struct<month:string,openings:bigint>>)")).alias("monthly"),
        F.array_sort(F.collect_list(current)).alias("daily"),
        total(month == F.lit(latest)).alias("cur"),
        total((month == F.lit(previous)) & (F.col("day") <= F.lit(last_day))).alias("prev"),
        F.sum("openings").alias("all"),
    )
    known = F.when(F.col("segment").isin(*segments), F.col("all"))
    share = round_half_up(F.try_divide(known * 100, F.sum(known).over(Window.partitionBy("employer"))), 1)
    ranked = F.col("employer").isNotNull() & F.col("segment").isNotNull() & (F.col("cur") > 0)
    place = F.row_number().over(Window.partitionBy("segment", ranked).orderBy(F.desc("cur"), "employer"))
    return rows.select(
        "segment", "employer", "monthly", "daily",
        round_half_up(safe_ratio("cur", F.nullif(F.size("daily"), F.lit(0)))).cast("bigint").alias("mean"),
        "cur", "prev",
        percent_change("cur", "prev").alias("change_pct"),
        direction("cur", "prev").alias("direction"),
        share.alias("share_pct"),
        F.when(ranked, place).cast("int").alias("rank"),
    )


def attribution_page_export_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    start, as_of = t.settings.dates.attribution_start, t.settings.dates.as_of
    store = report_location(spark, path, "attribution_page")
    paths = stage_table(conversion_paths(t, start, as_of), f"{store}_paths")  # three parts read them
    months = attribution_months(
        last_touch_attribution(t, start, as_of), channel_mix(paths), last_channel_summary(paths),
        top_channel_paths(paths, t.settings.campaign.top_paths),
    )
    months = stage_table(months, f"{store}_months")
    publish_attribution_page(months, store)
    return months


def openings_page_export_job(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    as_of, store = t.settings.dates.as_of, report_location(spark, path, "openings_page")
    cube = stage_table(openings_cube(t, as_of, t.settings.dates.openings_days), f"{store}_cube")
    page = openings_page(cube, t.settings.segments.known_segments)
    return report_json_export(page, {"as_of": as_of}, store).select(*page.columns)
