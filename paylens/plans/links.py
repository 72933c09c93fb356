"""Do rows point to users, employers, employments and groups that exist?

Reports join on these columns, so a value without a counterpart silently
drops or misfiles its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import recipient_id, round_half_up, safe_ratio
from paylens.sources.reports import publish_table, report_location, stage_table
from paylens.sources.tables import Tables, open_tables

#: Table and column that refer to a table and its key column.
LINKS = (
    ("touches", "user_id", "app_users", "user_id"),
    ("advances", "user_id", "app_users", "user_id"),
    ("members", "user_id", "app_users", "user_id"),
    ("activity_daily", "user_id", "app_users", "user_id"),
    ("advances", "company_id", "companies", "company_id"),
    ("members", "company_id", "companies", "company_id"),
    ("companies", "account_id", "accounts", "account_id"),
    ("deductions", "account_id", "accounts", "account_id"),
    ("credit_limits", "member_id", "members", "member_id"),
    ("deductions", "document", "app_users", "document"),
)


def _used_values(t: Tables, table: str, column: str) -> DataFrame:
    """Each ``value`` of a column with its number of rows, and the ``key`` text that it should be found by."""
    value = F.col(column).cast("string")
    key = value
    if table == "touches":  # recipients are text; one that is no whole number matches nobody
        value = F.nullif(F.trim(value), F.lit(""))
        key = F.coalesce(recipient_id(column).cast("string"), F.concat(F.lit("not a number: "), value))
    return t.table(table).groupBy(value.alias("value"), key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))


def checked_links(t: Tables) -> DataFrame:
    """Per link, a row for each broken ``value``, and one without a value for all its other rows.

    ``missing`` counts those of ``rows`` that hold no value at all. Values
    are counted before they are looked up, so a busy user is one row here,
    and all links share one join.
    """
    used, known = None, None
    for table, column, target, key in LINKS:
        part = _used_values(t, table, column).select(
            F.lit(f"{table}.{column}").alias("link"), F.lit(f"{target}.{key}").alias("target"), "value", "key", "rows"
        )
        used = part if used is None else used.unionByName(part)
    for target, key in sorted({link[2:] for link in LINKS}):
        part = t.table(target).filter(F.col(key).isNotNull()).select(
            F.lit(f"{target}.{key}").alias("target"), F.col(key).cast("string").alias("key")
        ).distinct()
        known = part if known is None else known.unionByName(part)
    found = used.join(known.withColumn("known", F.lit(True)), ["target", "key"], "left")
    found = found.withColumn("without", F.when(F.col("value").isNull(), F.col("rows")).otherwise(0))
    found = found.withColumn("value", F.when(F.col("known").isNull(), F.col("value")))
    return found.groupBy("link", "value").agg(F.sum("rows").alias("rows"), F.sum("without").alias("missing"))


def broken_links_check(t: Tables, out_dir: str) -> DataFrame:
    """One row per link: rows in all, without a value, and with a value that doesn't exist in the other table.

    The broken values and their numbers of rows are published under ``out_dir``.
    """
    checked = stage_table(checked_links(t), f"{out_dir.rstrip('/')}_checked")
    broken = F.col("value").isNotNull()
    publish_table(checked.filter(broken).select("link", "value", "rows"), out_dir)
    links = t.spark.createDataFrame([(f"{table}.{column}",) for table, column, _, _ in LINKS], "link string")
    counts = links.join(checked, "link", "left").groupBy("link").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(broken, F.col("rows"))), F.lit(0)).alias("broken"),
        F.count("value").alias("broken_values"),
    )
    return counts.withColumn("broken_pct", round_half_up(safe_ratio(F.col("broken") * 100, "total"), 2))


def broken_links_check_job(spark: SparkSession, path: str) -> DataFrame:
    return broken_links_check(open_tables(spark, path), report_location(spark, path, "broken_links"))
