"""The employer dimension: segment rules, region and label per company.

Companies and their groups are small, fixed-size tables. The dimension is
built once per set of tables and broadcast to the fact-side joins only
after its row count has been checked against a bound; past the bound the
joins fall back to Spark's shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.config import SegmentRules
from paylens.functions.columns import employer_label, region_of
from paylens.sources.tables import Tables


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def segment_expressions(account_id, sector, known_account, rules: SegmentRules) -> dict[str, F.Column]:
    """The three segment rules of a company.

    * ``segment_txn``: pension, group, else the sector as stored (NULL is
      the default sector); used for advances and openings.
    * ``segment_member``: pension, group, then only an exact ``public``
      sector is public and everything else private; used for employees.
    * ``segment_own``: like ``segment_txn``, but by the company's own group
      alone, whether that is a known account or not; pension companies
      have no segment (NULL), so they drop out of the conversion report.
    """
    own_pension = account_id.isNull() | (account_id == F.lit(rules.pension_account))
    pension = own_pension | known_account.isNull()
    group = account_id.isin(*rules.group_accounts)
    sector_or_default = F.coalesce(sector, F.lit(rules.default_sector))
    return {
        "segment_txn": F.when(pension, "pension").when(group, "group").otherwise(sector_or_default),
        "segment_member": F.when(pension, "pension")
        .when(group, "group")
        .when(sector == F.lit(rules.public_sector), rules.public_sector)
        .otherwise(rules.default_sector),
        "segment_own": F.when(own_pension, F.lit(None).cast("string"))
        .when(group, "group")
        .otherwise(sector_or_default),
    }


def company_segments(t: Tables) -> DataFrame:
    """One row per company with its segments, region and employer label."""
    rules = t.settings.segments
    known = t.accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    c = t.companies.join(bounded_broadcast(known, t.settings.broadcast_max_rows), "account_id", "left")
    seg = segment_expressions(F.col("account_id"), F.col("sector"), F.col("_known"), rules)
    return c.select(
        "company_id",
        "account_id",
        seg["segment_txn"].alias("segment_txn"),
        seg["segment_member"].alias("segment_member"),
        seg["segment_own"].alias("segment_own"),
        region_of("state").alias("region"),
        employer_label("company_name", t.settings.employer_aliases).alias("employer"),
    )


def company_dimension(t: Tables) -> DataFrame:
    """``company_segments`` prepared for joining: broadcast when the companies table is small.

    The dimension has one row per company, so the bound is checked on the
    companies table itself; past it, joins fall back to shuffle joins.
    """

    def build() -> DataFrame:
        dim = company_segments(t)
        small = t.companies.limit(t.settings.broadcast_max_rows + 1).count() <= t.settings.broadcast_max_rows
        return F.broadcast(dim) if small else dim

    return t.memo("company_dimension", build)


def with_segment(df: DataFrame, t: Tables, rule: str = "txn", out: str = "segment",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach the segment of each row's ``company_id`` under one rule.

    Under the ``txn`` and ``member`` rules a NULL or unknown company is
    ``pension``; under ``own`` such rows get a NULL segment.
    """
    dim = company_dimension(t).select("company_id", F.col(f"segment_{rule}").alias("_seg"), *extra)
    joined = df.join(dim, "company_id", "left")
    seg = F.col("_seg") if rule == "own" else F.coalesce(F.col("_seg"), F.lit("pension"))
    return joined.withColumn(out, seg).drop("_seg")
