"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and cost nothing extra to distribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.config import REGION_STATES, UNKNOWN_REGION, Buckets, CampaignRules

# A campaign id is a run of 8 or more digits with '-' or '_' on both sides.
CAMPAIGN_ID_PATTERN = r"[-_](\d{8,})[-_]"
# A recipient id is a whole decimal number with no sign or other characters.
WHOLE_NUMBER_PATTERN = r"^[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recipient_id(user_id: str | Column) -> Column:
    """The numeric account id in a message's recipient text, else NULL.

    Surrounding spaces are removed; empty, prefixed (``u-123``) or signed
    values give NULL, as do numbers too large for a bigint.
    """
    text = F.trim(col_of(user_id))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions, before its rows are sorted or grouped by them.

    Spark merges shuffle partitions up to a size that it measures
    compressed, and first groups a whole input split where it is read.
    Events take many times that size once unpacked, so either could take
    gigabytes in one task. These partitions are never merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def name_token(name: str | Column, index: int, sep: str = "-") -> Column:
    """The ``index``-th (from 0) separator-delimited token, NULL when short."""
    return F.get(F.split(col_of(name), sep), index)


def in_campaign_scope(journey_name: str | Column, rules: CampaignRules) -> Column:
    """True for journeys tagged with the product and not tutorials."""
    name = col_of(journey_name)
    tagged = name_token(name, rules.tag_token) == F.lit(rules.product_tag)
    return F.coalesce(tagged & ~F.lower(name).contains(rules.excluded_word), F.lit(False))


def campaign_id(name: str | Column) -> Column:
    """Digits of the first delimited run of 8+ digits, NULL when none."""
    return F.nullif(F.regexp_extract(col_of(name), CAMPAIGN_ID_PATTERN, 1), F.lit(""))


def region_of(state: str | Column) -> Column:
    """Region of an exact two-letter state code; anything else is unknown."""
    pairs = [F.lit(x) for region, states in REGION_STATES.items() for s in states for x in (s, region)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(state)), F.lit(UNKNOWN_REGION))


def employer_label(name: str | Column, aliases: tuple[tuple[str, str], ...] = ()) -> Column:
    """The upper-cased employer name, or its alias when that exact upper-cased name has one.

    White space and accents are kept, so only an exact match takes an alias.
    """
    upper = F.upper(col_of(name))
    if not aliases:
        return upper
    lookup = F.create_map(*[F.lit(x) for pair in aliases for x in pair])
    return F.coalesce(F.try_element_at(lookup, upper), upper)


def bucket_ordinal(value: str | Column, buckets: Buckets) -> Column:
    """1-based bucket number; values past every edge and NULL take the last."""
    v = col_of(value)
    expr = None
    for i, edge in enumerate(buckets.edges, start=1):
        cond = v <= F.lit(edge) if buckets.closed_upper else v < F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(buckets.labels)))


def bucket_label(ordinal: str | Column, buckets: Buckets) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in buckets.labels]), col_of(ordinal))


def safe_ratio(num: str | Column, den: str | Column, default=0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0 or NULL."""
    ratio = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def percent_change(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev * 100``; NULL when prev is 0 or NULL."""
    c, p = col_of(cur).cast("double"), col_of(prev).cast("double")
    return F.when(p != 0, (c - p) / p * 100.0)


def direction(cur: str | Column, prev: str | Column) -> Column:
    c, p = col_of(cur), col_of(prev)
    return F.when(c > p, "up").when(c < p, "down").otherwise("flat")


def round_half_up(x: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (SQL ``ROUND``) and keep a double."""
    return F.round(col_of(x).cast("double"), scale)


def round_half_even(x: str | Column, scale: int = 0) -> Column:
    return F.bround(col_of(x).cast("double"), scale)


def day_number(ts: str | Column) -> Column:
    """Whole days since 1970-01-01 of a wall-clock timestamp or date."""
    return F.datediff(F.to_date(col_of(ts)), F.lit("1970-01-01").cast("date"))


def flag(c: str | Column) -> Column:
    """A boolean where NULL counts as not true."""
    return F.coalesce(col_of(c), F.lit(False))
