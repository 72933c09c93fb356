"""Report periods as literal bounds, so filters reach the Parquet scan.

Bounds are computed on the driver from the as-of date (no clock reads) and
applied as half-open ``[start, end)`` timestamp ranges on the raw column,
which Catalyst pushes into the scan; formatted-date comparisons would not be.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.sources.tables import ts_literal


def month_start(d: date) -> date:
    return d.replace(day=1)


def add_months(d: date, n: int) -> date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    m += 1
    return date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def mtd_periods(as_of: date) -> dict[str, tuple[date, date]]:
    """Inclusive day ranges of this month to date and the same days last month.

    The previous period stops at the same day of month, or at the end of a
    shorter month (as_of 03-31 gives 1-29 February in a leap year).
    """
    cur_start = month_start(as_of)
    prev_start = add_months(cur_start, -1)
    last = calendar.monthrange(prev_start.year, prev_start.month)[1]
    prev_end = prev_start.replace(day=min(as_of.day, last))
    return {"cur": (cur_start, as_of), "prev": (prev_start, prev_end)}


def day_range(ts: str | Column, first: date, last: date) -> Column:
    """``first 00:00 <= ts < (last + 1) 00:00`` on a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(first)) & (c < ts_literal(last + timedelta(days=1)))


def time_range(ts: str | Column, start: date | datetime, end: date | datetime) -> Column:
    """Half-open ``start <= ts < end``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def period_tag(ts: str | Column, periods: dict[str, tuple[date, date]]) -> tuple[Column, Column]:
    """``(tag, keep)``: the period name of each row and a scan filter for all periods."""
    tag = None
    keep = None
    for name, (first, last) in periods.items():
        cond = day_range(ts, first, last)
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
        keep = cond if keep is None else keep | cond
    return tag, keep


def rolling_year_start(as_of: date, months: int = 12) -> date:
    """Same day ``months`` months back (2026-06-28 gives 2025-06-28)."""
    return add_months(as_of, -months)


def months_back_start(as_of: date, months: int) -> date:
    """First day of the month ``months`` months before that of ``as_of``."""
    return add_months(month_start(as_of), -months)
