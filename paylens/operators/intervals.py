"""Time-window joins between messages and advances of the same user.

Work per user is messages x advances, and one account can receive a large
share of all messages, so nothing here keys a large shuffle or window on
the user alone.

* ``interval_pairs`` returns every matching pair (the pair is the result).
  It joins on the user and a time bucket a quarter of the window wide.
* ``count_so_far`` numbers rows in time order, so that the rank of a pair is
  a difference of two numbers and pairs need no sort of their own.
* ``count_in_range`` counts matches per row without forming pairs, and
  ``asof_latest`` finds the latest earlier row within a window. Both cut
  time into hours and solve each (user, hour) alone, so a busy day of one
  account spreads over many tasks. What earlier hours add is one summary
  row an hour (a count, or the latest message), found beforehand from rows
  already reduced to one per user and hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import spread

MICROS_PER_DAY = 86_400_000_000
BUCKETS_PER_WINDOW = 4


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a wall-clock timestamp, with no time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), c)


def as_micros(td: timedelta) -> int:
    return (td.days * 86_400 + td.seconds) * 1_000_000 + td.microseconds


def window_bucket(v: Column, span: timedelta) -> Column:
    """The quarter of a window of length ``span`` that a time in microseconds falls in."""
    return F.floor(v / F.lit(max(1, as_micros(span) // BUCKETS_PER_WINDOW)))


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, after: timedelta,
                   until: timedelta, include_start: bool = False, include_end: bool = True) -> DataFrame:
    """Pairs with the same ``key`` and ``left_ts + after <(=) right_ts <(=) left_ts + until``.

    The lower bound is open unless ``include_start``, the upper one closed
    unless ``include_end`` is false. ``left`` and ``right`` must not share
    column names other than ``key``. The join is an equi-join on ``(key,
    bucket)`` with the time bounds as a residual condition. A bucket is a
    quarter of the window, so a busy day of one account spreads over
    several tasks; each left row is copied to the (at most five) buckets
    that its window overlaps, so ``left`` should be the smaller side.
    """
    span, lt = until - after, micros(left_ts)
    first, last = (window_bucket(lt + F.lit(as_micros(bound)), span) for bound in (after, until))
    lb = left.withColumnRenamed(key, "_iv_lk").withColumn("_iv_lb", F.explode(F.sequence(first, last)))
    rb = right.withColumn("_iv_b", window_bucket(micros(right_ts), span))
    # Pairs can outnumber the rows that make them many times, so small partitions stay apart.
    # Times become numbers only once the rows have moved, so that the copies stay narrow.
    lb = spread(lb, "_iv_lk", "_iv_lb").withColumn("_iv_lt", lt)
    rb = spread(rb, key, "_iv_b").withColumn("_iv_rt", micros(right_ts))
    later = F.col("_iv_rt") - F.col("_iv_lt")
    lo, hi = F.lit(as_micros(after)), F.lit(as_micros(until))
    cond = (
        (F.col(key) == F.col("_iv_lk"))
        & (F.col("_iv_b") == F.col("_iv_lb"))
        & ((later >= lo) if include_start else (later > lo))
        & ((later <= hi) if include_end else (later < hi))
    )
    return rb.join(lb, cond, "inner").drop("_iv_b", "_iv_lk", "_iv_rt", "_iv_lb", "_iv_lt")


def time_slice(v: Column, unit_per_day: int) -> Column:
    """The hour (or the unit, where it is longer) that a numeric time falls in."""
    return F.floor(v / F.lit(max(1, unit_per_day // 24)))


def count_so_far(rows: DataFrame, key: str, ts: str, counted: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = number of ``counted`` rows of the same ``key`` up to each row, itself included.

    ``order`` sorts the rows that share an instant of ``ts``. Each hour is
    counted alone and starts from the sum of the hours before it. Rows
    without a key or a time drop out.
    """
    hourly = rows.withColumn("_iv_s", time_slice(micros(ts), MICROS_PER_DAY))
    hourly = hourly.filter(F.col(key).isNotNull() & F.col("_iv_s").isNotNull())
    w = Window.partitionBy(key, "_iv_s").orderBy(ts, *order).rowsBetween(Window.unboundedPreceding, 0)
    so_far = spread(hourly, key, "_iv_s").withColumn(out, F.count_if(counted).over(w))
    # An hour's last count is its sum. Taken from there, it needs no second reading and dealing out of the rows.
    hours = so_far.groupBy(key, "_iv_s").agg(F.max(out).alias("_iv_n"))
    earlier = Window.partitionBy(key).orderBy("_iv_s").rowsBetween(Window.unboundedPreceding, -1)
    before = spread(hours, key).select(key, "_iv_s", F.coalesce(F.sum("_iv_n").over(earlier), F.lit(0)).alias("_iv_n"))
    return so_far.join(before, [key, "_iv_s"]).withColumn(out, F.col(out) + F.col("_iv_n")).drop("_iv_s", "_iv_n")


def count_in_range(probes: DataFrame, targets: DataFrame, keys: list[str], probe_time: Column,
                   target_time: Column, lo: int, hi: int, unit_per_day: int, out: str) -> DataFrame:
    """Add ``out`` = number of targets with ``probe + lo <= target <= probe + hi``.

    Times are numbers (microseconds or days); ``unit_per_day`` says how many
    units make a day. A target counts for the probes from ``target - hi`` to
    ``target - lo``, so it enters the sort as +1 at the first and -1 after
    the second, and a running sum per key and time slice reads the count at
    every probe. Each slice with probes starts from the sum of the slices
    before it. Every probe row is kept; probes whose key has a NULL part get
    0. Linear after the sort, however many targets fall in one window.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    at = time_slice(F.col("_iv_v"), unit_per_day)
    p = probes.withColumn("_iv_v", probe_time).withColumn("_iv_o", F.lit(1)).withColumn("_iv_n", F.lit(0).cast("bigint"))
    # Rows without a key meet no target: their exact time spreads them.
    p = p.withColumn("_iv_s", F.when(has_key, at).otherwise(F.col("_iv_v")))
    edges = F.array(
        F.struct((target_time - F.lit(hi)).cast("bigint").alias("v"), F.lit(0).alias("o"), F.lit(1).alias("n")),
        F.struct((target_time - F.lit(lo)).cast("bigint").alias("v"), F.lit(2).alias("o"), F.lit(-1).alias("n")),
    )
    t = targets.filter(has_key).select(*keys, F.explode(edges).alias("_iv_e")).select(
        *keys, F.col("_iv_e.v").alias("_iv_v"), F.col("_iv_e.o").alias("_iv_o"),
        F.col("_iv_e.n").cast("bigint").alias("_iv_n"),
    ).withColumn("_iv_s", at)
    slice_cols = [*keys, "_iv_s", "_iv_o", "_iv_n"]
    slices = p.filter(has_key).select(*slice_cols).unionByName(t.select(*slice_cols)).groupBy(*keys, "_iv_s").agg(
        F.max(F.col("_iv_o") == 1).alias("_iv_p"), F.sum("_iv_n").alias("_iv_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_iv_s").rowsBetween(Window.unboundedPreceding, -1)
    carried = spread(slices, *keys).withColumn("_iv_n", F.sum("_iv_n").over(earlier)).filter(F.col("_iv_p") & (F.col("_iv_n") != 0))
    carried = carried.select(*keys, "_iv_s", "_iv_n", F.lit(0).alias("_iv_o"))
    stacked = p.unionByName(t, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # A carried sum has no time of its own and sorts first in its slice.
    w = Window.partitionBy(*keys, "_iv_s").orderBy(F.col("_iv_v").asc_nulls_first(), "_iv_o").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = spread(stacked, *keys, "_iv_s").withColumn(out, F.sum("_iv_n").over(w)).filter(F.col("_iv_o") == 1)
    return counted.drop("_iv_v", "_iv_o", "_iv_n", "_iv_s")


def asof_latest(events: DataFrame, candidates: DataFrame, keys: list[str], event_ts: str,
                cand_ts: str, lookback: timedelta, payload: list[str],
                tie_order: list[tuple[str, bool]], keep_all: bool = False) -> DataFrame:
    """For each event, the latest candidate with ``event - lookback < cand <= event``.

    ``payload`` columns of the winning candidate are added to the event;
    events without one are dropped, or get NULLs with ``keep_all``. Among candidates at the same instant
    the preference is ``tie_order``: ``(column, ascending)`` pairs, NULLs
    last. A running ``last`` per key and hour picks the winner; each hour
    with events also gets the winner of the latest earlier hour.
    """
    look = as_micros(lookback)
    at = time_slice(F.col("_iv_v"), MICROS_PER_DAY)
    ev = events.select(*events.columns, micros(F.col(event_ts)).alias("_iv_v"), F.lit(1).alias("_iv_o"))
    ev = ev.withColumn("_iv_s", at)
    cand_struct = F.struct(F.col(cand_ts).alias("_at"), *[F.col(c) for c in payload])
    tie_names = [f"_iv_t{i}" for i in range(len(tie_order))]
    cd = candidates.select(
        *keys,
        micros(F.col(cand_ts)).alias("_iv_v"),
        cand_struct.alias("_iv_c"),
        *[F.col(c).alias(n) for (c, _), n in zip(tie_order, tie_names)],
        F.lit(0).alias("_iv_o"),
    ).withColumn("_iv_s", at)
    best_first = [F.col("_iv_v").desc(), *[F.col(n).asc_nulls_last() if asc else F.col(n).desc_nulls_last()
                                           for (_, asc), n in zip(tie_order, tie_names)]]
    best = cd.withColumn("_iv_r", F.row_number().over(Window.partitionBy(*keys, "_iv_s").orderBy(*best_first)))
    best = best.filter(F.col("_iv_r") == 1).select(*keys, "_iv_s", "_iv_v", "_iv_c")
    hours = ev.select(*keys, "_iv_s").distinct().withColumn("_iv_e", F.lit(True))
    earlier = Window.partitionBy(*keys).orderBy("_iv_s").rangeBetween(Window.unboundedPreceding, -1)
    carried = best.unionByName(hours, allowMissingColumns=True).select(
        *keys, "_iv_s", "_iv_e",
        F.last("_iv_v", ignorenulls=True).over(earlier).alias("_iv_v"),
        F.last("_iv_c", ignorenulls=True).over(earlier).alias("_iv_c"),
    )
    # An hour that starts a whole look-back after the candidate has no event for it.
    starts = F.col("_iv_s") * F.lit(MICROS_PER_DAY // 24)
    carried = carried.filter(F.col("_iv_e") & (starts - F.col("_iv_v") < F.lit(look))).drop("_iv_e")
    stacked = ev.unionByName(cd, allowMissingColumns=True).unionByName(
        carried.withColumn("_iv_o", F.lit(0)), allowMissingColumns=True
    )
    # The winner must sort last: reverse each preference and put NULLs first.
    ties = [F.col(n).desc_nulls_first() if asc else F.col(n).asc_nulls_first()
            for (_, asc), n in zip(tie_order, tie_names)]
    w = Window.partitionBy(*keys, "_iv_s").orderBy(F.col("_iv_v"), F.col("_iv_o"), *ties).rowsBetween(
        Window.unboundedPreceding, 0
    )
    found = stacked.withColumn("_iv_w", F.last("_iv_c", ignorenulls=True).over(w)).filter(F.col("_iv_o") == 1)
    in_window = F.col("_iv_w").isNotNull() & (F.col("_iv_v") - micros(F.col("_iv_w._at")) < F.lit(look))
    found = found.withColumn("_iv_w", F.when(in_window, F.col("_iv_w"))) if keep_all else found.filter(in_window)
    return found.select(
        *events.columns, F.col("_iv_w._at").alias(cand_ts), *[F.col(f"_iv_w.{c}").alias(c) for c in payload]
    )
