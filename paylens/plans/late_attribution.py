"""The last message before each paid advance, stored and brought up to date after late rows.

A late message can only replace the stored one of advances in the week after
it, and a late advance only needs the messages of the week before it. So an
update reads the late rows, and of the others just what new advances need.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.dimensions import bounded_broadcast
from paylens.operators.filters import advance_events, paid_advances, scope_touches
from paylens.plans.attribution import last_touches
from paylens.sources.reports import output_root, publish_table, report_location, stage_table
from paylens.sources.tables import Tables, open_tables, ts_literal

EVENT = ["user_id", "created_at"]
TOUCH = ["sent_at", "touch_id", "channel"]


def _events(t: Tables, loaded: Column) -> DataFrame:
    return advance_events(paid_advances(t, loaded, ("user_id", "created_at")))


def _messages(t: Tables, where: Column) -> DataFrame:
    touches = scope_touches(t, where, ("user", "channel", "sent_at")).filter("user IS NOT NULL")
    return touches.withColumnRenamed("user", "user_id")


def _attributed(events: DataFrame, touches: DataFrame, lookback: timedelta) -> DataFrame:
    """Every event with its last message, NULL where it has none."""
    return last_touches(events, touches, lookback, keep_all=True).select(*EVENT, *TOUCH)


def event_attribution(t: Tables, loaded_before: datetime) -> DataFrame:
    """Each paid-advance event with its last message, from the rows landed before a time."""
    known = F.col("loaded_at") < ts_literal(loaded_before)
    return _attributed(_events(t, known), _messages(t, known), t.settings.campaign.lookback_window)


def _sooner(a: str, b: str) -> Column:
    """Whether message ``a`` comes before ``b`` in preference: the latest, then by channel (NULL last) and id."""

    def order(name: str) -> Column:
        touch = F.col(name)
        return F.struct(F.col(f"{name}.channel").isNull(), F.coalesce(touch["channel"], F.lit("")), touch["touch_id"])

    later = F.col(f"{a}.sent_at") > F.col(f"{b}.sent_at")
    return later | ((F.col(f"{a}.sent_at") == F.col(f"{b}.sent_at")) & (order(a) < order(b)))


def updated_attribution(t: Tables, stored: DataFrame, loaded_from: datetime) -> DataFrame:
    """``stored`` after the rows landed since: as if everything were computed anew from all rows."""
    lookback = t.settings.campaign.lookback_window
    late = F.col("loaded_at") >= ts_literal(loaded_from)
    known = stored.select(*EVENT, F.struct(*TOUCH).alias("known"))
    both = last_touches(known, _messages(t, late), lookback, keep_all=True).select(*EVENT, "known", F.struct(*TOUCH).alias("late"))
    better = F.col("late.sent_at").isNotNull() & (F.col("known.touch_id").isNull() | _sooner("late", "known"))
    revised = both.select(*EVENT, F.when(better, F.col("late")).otherwise(F.col("known")).alias("touch")).select(*EVENT, "touch.*")

    # Several steps read the new advances: they are found once and written.
    new = _events(t, late).join(stored.select(*EVENT), EVENT, "left_anti")
    new = stage_table(new, f"{output_root(t.spark)}/late_advances")
    first, last = new.agg(F.min("created_at"), F.max("created_at")).first()
    if first is None:
        return revised
    window = (F.col("sent_at") > ts_literal(first - lookback)) & (F.col("sent_at") <= ts_literal(last))
    users = bounded_broadcast(new.select("user_id").distinct(), t.settings.broadcast_max_rows)
    touches = _messages(t, window).join(users, "user_id", "left_semi")
    return revised.unionByName(_attributed(new, touches, lookback))


def attribution_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each event's last message now and before, and whether it is ``new``, ``same`` or ``changed``."""
    old = before.select(*EVENT, F.col("touch_id").alias("old_touch_id"), F.col("channel").alias("old_channel"), F.lit(True).alias("known"))
    change = F.when(F.col("known").isNull(), "new").when(F.col("touch_id").eqNullSafe(F.col("old_touch_id")), "same").otherwise("changed")
    return after.join(old, EVENT, "left").select(*EVENT, "touch_id", "channel", "old_touch_id", "old_channel", change.alias("change"))


def attribution_late_update_job(spark: SparkSession, path: str) -> DataFrame:
    """The attribution stored for all rows landed before June 2026, brought up to date with the later ones."""
    t = open_tables(spark, path)
    since, store = t.settings.dates.late_from, report_location(spark, path, "event_attribution")
    before = publish_table(event_attribution(t, since), store)
    after = publish_table(updated_attribution(t, before, since), store)
    return attribution_changes(before, after)
