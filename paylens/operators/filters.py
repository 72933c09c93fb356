"""Row selections every report starts from.

Filters are applied before de-duplication so Catalyst pushes them into the
Parquet scan; repeated rows are exact copies, so filtering first does not
change which rows survive.

De-duplication is a ``distinct`` over the kept columns, which include the
row id: repeats are exact copies, so it keeps one row per id, and it plans
as a hash aggregate (``dropDuplicates`` on the id alone would keep its
string columns in a sort-based aggregate and sort every row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.config import PAID_STATUS
from paylens.functions.columns import in_campaign_scope, recipient_id, spread
from paylens.sources.first_times import paid_minimums, stored_first_times
from paylens.sources.tables import Tables

ADVANCE_COLUMNS = ("txn_id", "user_id", "company_id", "created_at", "amount", "destination")


def paid_advances(t: Tables, where: Column | None = None,
                  columns: tuple[str, ...] = ADVANCE_COLUMNS) -> DataFrame:
    """Paid-out advances (status exactly ``FINISH``), one row per ``txn_id``."""
    df = t.advances.filter(F.col("status") == F.lit(PAID_STATUS))
    if where is not None:
        df = df.filter(where)
    cols = tuple(dict.fromkeys(("txn_id",) + tuple(columns)))
    return spread(df.select(*cols), "txn_id").distinct()


def first_paid_time(t: Tables) -> DataFrame:
    """``(user_id, first_at)``: each user's first paid advance over all history.

    Taken from the table given to ``Tables.use_first_times``, else from the
    maintained one where it holds exactly the folder's present files,
    otherwise aggregated here. ``min`` is insensitive to repeated rows, so
    no de-duplication is needed and the aggregate combines map-side.
    """

    def find() -> DataFrame:
        stored = stored_first_times(t)
        return paid_minimums(t.advances) if stored is None else stored

    return t.memo("first_paid_time", find)


def advance_events(advances: DataFrame) -> DataFrame:
    """Distinct ``(user_id, created_at)``: advances of one user at one instant merge."""
    return advances.filter(F.col("user_id").isNotNull()).select("user_id", "created_at").distinct()


def scope_touches(t: Tables, where: Column | None = None,
                  columns: tuple[str, ...] = ("touch_id", "user", "channel", "sent_at")) -> DataFrame:
    """Campaign messages of the product, one row per ``touch_id``.

    ``user`` is the recipient parsed as a numeric account id (NULL when the
    text is not a whole number); such messages count as sent but never
    convert.
    """
    rules = t.settings.campaign
    df = t.touches.filter(in_campaign_scope("journey_name", rules))
    if where is not None:
        df = df.filter(where)
    df = df.withColumn("user", recipient_id("user_id"))
    cols = tuple(dict.fromkeys(("touch_id",) + tuple(columns)))
    return spread(df.select(*cols), "touch_id").distinct()


def active_members(members: DataFrame, with_account: bool = False) -> DataFrame:
    df = members.filter(F.col("resigned_on").isNull())
    return df.filter(F.col("user_id").isNotNull()) if with_account else df
