"""The stored first-advance table: incremental refreshes equal a full build (ids and amounts are made up)."""

from datetime import datetime, timedelta
from decimal import Decimal
from paylens.operators.filters import first_paid_time
from paylens.sources.first_times import (
    current_first_times,
    first_paid_times_refresh,
    first_paid_times_refresh_job,
    stored_first_times,
)
from paylens.sources.tables import SCHEMAS, Tables

DAY1 = datetime(2026, 6, 1, 9, 0)
DAY5 = datetime(2026, 6, 5, 9, 0)


def paid(txn, user, created, loaded, status="FINISH"):
    return (txn, user, 1, created, status, Decimal("100.00"), "PIX", loaded)


FIRST_LOAD = [
    paid(1, 7, datetime(2026, 5, 30), DAY1),
    paid(1, 7, datetime(2026, 5, 30), DAY1),                  # repeated row
    paid(2, None, datetime(2026, 1, 1), DAY1),                # no user: never counted
    paid(3, 8, datetime(2026, 5, 31), DAY1, status="finish"),  # not paid out
]
SECOND_LOAD = [
    paid(4, 7, datetime(2026, 5, 2), DAY5),                   # late row, earlier than the stored time
    paid(5, 8, datetime(2026, 6, 4), DAY5),                   # user 8's first paid advance
    paid(6, 9, datetime(2026, 6, 3), DAY5 + timedelta(hours=1)),
]


def tables(spark, rows):
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["advances"] = spark.createDataFrame(rows, SCHEMAS["advances"])
    return Tables(spark, frames=frames)


def as_dict(df):
    return {r.user_id: r.first_at for r in df.collect()}


def test_refreshes_equal_a_full_build(spark, tmp_path):
    store = str(tmp_path / "first_times")
    first = first_paid_times_refresh(tables(spark, FIRST_LOAD), store)
    assert as_dict(first) == {7: datetime(2026, 5, 30)}
    everything = tables(spark, FIRST_LOAD + SECOND_LOAD)
    second = first_paid_times_refresh(everything, store)
    full = as_dict(first_paid_time(tables(spark, FIRST_LOAD + SECOND_LOAD)))
    assert as_dict(second) == full == {
        7: datetime(2026, 5, 2), 8: datetime(2026, 6, 4), 9: datetime(2026, 6, 3),
    }
    version, through = current_first_times(spark, store)
    assert through == DAY5 + timedelta(hours=1)
    # Nothing new loaded: the same version comes back.
    again = first_paid_times_refresh(everything, store)
    assert current_first_times(spark, store)[0] == version
    assert as_dict(again) == full


def test_reports_choose_the_store_while_its_files_are_the_folders(spark, tmp_path):
    folder = str(tmp_path / "tables")

    def check(used):
        t = Tables(spark, folder)
        assert (stored_first_times(t) is not None) == used
        assert as_dict(first_paid_time(t)) == as_dict(first_paid_time(Tables(spark, frames={"advances": t.advances})))

    spark.createDataFrame(FIRST_LOAD, SCHEMAS["advances"]).coalesce(1).write.parquet(f"{folder}/advances.parquet")
    check(used=False)
    first_paid_times_refresh_job(spark, folder)
    check(used=True)
    spark.createDataFrame(SECOND_LOAD, SCHEMAS["advances"]).coalesce(1).write.mode("append").parquet(f"{folder}/advances.parquet")
    check(used=False)
    assert as_dict(first_paid_times_refresh_job(spark, folder)) == {7: datetime(2026, 5, 2), 8: datetime(2026, 6, 4), 9: datetime(2026, 6, 3)}
    check(used=True)
    # The files are replaced by others without the late row: a time can only grow by building anew.
    spark.createDataFrame(FIRST_LOAD, SCHEMAS["advances"]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/advances.parquet")
    check(used=False)
    assert as_dict(first_paid_times_refresh_job(spark, folder)) == {7: datetime(2026, 5, 30)}
    check(used=True)
