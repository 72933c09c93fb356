"""Month-end projections: what may influence them, and how good they are."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.plans.projection import month_end_projection
from paylens.sources.tables import SCHEMAS, Tables, empty_frame, ts_literal
from table_rows import data_dir

AS_OF = date(2026, 5, 21)


def _projected(spark, advances):
    return {r.company_id: (r.so_far, round(r.projected, 6)) for r in month_end_projection(Tables(spark, frames={"advances": advances}), AS_OF).collect()}


def test_rows_that_happen_or_land_later_change_nothing(spark):
    rows = spark.read.parquet(f"{data_dir()}/advances.parquet")
    now = ts_literal(AS_OF)
    known = _projected(spark, rows.filter((F.col("created_at") < now) & (F.col("loaded_at") < now)))
    assert known and known == _projected(spark, rows)
    assert all(projected >= float(so_far) for so_far, projected in known.values())


def test_closer_than_going_on_at_the_same_pace(spark):
    rows = spark.read.parquet(f"{data_dir('0.1')}/advances.parquet")
    paid = rows.filter((F.col("status") == "FINISH") & F.col("created_at").between(ts_literal(date(2026, 5, 1)), ts_literal(date(2026, 6, 1))))
    actual = {r.company_id: float(r.total or 0) for r in paid.distinct().groupBy("company_id").agg(F.sum("amount").alias("total")).collect()}
    found = _projected(spark, rows)
    missed = sum(abs(projected - actual.get(c, 0)) for c, (_, projected) in found.items())
    assert missed < 0.97 * sum(abs(float(so_far) * 31 / 20 - actual.get(c, 0)) for c, (so_far, _) in found.items())


def test_without_earlier_months_the_pace_goes_on(spark):
    at = datetime(2026, 5, 3)
    rows = [(1, 1, 5, at, "FINISH", Decimal(200), "PIX", at), (1, 1, 5, at, "FINISH", Decimal(200), "PIX", at),
            (2, 1, 6, at, "FINISH", None, "PIX", at), (3, 1, 7, at, "finish", Decimal(9), "PIX", at), (4, 1, None, at, "FINISH", Decimal(9), "PIX", at)]
    assert _projected(spark, spark.createDataFrame(rows, SCHEMAS["advances"])) == {5: (200, 310.0), 6: (0, 0.0)}
    assert _projected(spark, empty_frame(spark, "advances")) == {}
