"""Debts repaid oldest first, on made-up advances and deductions."""

from datetime import date, datetime
from decimal import Decimal

from paylens.plans import debts


class Few:
    """Only the table that the deductions are read from."""

    def __init__(self, deductions):
        self.deductions = deductions


def test_deductions_add_up_by_month(spark):
    rows = [("d", 1, date(2026, 4, 1), Decimal(5)), ("d", 1, date(2026, 3, 1), Decimal(7)), ("d", 1, date(2026, 3, 1), Decimal(-2)),
            ("d", 1, date(2026, 7, 1), Decimal(9)), ("e", 1, date(2026, 7, 1), Decimal(9))]
    deductions = spark.createDataFrame(rows, "document string, account_id long, payroll_month date, amount decimal(18,2)")
    (row,) = debts.covered_by_month(Few(deductions), date(2026, 6, 1)).collect()
    assert (row.document, row.covered) == ("d", 12)
    assert [(s.payroll_month.month, s.total) for s in row.steps] == [(3, 7), (4, 12)]


def test_older_advances_come_first_within_and_across_days(spark):
    at = datetime(2026, 5, 3, 10)
    rows = [(4, "d", 1, at, Decimal(4)), (3, "d", 1, at, Decimal(3)), (9, "d", 1, datetime(2026, 5, 1), Decimal(10)),
            (1, "d", 1, datetime(2026, 5, 4), Decimal(1)), (2, "d", 2, at, Decimal(2))]
    advances = spark.createDataFrame(rows, "txn_id long, document string, account_id long, created_at timestamp, amount decimal(18,2)")
    older = {r.txn_id: int(r.older) for r in debts.owed_before(advances).collect()}
    assert older == {9: 0, 3: 10, 4: 13, 1: 17, 2: 0}


def test_open_amounts_per_group(spark):
    rows = [(1, 2, Decimal(5)), (1, 2, Decimal(6)), (1, 0, Decimal(1)), (1, None, Decimal(0)), (2, 2, Decimal(3))]
    open_debts = spark.createDataFrame(rows, "account_id long, months_overdue int, open_amount decimal(28,2)")
    found = {(r.account_id, r.months_overdue): (r.advances, int(r.open_amount)) for r in debts.open_by_group(open_debts).collect()}
    assert found == {(1, 2): (2, 11), (1, 0): (1, 1), (2, 2): (1, 3)}
