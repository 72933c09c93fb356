"""Streaming jobs over landing files the tests write (all ids, names and amounts are made up)."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from paylens.sources.tables import SCHEMAS, Tables
from paylens.streaming.jobs import _write_batch, stream_mtd_transactions, stream_touch_conversions

JOURNEY = "20260101-br-12345678901-crm-seg-a1-b1-advance-welcome"
T0 = datetime(2026, 6, 10, 12, 0)


def touch(tid, user, at, loaded=None):
    return (tid, user, "PUSH", JOURNEY, JOURNEY + "-step1", at, True, True, False, False, loaded or at)


def advance(txn, user, at, company=1, status="FINISH", loaded=None):
    return (txn, user, company, at, status, Decimal("100.00"), "PIX", loaded or at)


def land(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def empty_tables(spark, **rows):
    return Tables(spark, frames={n: spark.createDataFrame(rows.get(n, []), s) for n, s in SCHEMAS.items()})


def test_conversion_pairs_continue_from_the_checkpoint(spark, tmp_path):
    touches, advances = str(tmp_path / "touches"), str(tmp_path / "advances")
    out, ckpt = str(tmp_path / "pairs"), str(tmp_path / "ckpt")
    t = empty_tables(spark)
    first_touches = [touch(1, "7", T0), touch(2, " 7 ", T0 + timedelta(hours=30)), touch(3, "u-8", T0)]
    first_advances = [advance(10, 7, T0 + timedelta(hours=24)), advance(11, 7, T0 + timedelta(hours=24, seconds=1))]
    land(spark, first_touches, "touches", touches)
    land(spark, first_advances, "advances", advances)
    stream_touch_conversions(t, touches, advances, out, ckpt)
    # The second load repeats a message and brings an advance for the second message, late.
    second_touches = [touch(2, " 7 ", T0 + timedelta(hours=30)), touch(4, "9", T0 - timedelta(days=90, hours=2))]
    second_advances = [advance(12, 7, T0 + timedelta(hours=40), loaded=T0 + timedelta(days=3)),
                       advance(13, 7, T0 - timedelta(hours=1)),
                       # A backfill: 90 days older than what has landed, with its message in the same load.
                       advance(14, 9, T0 - timedelta(days=90), loaded=T0 + timedelta(days=3))]
    land(spark, second_touches, "touches", touches)
    land(spark, second_advances, "advances", advances)
    pairs = stream_touch_conversions(t, touches, advances, out, ckpt).collect()

    all_touches = first_touches + second_touches
    all_advances = first_advances + second_advances
    want = {
        (tid, txn)
        for tid, user, *_rest in all_touches
        for txn, auser, _c, created, *_a in all_advances
        if user.strip().isdigit() and int(user.strip()) == auser
        and _rest[3] < created <= _rest[3] + timedelta(hours=24)
    }
    got = [(r.touch_id, r.txn_id) for r in pairs]
    assert len(got) == len(set(got))
    assert set(got) == want == {(1, 10), (2, 12), (4, 14)}


def test_a_late_message_meets_an_advance_of_an_earlier_run(spark, tmp_path):
    touches, advances = str(tmp_path / "touches"), str(tmp_path / "advances")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    t = empty_tables(spark)
    land(spark, [touch(1, "7", T0 + timedelta(days=120))], "touches", touches)
    land(spark, [advance(10, 7, T0), advance(11, 7, T0 + timedelta(days=121))], "advances", advances)
    stream_touch_conversions(t, touches, advances, out, ckpt)
    land(spark, [touch(2, "7", T0 - timedelta(hours=3), loaded=T0 + timedelta(days=121))], "touches", touches)
    pairs = stream_touch_conversions(t, touches, advances, out, ckpt).collect()
    assert sorted((r.touch_id, r.txn_id) for r in pairs) == [(1, 11), (2, 10)]


def test_month_to_date_rows_are_kept_in_a_table_and_count_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "advances"), str(tmp_path / "out"), tmp_path / "ckpt"
    t = empty_tables(spark)
    as_of = date(2026, 6, 20)
    land(spark, [advance(1, 7, datetime(2026, 6, 3)), advance(2, 8, datetime(2026, 5, 4))], "advances", landing)
    stream_mtd_transactions(t, landing, as_of, out, str(ckpt))
    # The second load repeats an advance and brings another one of the same user.
    land(spark, [advance(1, 7, datetime(2026, 6, 3)), advance(3, 7, datetime(2026, 6, 4))], "advances", landing)
    totals = stream_mtd_transactions(t, landing, as_of, out, str(ckpt))
    assert sorted((r.segment, r.period, r.users, r.txns, r.volume) for r in totals.collect()) == [
        ("pension", "cur", 1, 2, Decimal("200.00")), ("pension", "prev", 1, 1, Decimal("100.00")),
    ]
    assert not list(ckpt.rglob("state"))


def test_a_replayed_batch_replaces_only_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "pairs")
    for batch_id, touch_id in ((1, 10), (2, 20), (2, 21)):
        _write_batch(spark.createDataFrame([(touch_id,)], "touch_id bigint"), path, batch_id)
    stored = spark.read.schema("touch_id bigint, batch bigint").parquet(path).collect()
    assert sorted(map(tuple, stored)) == [(10, 1), (21, 2)]
