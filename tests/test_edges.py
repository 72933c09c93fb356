"""Edge cases on small rows built here (all ids, names and amounts are made up for the tests)."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.config import FREQUENCY_BUCKETS, RECENCY_BUCKETS, VALUE_BUCKETS, HealthRules
from paylens.functions.columns import bucket_ordinal, campaign_id, recipient_id
from paylens.functions.periods import mtd_periods
from paylens.operators.intervals import MICROS_PER_DAY, asof_latest, count_in_range, interval_pairs, micros, time_slice
from paylens.plans import attribution, health, openings, returns
from paylens.sources.reports import month_partition_upsert, report_json_scan
from paylens.sources.tables import SCHEMAS, Tables

T0 = datetime(2026, 6, 10, 12, 0)
JOURNEY = "20260101-br-12345678901-crm-seg-a1-b1-advance-welcome"


def frames(spark, **rows):
    """Tables from row lists; tables not given are empty."""
    return Tables(spark, frames={name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS})


def advance(txn, user, at, amount="100.00", company=1, status="FINISH", dest="PIX"):
    return (txn, user, company, at, status, Decimal(amount), dest, at)


def touch(tid, user, at, channel="PUSH", journey=JOURNEY):
    return (tid, user, channel, journey, journey + "-step1", at, True, True, False, False, at)


def test_forward_window_bounds(spark):
    # A message at T converts an advance at T + 24h, not one at T or T + 24h + 1s.
    t = frames(spark, touches=[touch(1, "7", T0)], advances=[
        advance(10, 7, T0), advance(11, 7, T0 + timedelta(hours=24)),
        advance(12, 7, T0 + timedelta(hours=24, seconds=1)),
    ])
    pairs = attribution.touch_conversion_pairs(t).select("txn_id").collect()
    assert [r.txn_id for r in pairs] == [11]
    adv = t.advances.select("user_id", "created_at")
    counted = attribution.converting_touches(t.touches.withColumn("user", recipient_id("user_id")), adv,
                                             timedelta(hours=24)).collect()
    assert counted[0].conversions == 1


def test_lookback_bounds_and_tie(spark):
    # Messages at T, T - 7d + 1s and T - 7d before an advance at T: the first two pair.
    t = frames(spark, advances=[advance(10, 7, T0)], touches=[
        touch(1, "7", T0, "PUSH"), touch(2, "7", T0, "EMAIL"),
        touch(3, "7", T0 - timedelta(days=7) + timedelta(seconds=1)), touch(4, "7", T0 - timedelta(days=7)),
    ])
    pairs = attribution.lookback_touch_pairs(t).orderBy("rank").collect()
    assert [(r.touch_id, r.rank) for r in pairs] == [(2, 1), (1, 2), (3, 3)]
    last = attribution.asof_last_touch(t).collect()
    assert [(r.touch_id, r.channel) for r in last] == [(2, "EMAIL")]


def test_ranks_count_on_across_the_parts_of_a_window(spark):
    hours = [0, 0, 3, 20, 41, 43, 44, 90, 130, 167, 168, 200]
    sent = [touch(i, "7", T0 - timedelta(hours=h), [None, "SMS", "PUSH"][i % 3]) for i, h in enumerate(hours)]
    odd = [touch(90, None, T0), touch(91, "u-7", T0), (92, "7", *touch(92, "7", None)[2:10], T0), sent[0], sent[4]]
    paid = [advance(50, 7, T0), advance(51, 7, T0 - timedelta(hours=43)), advance(50, 7, T0)]
    t = frames(spark, touches=sent + odd, advances=[*paid, advance(52, None, T0), advance(53, 8, T0)])
    want = set()
    for txn, _, _, at, *_ in paid:
        near = [m for m in sent if at - timedelta(days=7) < m[5] <= at]
        near.sort(key=lambda m: (at - m[5], m[2] is None, m[2] or "", m[0]))
        want |= {(txn, m[0], rank) for rank, m in enumerate(near, 1)}
    pairs = attribution.lookback_touch_pairs(t).select("txn_id", "touch_id", "rank").collect()
    assert sorted(map(tuple, pairs)) == sorted(want)


def test_pairs_of_one_busy_day_spread_over_tasks(spark):
    times = [datetime(2026, 6, 10) + timedelta(minutes=20 * i) for i in range(60)]
    t = frames(spark, advances=[advance(i, 7, at) for i, at in enumerate(times)],
               touches=[touch(i, "7", at) for i, at in enumerate(times)])
    pairs = attribution.touch_conversion_pairs(t).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.touch_id, r.txn_id) for r in pairs) == [(i, j) for i in range(60) for j in range(i + 1, 60)]
    assert len({r.task for r in pairs}) > 1


def test_calendar_window_counts_same_day(spark):
    probes = spark.createDataFrame([(1, datetime(2026, 6, 1, 18, 0))], "user bigint, sent_at timestamp_ntz")
    targets = spark.createDataFrame(
        [(1, datetime(2026, 6, 1, 9, 0)), (1, datetime(2026, 7, 1, 9, 0)), (1, datetime(2026, 7, 2, 9, 0))],
        "user bigint, created_at timestamp_ntz",
    )
    from paylens.functions.columns import day_number

    out = count_in_range(probes, targets, ["user"], day_number("sent_at"), day_number("created_at"), 0, 30, 1, "n")
    assert out.collect()[0].n == 2


def test_path_order_newest_first(spark):
    base = T0 - timedelta(hours=4)
    t = frames(spark, advances=[advance(10, 7, T0)], touches=[
        touch(1, "7", base, "PUSH"), touch(2, "7", base + timedelta(hours=1), "EMAIL"),
        touch(3, "7", base + timedelta(hours=2), "SMS"), touch(4, "7", base + timedelta(hours=3), "PUSH"),
    ])
    row = attribution.conversion_paths(t, date(2026, 1, 1), date(2026, 6, 20)).collect()[0]
    assert (row.path, row.n_channels, row.last_channel) == ("PUSH+SMS+EMAIL", 3, "PUSH")


def test_short_month_previous_period():
    assert mtd_periods(date(2024, 3, 31))["prev"] == (date(2024, 2, 1), date(2024, 2, 29))
    assert mtd_periods(date(2026, 6, 20))["prev"] == (date(2026, 5, 1), date(2026, 5, 20))


def test_bucket_edges(spark):
    df = spark.createDataFrame([(199.99, 3, 30), (200.0, 12, 31), (None, 13, 366)], "a double, n int, d int")
    out = df.select(
        bucket_ordinal("a", VALUE_BUCKETS).alias("a"),
        bucket_ordinal("n", FREQUENCY_BUCKETS).alias("n"),
        bucket_ordinal("d", RECENCY_BUCKETS).alias("d"),
    ).collect()
    assert [tuple(r) for r in out] == [(1, 2, 1), (2, 4, 2), (6, 5, 6)]


def test_recipient_and_campaign_id(spark):
    df = spark.createDataFrame(
        [
            (" 42 ", "20250101-12345678-a"),
            ("u-42", "20250101-br-1234567-x"),
            ("", "a_123456789_b"),
            ("7", "x-20250101-12345678-a"),
            (None, None),
        ],
        "u string, j string",
    )
    out = df.select(recipient_id("u").alias("r"), campaign_id("j").alias("c")).collect()
    # A leading date has nothing before it and is skipped; a delimited one is the first match.
    assert [tuple(r) for r in out] == [
        (42, "12345678"), (None, None), (None, "123456789"), (7, "20250101"), (None, None),
    ]


def test_freshness_thresholds(spark):
    now = datetime(2026, 7, 1, 8, 0)
    rows = [
        ("a", 1, now - timedelta(hours=26), None),
        ("b", 1, now - timedelta(hours=26, seconds=1), None),
        ("c", 1, now - timedelta(hours=72), None),
        ("d", 1, now - timedelta(hours=72, seconds=1), None),
        ("e", 0, None, None),
        ("f", 1, now + timedelta(hours=1), None),
    ]
    profile = spark.createDataFrame(rows, health.PROFILE_SCHEMA)
    out = {r.table_name: r.status for r in health.freshness_status(profile, now, HealthRules()).collect()}
    assert out == {"a": "ok", "b": "warn", "c": "warn", "d": "error", "e": "error", "f": "ok"}
    summary = health.health_summary(health.freshness_status(profile, now, HealthRules())).collect()[0]
    assert (summary.ok, summary.warn, summary.error, summary.label) == (2, 2, 2, "attention")


def test_row_count_drift_alarms_once(spark):
    store = tempfile.mkdtemp(prefix="run-drift-")
    statuses = []
    for day, n in enumerate([10, 12, 11, 11]):
        t = frames(spark, prices=[(f"C{i}", Decimal("0.01"), "sent") for i in range(n)])
        now = datetime(2026, 7, 1 + day, 8, 0)
        statuses.append(health.row_count_drift(t, ("prices",), now, store).collect()[0].status)
    assert statuses == ["ok", "ok", "error", "ok"]


def test_month_upsert_replaces_only_recomputed_months(spark):
    path = tempfile.mkdtemp(prefix="run-upsert-") + "/history"
    schema = "channel string, users bigint, month string"
    month_partition_upsert(spark.createDataFrame([("PUSH", 1, "2026-01"), ("PUSH", 2, "2026-02")], schema), path)
    month_partition_upsert(spark.createDataFrame([("SMS", 5, "2026-02"), ("SMS", 6, "2026-03")], schema), path)
    out = month_partition_upsert(spark.createDataFrame([], schema), path)
    assert sorted(tuple(r) for r in out.collect()) == [("PUSH", 1, "2026-01"), ("SMS", 5, "2026-02"), ("SMS", 6, "2026-03")]


def test_malformed_report_record_raises(spark):
    path = tempfile.mkdtemp(prefix="run-json-")
    with open(f"{path}/part.json", "w") as f:
        f.write('{"segment": "public", "users": 3}\n{"segment": "private", "users": "many"}\n')
    with pytest.raises(Exception):
        report_json_scan(spark, path, "segment string, users bigint").collect()


events = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 20)), max_size=25)


@settings(max_examples=15, deadline=None)
@given(probes=events, targets=events, lo=st.integers(-6, 3), width=st.integers(0, 6))
def test_count_in_range_matches_brute_force(spark, probes, targets, lo, width):
    hi = lo + width
    p = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(probes)], "id int, k int, v bigint")
    t = spark.createDataFrame(targets, "k int, v bigint")
    got = {r.id: r.n for r in count_in_range(p, t, ["k"], F.col("v"), F.col("v"), lo, hi, 4, "n").collect()}
    want = {
        i: sum(1 for tk, tv in targets if k is not None and tk == k and v + lo <= tv <= v + hi)
        for i, (k, v) in enumerate(probes)
    }
    assert got == want


def test_a_busy_day_of_one_user_spreads_over_its_hours(spark):
    # One user with a message every two minutes of a day and an advance every hour and a half.
    minute = MICROS_PER_DAY // 1440
    day = 20_000 * MICROS_PER_DAY
    sent = [day + i * 2 * minute for i in range(720)]
    paid = [day + i * 90 * minute for i in range(30)]
    p = spark.createDataFrame([(7, v) for v in sent], "k int, v bigint")
    t = spark.createDataFrame([(7, v) for v in paid], "k int, v bigint")
    per_group = p.groupBy("k", time_slice(F.col("v"), MICROS_PER_DAY).alias("s")).count().collect()
    assert len(per_group) == 24 and max(r["count"] for r in per_group) == 30
    rows = count_in_range(p, t, ["k"], F.col("v"), F.col("v"), 1, MICROS_PER_DAY, MICROS_PER_DAY, "n").collect()
    assert {r.v: r.n for r in rows} == {v: sum(v < a <= v + MICROS_PER_DAY for a in paid) for v in sent}


def test_asof_and_pairs_agree_with_brute_force_on_a_hot_user(spark):
    # One heavy recipient with many messages around each advance, plus one light one.
    msgs = [touch(i, "7", T0 - timedelta(hours=i * 5), "PUSH" if i % 2 else "EMAIL") for i in range(1, 60)]
    msgs += [touch(100, "8", T0 - timedelta(hours=1))]
    advs = [advance(10 + i, 7, T0 - timedelta(days=i)) for i in range(0, 10)] + [advance(50, 8, T0)]
    t = frames(spark, touches=msgs, advances=advs)
    got = {(r.user_id, r.created_at): r.touch_id for r in attribution.asof_last_touch(t).collect()}
    want = {}
    for _, user, _, at, *_ in advs:
        cands = [(m[5], m[2], m[0]) for m in msgs if int(m[1]) == user and at - timedelta(days=7) < m[5] <= at]
        if cands:
            best = sorted(cands, key=lambda c: (-c[0].timestamp(), c[1], c[2]))[0]
            want[(user, at)] = best[2]
    assert got == want
    events_df = t.advances.select("user_id", "created_at")
    cands_df = t.touches.select(recipient_id("user_id").alias("user_id"), "sent_at", "touch_id", "channel")
    found = asof_latest(events_df, cands_df, ["user_id"], "created_at", "sent_at", timedelta(days=7),
                        ["touch_id"], [("channel", True), ("touch_id", True)])
    assert found.count() == len(want)
    pairs = interval_pairs(events_df, cands_df, "user_id", "created_at", "sent_at", -timedelta(days=7), timedelta(0))
    brute = sum(1 for a in advs for m in msgs
                if int(m[1]) == a[1] and a[3] - timedelta(days=7) < m[5] <= a[3])
    assert pairs.count() == brute
    assert micros(F.lit(datetime(1970, 1, 2)).cast("timestamp_ntz")) is not None


def test_asof_can_keep_events_without_a_message(spark):
    week = timedelta(days=7)
    events = spark.createDataFrame([(7, T0), (7, T0 + week), (7, None), (8, T0), (None, T0)], "user_id bigint, created_at timestamp_ntz")
    sent = spark.createDataFrame([(7, T0, 1), (7, None, 2), (9, T0, 3)], "user_id bigint, sent_at timestamp_ntz, touch_id bigint")
    found = asof_latest(events, sent, ["user_id"], "created_at", "sent_at", week, ["touch_id"], [("touch_id", True)], keep_all=True)
    assert {(r.user_id, r.created_at): (r.sent_at, r.touch_id) for r in found.collect()} == {
        (7, T0): (T0, 1), (7, T0 + week): (None, None), (7, None): (None, None), (8, T0): (None, None), (None, T0): (None, None),
    }
    assert found.count() == 5


def test_trend_months_stand_alone_and_match_the_month_report(spark):
    # A message late on 31 May and an advance on 1 June fall in different months: no conversion.
    late_may = datetime(2026, 5, 31, 23, 0)
    t = frames(
        spark,
        touches=[touch(1, "7", late_may), touch(2, "8", datetime(2026, 6, 3, 9, 0), "EMAIL")],
        advances=[advance(10, 7, datetime(2026, 6, 1, 0, 30)), advance(11, 8, datetime(2026, 6, 3, 10, 0))],
        prices=[("email ", Decimal("0.5"), "sent")],
    )
    as_of = date(2026, 6, 20)
    rows = {(r.month, r.channel): r for r in attribution.channel_conversion_trend(t, as_of, 6).collect()}
    assert set(rows) == {("2026-05", "PUSH"), ("2026-06", "EMAIL")}
    assert rows[("2026-05", "PUSH")].converted == 0
    june = rows[("2026-06", "EMAIL")]
    assert (june.sent, june.converted, june.cost, june.cac) == (1, 1, 0.5, 0.5)
    month = {r.channel: r for r in attribution.channel_cost(t, as_of).collect()}
    assert set(month) == {"EMAIL"}
    assert (month["EMAIL"].sent, month["EMAIL"].converted, month["EMAIL"].cac) == (1, 1, 0.5)


def test_shortfall_counts_only_under_deducted_documents(spark):
    rec = spark.createDataFrame(
        [
            ("a", 5, date(2026, 6, 1), Decimal("100.00"), Decimal("60.00"), Decimal("40.00"), "debt"),
            ("b", 5, date(2026, 6, 1), Decimal("50.00"), Decimal("80.00"), Decimal("-30.00"), "credit"),
            ("c", 5, date(2026, 6, 1), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), "settled"),
        ],
        "document string, account_id bigint, payroll_month date, advanced decimal(28,2), deducted decimal(28,2),"
        " balance decimal(38,2), state string",
    )
    from paylens.plans import timing

    r = timing.repayment_shortfall(rec).collect()[0]
    assert (r.documents, r.shortfall, r.debt_documents, r.debt_share_pct) == (3, Decimal("40.00"), 1, 33.33)


def test_first_and_repeat_in_one_month_and_channel(spark):
    # User 7's first advance and a later one both follow a PUSH message in June;
    # user 8's only June advance follows an earlier paid one in May.
    t = frames(
        spark,
        touches=[touch(1, "7", T0 - timedelta(hours=1)), touch(2, "7", T0 + timedelta(hours=1)),
                 touch(3, "8", T0 - timedelta(hours=2))],
        advances=[advance(10, 7, T0), advance(11, 7, T0 + timedelta(hours=2)),
                  advance(12, 8, datetime(2026, 5, 2)), advance(13, 8, T0)],
    )
    rows = attribution.last_touch_attribution(t, date(2026, 6, 1), date(2026, 6, 20)).collect()
    assert {(r.month, r.channel, r.kind, r.users) for r in rows} == {
        ("2026-06", "PUSH", "first", 1), ("2026-06", "PUSH", "repeat", 2),
    }


def test_employer_alias_matches_the_exact_upper_cased_name(spark):
    # Made-up employer names; only the exact upper-cased, accented name takes the alias.
    from paylens.functions.columns import employer_label

    df = spark.createDataFrame([("Prefeitura de São Teste",), ("Prefeitura de Sao Teste",), (" acme ",), (None,)], "n string")
    aliases = (("PREFEITURA DE SÃO TESTE", "PREF. SÃO TESTE"),)
    out = [r[0] for r in df.select(employer_label("n", aliases)).collect()]
    assert out == ["PREF. SÃO TESTE", "PREFEITURA DE SAO TESTE", " ACME ", None]
    assert [r[0] for r in df.select(employer_label("n")).collect()] == [
        "PREFEITURA DE SÃO TESTE", "PREFEITURA DE SAO TESTE", " ACME ", None,
    ]


def test_broadcast_only_within_the_row_bound(spark):
    import contextlib
    import io

    from paylens.operators.dimensions import bounded_broadcast

    df = spark.createDataFrame([(1,), (2,), (3,)], "k int")

    def hinted(frame):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            frame.explain(True)
        return "strategy=broadcast" in out.getvalue()

    assert hinted(bounded_broadcast(df, 3))
    assert not hinted(bounded_broadcast(df, 2))


def test_employees_keep_their_segment_without_a_known_group(spark):
    at = datetime(2026, 6, 10)
    companies = [(1, 77, "A", "public", "SP", "X", at), (2, 1, "B", "public", "SP", "X", at), (3, None, "C", None, "SP", "X", at)]
    members = [(i, i, i, f"d{i}", None, at) for i in (1, 2, 3, 4)]
    t = frames(spark, companies=companies, members=members, touches=[touch(i, str(i), at) for i in (1, 2, 3, 4)])
    rows = attribution.segment_conversion(t, date(2026, 6, 20)).collect()
    assert [(r.segment, r.reached) for r in rows] == [("public", 1)]


def test_one_accounts_many_messages_are_banded_by_the_week_before(spark):
    touches = [touch(i, "7", T0 + timedelta(hours=i)) for i in range(400)] + [touch(900, "7", T0), touch(901, "x", T0)]
    bands = {r.band: r.messages for r in returns.contact_pressure(frames(spark, touches=touches)).collect()}
    # Two messages share the first instant; neither counts for the other.
    assert bands == {"0": 2, "2-3": 2, "4-6": 3, "7-12": 6, "13+": 388}


def test_openings_views_keep_the_calendar_of_the_whole_cube(spark):
    cube = spark.createDataFrame(
        [("2026-05", 3, "public", "A", "SP", 4), ("2026-05", 9, "public", "A", "SP", 2),
         ("2026-06", 5, "private", "B", "SP", 1)],
        "month string, day int, segment string, employer string, region string, openings bigint")
    assert {r.month: r.openings for r in openings.openings_monthly(cube, employer="A").collect()} == {
        "2026-05": 6, "2026-06": 0}
    assert openings.openings_daily(cube, employer="A").count() == 0
    mtd = {r.segment: (r.cur, r.prev) for r in openings.openings_mtd(cube, ("public", "private"), employer="A").collect()}
    assert mtd == {"public": (0, 4), "private": (0, 0)}
    assert openings.openings_top_employers(cube, 4, employer="A").count() == 0
    share = {r.segment: r.openings for r in
             openings.openings_segment_share(cube, ("public", "private"), segment="private").collect()}
    assert share == {"public": 0, "private": 1}
