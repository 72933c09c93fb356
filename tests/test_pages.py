"""Page documents and campaign searches on small rows built here (names and numbers are made up for the tests)."""

import json
from collections import defaultdict
from datetime import date, timedelta

import pytest

from paylens.plans import pages
from paylens.sources.reports import current_version, stored_document
from test_edges import advance

SEGMENTS = ("public", "private", "group", "pension")


def month_rows(spark, attribution, mix=(), last=(), paths=()):
    frame = lambda rows, schema: spark.createDataFrame(list(rows), schema)
    return pages.attribution_months(
        frame(attribution, "month string, channel string, kind string, users long"),
        frame(mix, "month string, n_channels long, conversions long, users long"),
        frame(last, "month string, last_channel string, conversions long, users long"),
        frame(paths, "month string, rank int, path string, conversions long, users long"),
    )


def test_attribution_months_hold_every_part(spark):
    months = month_rows(
        spark,
        [("2026-01", "push", "repeat", 2), ("2026-01", "PUSH", "repeat", 3), ("2026-01", None, "first", 1), ("2026-01", "SMS", "first", 4)],
        mix=[("2026-01", 2, 5, 4), ("2026-01", 1, 9, 8)], last=[("2026-02", "push", 1, 1), ("2026-02", "PUSH", 2, 2)],
        paths=[("2026-01", 2, "A", 1, 1), ("2026-01", 1, "B+A", 3, 2)],
    )
    assert {name: kind for name, kind in months.dtypes if name != "month"} == pages.PAGE_PARTS
    rows = {r.month: [[tuple(x) for x in part] for part in r[1:]] for r in months.collect()}
    assert rows == {
        "2026-01": [[("first", "SMS", 4), ("first", None, 1), ("repeat", "PUSH", 5)], [(1, 9, 8), (2, 5, 4)], [], [("B+A", 3, 2), ("A", 1, 1)]],
        "2026-02": [[], [], [("PUSH", 2, 2), ("push", 1, 1)], []],
    }


def test_stored_attribution_outlives_a_run_that_lacks_its_month(spark, tmp_path):
    store = str(tmp_path / "page")

    def stored():
        return json.loads(stored_document(spark, store).first()["value"])

    def publish(*parts):
        pages.publish_attribution_page(month_rows(spark, *parts), store)

    publish([("2026-01", "SMS", "first", 4), ("2026-02", None, "first", 2)], [("2026-01", 1, 9, 8)], [("2026-01", "sms", 9, 8)], [("2026-01", 1, "A", 3, 2)])
    assert stored()["2026-01"] == {
        "attribution": {"first": {"SMS": 4}}, "mix": [{"n_channels": 1, "conversions": 9, "users": 8}],
        "last": {"sms": {"conversions": 9, "users": 8}}, "paths": [{"path": "A", "conversions": 3, "users": 2}],
    }
    publish([("2026-02", "PUSH", "repeat", 7)], [("2026-03", 1, 1, 1)])
    after = stored()
    assert list(after) == ["2026-01", "2026-02", "2026-03"]
    assert {m: v["attribution"] for m, v in after.items() if v.get("attribution")} == {
        "2026-01": {"first": {"SMS": 4}}, "2026-02": {"repeat": {"PUSH": 7}}}
    assert [m for m, v in after.items() if v.get("mix")] == ["2026-03"]
    assert not any(v.get("last") or v.get("paths") for v in after.values())
    before = current_version(spark, store)
    publish([])
    assert current_version(spark, store) == before


CUBE = [
    ("2026-04", 30, "public", "A", "SP", 3), ("2026-05", 2, "public", "A", "SP", 4), ("2026-05", 9, "public", "A", "RJ", 2),
    ("2026-05", 3, "private", "C", "SP", 1), ("2026-06", 1, "public", "B", "SP", 5), ("2026-06", 5, "public", "B", "SP", 2),
    ("2026-06", 5, "private", "A", "SP", 1), ("2026-06", 2, "mixed", "A", "SP", 4), ("2026-06", 4, "public", "D", "SP", 7),
]


def test_openings_page_matches_a_count_for_each_choice(spark):
    cube = spark.createDataFrame(CUBE, "month string, day int, segment string, employer string, region string, openings bigint")
    got = {(r.segment, r.employer): r for r in pages.openings_page(cube, SEGMENTS).collect()}
    choices = {(s, e) for _, _, seg, emp, _, _ in CUBE for s in (seg, None) for e in (emp, None)}
    assert set(got) == choices

    def rows(segment, employer):
        return [r for r in CUBE if segment in (None, r[2]) and employer in (None, r[3])]

    for (segment, employer), r in got.items():
        mine, days = rows(segment, employer), defaultdict(int)
        count = lambda rs: sum(x[5] for x in rs)
        for x in mine:
            if x[0] == "2026-06":
                days[x[1]] += x[5]
        cur, prev = sum(days.values()), count(x for x in mine if x[0] == "2026-05" and x[1] <= 5)
        assert [tuple(m) for m in r.monthly] == [(m, count(x for x in mine if x[0] == m)) for m in ("2026-04", "2026-05", "2026-06")]
        assert [tuple(d) for d in r.daily] == sorted(days.items())
        assert r["mean"] == (int(cur / len(days) + 0.5) if days else 0)
        assert (r.cur, r.prev, r.direction) == (cur, prev, "up" if cur > prev else "down" if cur < prev else "flat")
        assert r.change_pct == ((cur - prev) / prev * 100 if prev else None)
        known = count(x for x in rows(None, employer) if x[2] in SEGMENTS)
        assert r.share_pct == (pytest.approx(100 * count(mine) / known, abs=0.051) if segment in SEGMENTS else None)
    assert {k: r.rank for k, r in got.items() if r.rank} == {
        ("public", "B"): 1, ("public", "D"): 2, ("private", "A"): 1, ("mixed", "A"): 1}
    assert pages.openings_page(cube.limit(0), SEGMENTS).count() == 0


NAMED = "20260101-br-12345678901-crm-seg-a1-b1-advance-welcome"
DAY = timedelta(days=1)


def message(tid, user, at, journey, activity, channel="PUSH"):
    return (tid, user, channel, journey, activity, at, True, True, False, False, at)
