"""People reached in any span, likely customers, next steps and late attribution."""

from datetime import date, datetime, timedelta

import pytest

from paylens.plans import audience, late_attribution, propensity, reach
from paylens.sources.reports import current_version
from paylens.sources.tables import SCHEMAS, Tables
from table_rows import data_dir, duck_rows
from test_edges import T0, advance, frames, touch

PEOPLE = """
WITH seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group' ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
)
SELECT 'advance' AS measure, COALESCE(s.segment, 'pension') AS part, CAST(created_at AS DATE) AS day, user_id
FROM advances v LEFT JOIN seg s ON s.company_id = v.company_id WHERE status = 'FINISH' AND user_id IS NOT NULL
UNION
SELECT 'message', channel, CAST(sent_at AS DATE), TRY_CAST(trim(user_id) AS BIGINT)
FROM touches WHERE regexp_full_match(trim(user_id), '[0-9]+')
"""


def test_any_span_is_counted_from_the_store(spark, tmp_path):
    folder = data_dir("0.01")
    store = str(tmp_path / "people")
    reach.daily_people(Tables(spark, folder)).write.parquet(store)
    stored = spark.read.parquet(store)
    first, last = date(2025, 3, 1), date(2025, 4, 15)
    rows = [r for r in duck_rows(PEOPLE, folder)[1] if r[3] is not None]

    def exact(a, b):
        people = {}
        for measure, part, day, user in rows:
            if a <= day <= b:
                for p in (part, reach.EVERYBODY):
                    people.setdefault((measure, p), set()).add(user)
        return {k: len(v) for k, v in people.items()}

    def close(got, want):
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())

    found = {}
    for r in reach.period_user_counts(stored, first, last, (1, 30)).collect():
        found.setdefault((r.last_day, r.days), {})[r.measure, r.part] = r.users
    for end in (first, date(2025, 3, 31), last):
        for days in (1, 30):
            close(found.get((end, days), {}), exact(end - timedelta(days=days - 1), end))
    for a, b in ((date(2025, 1, 3), date(2026, 5, 4)), (last, last)):
        close({(r.measure, r.part): r.users for r in reach.people_between(stored, a, b).collect()}, exact(a, b))


AS_OF = date(2026, 6, 1)


def area(scores, positive):
    """Share of pairs of a positive and another user that are in the right order; ties count half."""
    pairs = [(scores[a] > scores[b]) + 0.5 * (scores[a] == scores[b]) for a in scores if a in positive for b in scores if b not in positive]
    return sum(pairs) / len(pairs)


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("propensity") / "model")
    return out, {r.user_id: r.score for r in propensity.advance_propensity(Tables(spark, data_dir("0.01")), AS_OF, out).collect()}


def test_scores_rank_coming_customers(spark, scores):
    out, scores = scores
    folder = data_dir("0.01")
    paid = "SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL"
    rows = duck_rows(paid, folder)[1]
    start = datetime(2026, 6, 1)
    assert set(scores) == {u for _, u, at in rows if at < start} and all(0 <= s <= 1 for s in scores.values())
    june = {u for _, u, at in rows if start <= at < datetime(2026, 7, 1)}
    recent = dict.fromkeys(scores, 0)
    for _, u, at in rows:
        if start - timedelta(days=90) <= at < start:
            recent[u] += 1
    assert area(scores, june) >= area(recent, june) - 0.02
    earlier = {u for _, u, at in rows if at < datetime(2026, 5, 1)}
    share = len(earlier & {u for _, u, at in rows if datetime(2026, 5, 1) <= at < start}) / len(earlier)
    assert abs(sum(scores.values()) / len(scores) - share) < 0.1
    quality = spark.read.json(current_version(spark, f"{out}_quality")).first()
    assert quality["month"] == "2026-05-01" and 0.5 < quality["area_under_roc"] < 1 and quality["users"] == len(earlier)
    assert propensity.PipelineModel.load(current_version(spark, out)).stages[-1].numFeatures == len(propensity.FEATURES)


def test_later_rows_change_no_score(spark, scores, tmp_path):
    t = Tables(spark, data_dir("0.01"))
    names = {"advances": "created_at", "touches": "sent_at", "app_users": "opened_at"}
    earlier = {name: t.table(name).filter(f"{at} < '2026-06-01' OR {at} IS NULL") for name, at in names.items()}
    again = propensity.advance_propensity(Tables(spark, frames=earlier), AS_OF, str(tmp_path / "model")).collect()
    assert {r.user_id: r.score for r in again} == pytest.approx(scores[1], abs=1e-6)


def test_scores_without_anything_to_learn(spark, tmp_path):
    assert propensity.advance_propensity(frames(spark), AS_OF, str(tmp_path / "a")).count() == 0
    one = frames(spark, advances=[advance(1, 7, datetime(2026, 5, 3))])
    assert [tuple(r) for r in propensity.advance_propensity(one, AS_OF, str(tmp_path / "b")).collect()] == [(7, 0.0)]


def test_first_missing_step_counts(spark):
    at, day = datetime(2026, 6, 2), date(2026, 6, 21)
    members = [(i, None, 1, f"d{i}", None, at) for i in range(1, 6)] + [(9, None, 1, "d2", None, at), (8, None, 4, "d8", None, at), (7, None, 1, "d7", date(2026, 1, 1), at)]
    t = frames(
        spark, members=members, companies=[(1, 2, "A", "public", "SP", "X", at)],
        app_users=[(i, f"d{i}", at) for i in range(2, 6)] + [(20, "d2", None)],
        credit_limits=[(i, True, None, at) for i in (3, 4, 5)] + [(9, False, None, at)],
        activity_daily=[(i, day, True, True) for i in (2, 4, 5)],
        advances=[advance(1, 5, at), advance(2, 4, datetime(2026, 5, 31)), advance(3, 4, datetime(2026, 6, 29))],
        # A heavily messaged account; " 4 " is that of user 4, "04" isn't.
        touches=[touch(i, "5", at + timedelta(minutes=i)) for i in range(500)] + [touch(600, " 4 ", at), touch(601, "04", T0)],
    )
    rows = {r.document: (r.stage, r.last_advance, r.last_message) for r in audience.next_step_audience(t, date(2026, 6, 28)).collect()}
    assert rows == {
        "d1": ("no_account", None, None), "d2": ("no_limit", None, None), "d3": ("inactive", None, None),
        "d4": ("not_transacting", datetime(2026, 5, 31), at), "d5": ("transacting", at, at + timedelta(minutes=499)),
    }


def test_updated_attribution_equals_a_full_one(spark):
    since, week = datetime(2026, 6, 11), timedelta(days=7)
    late = lambda row: (*row[:-1], since + timedelta(days=1))
    advances = [advance(1, 7, T0), advance(2, 8, T0), late(advance(3, 7, T0 + timedelta(hours=5))), late(advance(4, 9, T0)), advance(5, 6, T0), advance(6, 5, T0)]
    touches = [
        touch(1, "7", T0 - timedelta(days=2)), late(touch(2, "7", T0 - timedelta(days=1))), late(touch(3, "8", T0 - week)),
        touch(4, "9", T0 - timedelta(hours=1)), touch(5, "6", T0, "SMS"), late(touch(6, "6", T0, "PUSH")), late(touch(7, "6", T0, None)),
        touch(8, "5", T0), late(touch(9, "5", T0)), late(touch(10, "5", T0 - timedelta(days=3))),
    ]
    t = frames(spark, advances=advances, touches=touches)
    before = late_attribution.event_attribution(t, since)
    after = late_attribution.updated_attribution(t, before, since)
    full = late_attribution.event_attribution(t, datetime(2027, 1, 1))
    assert sorted(map(str, after.collect())) == sorted(map(str, full.collect()))
    changes = {(r.user_id, r.created_at): (r.touch_id, r.change) for r in late_attribution.attribution_changes(before, after).collect()}
    assert changes == {
        (7, T0): (2, "changed"), (7, T0 + timedelta(hours=5)): (2, "new"), (8, T0): (None, "same"),
        (9, T0): (4, "new"), (6, T0): (6, "changed"), (5, T0): (8, "same"),
    }


def test_attribution_update_finds_new_advances_once(spark, tmp_path):
    # Once found, they are written, so that no later step reads the advances again.
    since = datetime(2026, 6, 11)
    rows = frames(spark, advances=[advance(1, 7, T0), (*advance(2, 8, T0)[:-1], since)], touches=[touch(1, "7", T0), touch(2, "8", T0)])
    for name in SCHEMAS:
        rows.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    t = Tables(spark, str(tmp_path))
    before = late_attribution.event_attribution(t, since).collect()
    stored = spark.createDataFrame(before, "user_id bigint, created_at timestamp_ntz, sent_at timestamp_ntz, touch_id bigint, channel string")
    after = late_attribution.updated_attribution(t, stored, since)
    assert not [file for file in after.inputFiles() if "/advances.parquet/" in file]
    assert sorted((r.user_id, r.touch_id) for r in after.collect()) == [(7, 1), (8, 2)]
