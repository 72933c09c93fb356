"""Reports with no single SQL statement, checked against brute force or exact round trips at sf0.01."""

import json
from decimal import ROUND_HALF_EVEN, Decimal

from table_rows import data_dir, duck_rows
from paylens.plans import eligibility, load_sql
from paylens.sources.tables import Tables

EXACT_REACH = """
SELECT journey_name, channel,
       count(DISTINCT touch_id) AS messages,
       count(DISTINCT trim(user_id)) AS users,
       count(DISTINCT CASE WHEN is_delivered THEN trim(user_id) END) AS delivered_users
FROM touches GROUP BY journey_name, channel
"""


def _whole_pct(num, den):
    if not den:
        return None
    return int((Decimal(num) * 100 / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def _oracle_row(name, folder):
    cols, rows = duck_rows(load_sql(name), folder)
    return cols, rows


def test_eligibility_rates_follow_the_stage_counts(spark):
    folder = data_dir("0.01")
    fcols, frows = _oracle_row("eligibility_funnel", folder)
    ccols, crows = _oracle_row("account_coverage", folder)
    f = dict(zip(fcols, frows[0]))
    c = dict(zip(ccols, crows[0]))
    overall = {
        "account_pct": _whole_pct(c["with_account"], c["total"]),
        "limit_pct": _whole_pct(f["with_limit"], f["all_users"]),
        "mau_pct": _whole_pct(f["mau_any"], f["all_users"]),
        "transacting_pct": _whole_pct(f["transacting"], f["mau_any_with_limit"]),
        "no_account_pct": _whole_pct(c["without_account"], c["total"]),
        "no_limit_pct": _whole_pct(f["without_limit"], f["all_users"]),
    }
    overall["drop_account_pct"] = 100 - overall["account_pct"]
    overall["drop_limit_pct"] = 100 - _whole_pct(f["with_limit"], c["with_account"])
    overall["drop_mau_pct"] = 100 - _whole_pct(f["mau_any_with_limit"], f["with_limit"])
    overall["drop_transacting_pct"] = 100 - overall["transacting_pct"]

    scols, srows = _oracle_row("eligibility_by_segment", folder)
    expected = {"overall": overall}
    for row in srows:
        s = dict(zip(scols, row))
        mau = s["mau_with_limit"] + s["mau_without_limit"]
        expected[s["segment"]] = {
            "account_pct": _whole_pct(s["users"], s["members"]),
            "limit_pct": _whole_pct(s["with_limit"], s["users"]),
            "mau_pct": _whole_pct(mau, s["users"]),
            "transacting_pct": _whole_pct(s["transacting"], s["mau_with_limit"]),
            "no_account_pct": _whole_pct(s["no_account"], s["members"]),
            "no_limit_pct": _whole_pct(s["without_limit"], s["users"]),
        }
    t = Tables(spark, folder)
    got = {r.scope: r.asDict() for r in eligibility.eligibility_rates(t, t.settings.dates.usage_as_of).collect()}
    assert got.keys() == expected.keys()
    for scope, rates in expected.items():
        for name, value in rates.items():
            assert got[scope][name] == value, (scope, name)


def test_usage_page_sections_round_trip(spark, tmp_path):
    folder = data_dir("0.01")
    t = Tables(spark, folder)
    as_of = t.settings.dates.usage_as_of
    page = eligibility.usage_profile_refresh(t, as_of, str(tmp_path / "page")).collect()
    assert {r.as_of for r in page} == {as_of}
    sections = {
        "eligibility_funnel": eligibility.eligibility_funnel(t, as_of),
        "account_coverage": eligibility.account_coverage(t),
        "eligibility_by_segment": eligibility.eligibility_by_segment(t, as_of),
        "eligibility_rates": eligibility.eligibility_rates(t, as_of),
        "monthly_history": eligibility.monthly_history(t, as_of),
        "frequency_distribution": eligibility.frequency_distribution(t, as_of),
        "value_distribution": eligibility.value_distribution(t, as_of),
        "recency_distribution": eligibility.recency_distribution(t, as_of),
        "destination_mix": eligibility.destination_mix(t, as_of),
    }
    assert {r.section for r in page} == set(sections)
    for name, df in sections.items():
        stored = sorted(json.dumps(json.loads(r.payload), sort_keys=True) for r in page if r.section == name)
        direct = sorted(json.dumps(json.loads(j), sort_keys=True) for j in df.toJSON().collect())
        assert stored == direct, name
