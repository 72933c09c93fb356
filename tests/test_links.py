"""Links between tables, on rows made up for the test."""

from datetime import datetime

from paylens.plans.links import LINKS, broken_links_check
from paylens.sources.reports import current_version
from paylens.sources.tables import Tables, empty_frame

AT = datetime(2026, 5, 1)


def _tables(spark, **rows):
    names = {name for link in LINKS for name in (link[0], link[2])}
    frames = {name: empty_frame(spark, name) for name in names}
    for name, made in rows.items():
        frames[name] = spark.createDataFrame(made, frames[name].schema)
    return Tables(spark, frames=frames)


def _message(n, user):
    return (n, user, "SMS", "j", "a", AT, True, True, False, False, AT)


def test_recipients_are_found_as_numbers_and_broken_ones_are_written(spark, tmp_path):
    texts = ["7", " 7 ", "007", "8", "8 ", "u-7", "99999999999999999999", None, "", "  "]
    t = _tables(spark, touches=[_message(n, user) for n, user in enumerate(texts)], app_users=[(7, "d", AT), (None, None, None)])
    out = str(tmp_path / "links")
    rows = {r.link: tuple(r)[1:] for r in broken_links_check(t, out).collect()}
    assert rows["touches.user_id"] == (10, 3, 4, 3, 40.0)
    written = {tuple(r) for r in spark.read.parquet(current_version(spark, out)).collect()}
    assert written == {("touches.user_id", "8", 2), ("touches.user_id", "u-7", 1), ("touches.user_id", "99999999999999999999", 1)}


def test_empty_tables_still_give_every_link(spark, tmp_path):
    rows = broken_links_check(_tables(spark), str(tmp_path / "links")).collect()
    assert {tuple(r) for r in rows} == {(f"{table}.{column}", 0, 0, 0, 0, 0.0) for table, column, _, _ in LINKS}
