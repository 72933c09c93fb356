"""Plans of the near-duplicate operators: nothing that grows with the documents is gathered in Spark's driver."""

import contextlib
import io

from paylens.llm import components, near_duplicates


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _watch(monkeypatch) -> list[str]:
    """The plans of all results that are staged from now on."""
    plans = []
    for module in (components, near_duplicates):
        def staged(df, name, write=module.staged):
            plans.append(_plan(df))
            return write(df, name)

        monkeypatch.setattr(module, "staged", staged)
    return plans


# Texts made up for the test: two copies, two others and an empty one.
ROWS = [(1, "one two three four"), (2, "one two three four"), (3, "a b c"), (4, "a b c d e f g"), (5, None)]


def test_groups_are_found_without_broadcasts(spark, monkeypatch):
    plans = _watch(monkeypatch)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(ROWS, "doc_id long, text string"))
    plans.append(_plan(groups))
    assert len(plans) > 3 and not [p for p in plans if "Broadcast" in p]
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_copies_are_dropped_without_broadcasts(spark, monkeypatch):
    plans = _watch(monkeypatch)
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(ROWS, "doc_id long, text string"))
    plans.append(_plan(kept))
    assert not [p for p in plans if "Broadcast" in p]
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}
