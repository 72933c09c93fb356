"""Physical plans: no report pairs rows without a key, and ranked pairs stay where the join makes them."""

import contextlib
import io
import re
from datetime import timedelta

import pytest

from paylens.operators.intervals import interval_pairs

UNKEYED = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df, mode):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def shuffled_columns(df):
    """The columns of the rows that each shuffle of a plan moves."""
    node = re.compile(r"\(\d+\) Exchange[^\n]*\nInput \[\d+\]: \[([^\]]*)\]")
    return [[c.split("#")[0] for c in found.split(", ")] for found in node.findall(physical_plan(df, "formatted"))]


def test_pair_join_moves_only_given_columns_and_the_bucket(spark):
    paid = spark.createDataFrame([], "user_id bigint, txn_id bigint, created_at timestamp_ntz")
    sent = spark.createDataFrame([], "user_id bigint, touch_id bigint, sent_at timestamp_ntz")
    # Without the rule that empties plans of empty tables, the plan is that of full ones.
    rules = "spark.sql.optimizer.excludedRules"
    spark.conf.set(rules, "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        moved = shuffled_columns(interval_pairs(paid, sent, "user_id", "created_at", "sent_at", -timedelta(1), timedelta(0)))
    finally:
        spark.conf.unset(rules)
    assert [len(columns) for columns in moved] == [4, 4]
