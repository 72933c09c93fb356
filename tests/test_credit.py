"""Shared credit against paths followed one by one, on made-up messages and advances."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from paylens.plans import credit
from test_edges import T0, advance, frames, touch

WEEK = timedelta(days=7)


def paths_of(messages, advances):
    """Each path's channels and how it ended."""
    by_user = defaultdict(list)
    for number, user, at, channel in messages:
        by_user[user].append((at, channel, number))
    for user, mine in by_user.items():
        mine.sort()
        path = []
        for this, following in zip(mine, [*mine[1:], None]):
            path.append(this[1])
            until = following[0] if following else T0 + timedelta(days=9999)
            paid = [a for u, a in advances if u == user and this[0] <= a < until]
            if paid or until - this[0] >= WEEK:
                yield path, any(a < this[0] + WEEK for a in paid)
                path = []


def test_steps_match_paths_followed_one_by_one(spark):
    rng = random.Random(3)
    when = lambda: T0 + timedelta(hours=6 * rng.randrange(200))
    messages = [(i, rng.randrange(1, 9), when(), rng.choice(["PUSH", "SMS", "EMAIL"])) for i in range(200)]
    advances = [(rng.randrange(1, 9), when()) for _ in range(40)]
    t = frames(
        spark,
        touches=[touch(i, str(u), at, rng.choice([c, f" {c.lower()} "])) for i, u, at, c in messages] + [touch(999, None, T0)],
        advances=[advance(i, u, at) for i, (u, at) in enumerate(advances)],
    )
    edges, paths = Counter(), list(paths_of(messages, advances))
    for path, won in paths:
        edges.update(zip(["start", *path], [*path, "converted" if won else "lost"]))
    found = Counter()
    for r in credit.path_steps(t).collect():
        if r.channel:
            found[r.channel, r.ended or r.next] += r.n
        if r.ended and r.next:
            found["start", r.next] += r.n
    assert found == edges
    rows = {r.channel: r for r in credit.multi_touch_credit(t).collect()}
    assert {c: r.touches for c, r in rows.items()} == Counter(c for _, _, _, c in messages)
    assert sum(r.credit for r in rows.values()) == pytest.approx(sum(won for _, won in paths))


def test_effect_is_what_is_lost_without_a_channel():
    # Paths: A, B, converted (half); B, converted (a quarter); A, lost (a quarter).
    starts, converted = np.array([0.75, 0.25]), np.array([0.0, 1.0])
    effects = credit.removal_effects(starts, np.array([[0.0, 2 / 3], [0.0, 0.0]]), converted)
    assert effects == pytest.approx([2 / 3, 1.0])


def test_nothing_converts(spark):
    t = frames(spark, touches=[touch(1, "7", T0)])
    assert [tuple(r) for r in credit.multi_touch_credit(t).collect()] == [("PUSH", 1, 0.0, 0.0)]
    assert credit.multi_touch_credit(frames(spark)).collect() == []
