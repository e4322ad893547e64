"""Lasting changes are those of the best division of a listener's days."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from encore.operators.changes import listening_changes, stretches

START = dt.datetime(2026, 3, 2, 12)


def plays(account: str, daily: list[int], start: dt.datetime = START) -> list[tuple]:
    return [(account, (start + dt.timedelta(days=day)).date()) for day, n in enumerate(daily) for _ in range(n)]


def by_trying_all(x: np.ndarray, shortest: int) -> list[int]:
    best = None
    for k in range(len(x) // shortest):
        for cuts in combinations(range(shortest, len(x) - shortest + 1), k):
            edges = [0, *cuts, len(x)]
            if min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                total = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * 3 * np.log(len(x)) * x.var()
                if best is None or total < best[0] - 1e-9:
                    best = total, list(cuts)
    return best[1] if best else []


def test_equals_trying_every_division():
    rng = np.random.default_rng(3)
    found = 0
    for n in (0, 1, 13, 14, 20, 27, 35):
        for _ in range(12):
            levels = np.repeat(rng.integers(0, 12, 6), rng.integers(5, 15, 6))[:n]
            x = np.log1p(rng.poisson(levels) if rng.random() < .7 else levels)
            assert stretches(x) == by_trying_all(x, 7)
            found += len(stretches(x))
    assert found > 10


def test_planted_changes_are_found_and_steady_listeners_have_none(spark):
    daily = [9] * 30 + [1, 0] * 15 + [8] * 25
    moved = START + dt.timedelta(days=100)
    rows = (plays("a", daily) + plays("moved", daily, moved) + plays("steady", [4] * 60) + plays("weekly", [2, 2, 2, 2, 2, 9, 9] * 9)
            + plays("short", [1] * 6 + [50] * 7))
    got = sorted(map(tuple, listening_changes(spark.createDataFrame(rows, "account_id string, played_at_date_utc date")).collect()))
    want = [(30, 9.0, 0.5), (60, 0.5, 8.0)]
    assert got == [(account, (start + dt.timedelta(days=day)).date(), *means)
                   for account, start in (("a", START), ("moved", moved)) for day, *means in want]


def test_no_plays(spark):
    assert not listening_changes(spark.createDataFrame([], "account_id string, played_at_date_utc date")).collect()
