"""Frequent runs of tracks equal those that listing every run of every session finds."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from encore.operators.sequences import track_sequences
from encore.session import Stages

START = dt.datetime(2026, 3, 2, 12)


def history(spark, sessions):
    """Plays of (account, tracks) sessions, two hours apart from each other."""
    rows = [(account, START + dt.timedelta(hours=7 * k, minutes=10 * i), track)
            for k, (account, tracks) in enumerate(sessions) for i, track in enumerate(tracks)]
    return spark.createDataFrame(rows, "account_id string, played_at_utc timestamp, track_id string")


def by_listing_all(sessions, least: int) -> list[tuple]:
    held = defaultdict(set)
    for k, (account, tracks) in enumerate(sessions):
        for a in range(len(tracks)):
            for b in range(a + 2, len(tracks) + 1):
                if None not in tracks[a:b]:
                    held[tuple(tracks[a:b])].add((k, account))
    held = {run: where for run, where in held.items() if len(where) >= least}
    inside = {(part, len(where)) for run, where in held.items() for part in (run[1:], run[:-1])}
    return sorted((run, len(where), len({account for _, account in where})) for run, where in held.items()
                  if (run, len(where)) not in inside)


def found(spark, sessions, least: int = 3) -> list[tuple]:
    rows = track_sequences(history(spark, sessions), Stages(spark), least).collect()
    return sorted((tuple(r.tracks), r.n_sessions, r.n_listeners) for r in rows)


def test_longer_runs_stand_for_their_parts(spark):
    assert found(spark, [("a", "ABC"), ("a", "ABC"), ("b", "ABC"), ("c", "AB")]) == [(("A", "B"), 4, 3), (("A", "B", "C"), 3, 2)]


def test_equals_listing_every_run(spark):
    rng = random.Random(8)
    albums = [rng.choices("ABCDEF", k=6) for _ in range(3)]
    sessions = [(rng.choice("uvw"), [*rng.choices(["A", "B", "C", None], k=rng.randint(0, 5)), *rng.choice(albums)[:rng.randint(1, 6)]])
                for _ in range(40)]
    want = by_listing_all(sessions, 3)
    assert found(spark, sessions) == want and max(len(run) for run, _, _ in want) > 4


def test_nothing_frequent(spark):
    assert found(spark, [("a", "AB")]) == [] and found(spark, []) == []
