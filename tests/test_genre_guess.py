"""Genre guesses equal a plain-Python computation of the same scores on
hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from encore.operators import genres as G
from encore.plans import reports

T = dt.datetime(2026, 11, 2, 12, 0)

# Plays made up for the test: (account, artist_id); None is a local file.
PLAYS = [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u1", "t1"), ("u1", None),
         ("u2", "b"), ("u2", "c"), ("u2", "t1"), ("u2", "t1"), ("u2", "t2"),
         ("u3", "t3"), ("u3", "c")]
GENRES = [("a", "A", "rock"), ("a", "A", "pop"), ("b", "B", "pop"), ("c", "C", "jazz"),
          ("t1", "T1", "unknown"), ("t2", "T2", "unknown"), ("z", "Z", "metal")]
TARGETS = [("t1", "T1"), ("t2", "T2"), ("t3", "T3"), ("t4", "T4")]  # t4 has no plays


def brute_force(top_n=3):
    known = defaultdict(set)
    for aid, _, g in GENRES:
        if g != "unknown":
            known[aid].add(g)
    per_artist = defaultdict(int)
    for acc, aid in PLAYS:
        if aid is not None:
            per_artist[(acc, aid)] += 1
    profile = defaultdict(float)
    for (acc, aid), n in per_artist.items():
        for g in known[aid]:
            profile[(acc, g)] += n
    totals = defaultdict(float)
    for (acc, g), v in profile.items():
        totals[acc] += v
    targets = {t for t, _ in TARGETS}
    scores = defaultdict(float)
    for (acc, aid), n in per_artist.items():
        if aid in targets:
            for (acc2, g), v in profile.items():
                if acc2 == acc:
                    scores[(aid, g)] += n * v / totals[acc]
    out = {}
    for aid in targets:
        ranked = sorted(((s, g) for (a, g), s in scores.items() if a == aid), key=lambda x: (-x[0], x[1]))
        top = ranked[:top_n]
        total = sum(s for s, _ in ranked)
        for rank, (s, g) in enumerate(top, 1):
            out[(aid, g)] = (rank, s / total)
    return out


def history_of(spark, plays):
    return spark.createDataFrame(
        [(acc, T + dt.timedelta(minutes=i), aid) for i, (acc, aid) in enumerate(plays)],
        "account_id string, played_at_utc timestamp, artist_id string")


def test_check_hides_an_artists_own_genres(spark):
    # b and c share listeners with others; z has no plays, and d's listener plays nothing else.
    history = history_of(spark, PLAYS + [("u4", "d")])

    def check(*changed):
        stored = [g for g in GENRES if g[0] not in {c[0] for c in changed}] + [("d", "D", "folk"), *changed]
        genres = spark.createDataFrame(stored, "artist_id string, artist string, genre string")
        return {r.artist_id: (r.guess, r.hit, r.common_hit) for r in G.genre_guess_check(history, genres).collect()}
    got = check()
    # The listener of a also plays b (pop); those of b play a (rock, pop) and c (jazz).
    assert got == {"a": ("pop", True, True), "b": ("jazz", False, True), "c": ("pop", False, False)}
    for other in "abc":
        assert check((other, "X", "polka"))[other][0] == got[other][0]


def test_check_beats_the_most_common_genre(spark, data_dir):
    row = reports.genre_guess_check(spark, str(data_dir / "sf0.1")).selectExpr(
        "count(*) as n", "count_if(hit) as hits", "count_if(common_hit) as common").first()
    assert row.n >= 200 and row.hits >= 3 * row.common


def test_genre_guess_matches_brute_force(spark):
    history = history_of(spark, PLAYS)
    genres = spark.createDataFrame(GENRES, "artist_id string, artist string, genre string")
    targets = spark.createDataFrame(TARGETS, "artist_id string, artist string")
    got = {(r.artist_id, r.genre): (r.rank, r.score) for r in G.genre_guess(history, genres, targets).collect()}
    want = brute_force()
    assert set(got) == set(want)
    for k, (rank, score) in want.items():
        assert got[k][0] == rank
        assert abs(got[k][1] - score) < 1e-9
