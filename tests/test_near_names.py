"""Near names are exactly those that comparing every pair finds."""

from __future__ import annotations

import random

from encore.operators.names import near_names
from encore.plans import reports


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_pair(left, right) -> set:
    near = {(a, b) for a in left for b in right if 5 * abs(len(a) - len(b)) <= max(len(a), len(b))}
    return {(a, b, d) for a, b in near if 5 * (d := edits(a, b)) <= max(len(a), len(b))}


def edited(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at, new = rng.randrange(len(name) + 1), rng.choice(["", "a", "b", "é", "音"])
        name = name[:at] + new + name[at + rng.choice([0, 1]):]
    return name


def test_equals_comparing_every_pair(spark):
    rng = random.Random(5)
    left = {"".join(rng.choices("abé音 ", k=k)) for k in [*range(30)] * 4 + [38, 39, 40, 41, 42, 45, 50, 60, 130] * 3}
    right = {edited(rng, name, rng.randint(0, len(name) // 4 + 1)) for name in left for _ in range(3)}
    got = near_names(*[spark.createDataFrame([(x,) for x in sorted(side)], "name string") for side in (left, right)]).collect()
    want = every_pair(left, right)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(d > 8 for _, _, d in want) and ("", "", 0) in want


def test_pending_artists_and_answered_names(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = str(data_dir / scale)
        pending = {(r.artist_id, r.artist) for r in reports.tag_lookup_requests(spark, folder).collect() if r.artist is not None}
        answered = {r.artist for r in reports.genres_from_tags(spark, folder).collect() if r.genre != "unknown" and r.artist is not None}
        compared = {name: name.strip(" ").lower() for name in answered | {name for _, name in pending}}
        near = {(a, b): d for a, b, d in every_pair({compared[name] for _, name in pending}, {compared[x] for x in answered})}
        want = sorted((i, name, x, near[compared[name], compared[x]]) for i, name in pending for x in answered
                      if (compared[name], compared[x]) in near)
        assert sorted(map(tuple, reports.near_artist_names(spark, folder).collect())) == want
