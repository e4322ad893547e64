"""Recommendations find hidden artists better than the charts do."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators.recommend import recommended_artists
from encore.plans.feeds import Feeds
from encore.session import Stages


def listed(rows) -> dict[str, list[str]]:
    out = defaultdict(dict)
    for r in rows:
        out[r.account_id][r["rank"]] = r.artist_id
    assert all(sorted(x) == list(range(1, len(x) + 1)) and len(set(x.values())) == len(x) for x in out.values())
    return {account: [x[k] for k in sorted(x)] for account, x in out.items()}


def test_hidden_artists_are_found(spark, data_dir):
    feeds = Feeds(spark, str(data_dir / "sf0.1"))
    pairs = feeds.history.select("account_id", "artist_id").union(feeds.archive.select("account_id", "artist_id")).dropna().distinct()
    pairs = {(r.account_id, r.artist_id): r.part == 0 for r in pairs.withColumn("part", F.pmod(F.xxhash64("artist_id", "account_id"), F.lit(10))).collect()}
    shown = [p for p, hidden in pairs.items() if not hidden]
    got = listed(recommended_artists(spark.createDataFrame(shown, "account_id string, artist_id string"), Stages(spark)).collect())
    heard = defaultdict(set)
    for account, artist in shown:
        heard[account].add(artist)
    charts = [a for a, _ in sorted(Counter(a for _, a in shown).items(), key=lambda x: (-x[1], x[0]))]
    assert set(got) == set(heard) and all(len(x) == 10 and not heard[account] & set(x) for account, x in got.items())
    by_charts = sum(pairs.get((account, a), False) for account in heard for a in [a for a in charts if a not in heard[account]][:10])
    assert sum(pairs.get((account, a), False) for account, x in got.items() for a in x) >= 1.3 * by_charts > 0


@pytest.mark.parametrize("rows", [[], [("a", "x"), ("a", "x"), ("b", "y"), ("b", None), (None, "z"), ("c", "x"), ("c", "y")]])
def test_few_or_no_artists(spark, rows):
    got = listed(recommended_artists(spark.createDataFrame(rows, "account_id string, artist_id string"), Stages(spark), groups=2).collect())
    assert got == ({"a": ["y"], "b": ["x"]} if rows else {})
