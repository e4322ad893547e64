"""Approximate distinct counts stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans import reports


def test_artist_listeners(spark, sf001):
    got = {r.artist_id: r.listeners for r in reports.approx_artist_listeners(spark, sf001).collect()}
    h = reports.history(spark, sf001).where(F.col("artist_id").isNotNull())
    exact = {r.artist_id: r.n for r in h.groupBy("artist_id").agg(
        F.count_distinct("account_id").alias("n")).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, n in exact.items():
        err = abs(got[k] - n)
        if n < 10:
            assert err <= 1
        assert err <= 0.15 * n or n < 10
        within += err <= 0.05 * n or (n < 10 and err <= 1)
    assert within >= 0.95 * len(exact)


def test_daily_distinct_tracks(spark, sf001):
    got = {r.played_at_date_utc: r.n_tracks for r in reports.approx_daily_distinct_tracks(spark, sf001).collect()}
    h = reports.history(spark, sf001).where(F.col("track_id").isNotNull())
    exact = {r.played_at_date_utc: r.n for r in h.groupBy("played_at_date_utc").agg(
        F.count_distinct("track_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_referenced_artists(spark, sf001):
    got = reports.approx_referenced_artists(spark, sf001).first().n_artists
    exact = reports.referenced_artist_ids(spark, sf001).count()
    assert abs(got - exact) <= (0 if exact < 100 else 0.03 * exact)
