"""Physical plans of the read-only jobs: no Python UDF, no Cartesian or
nested-loop join, and a single-partition exchange only where a global
aggregate or a total order is the point of the query."""

from __future__ import annotations

import contextlib
import io

import pytest

from encore.plans import reports

JOBS = ["history", "play_items", "history_release_range", "history_newest_first", "latest_plays",
        "daily_listening", "weekly_listening", "hourly_listening_profile", "top_artists_from_history",
        "top_tracks_from_history", "listening_sessions", "artist_first_plays", "artist_discovery_rate", "release_decade_mix",
        "context_mix", "account_overview", "listening_streaks", "approx_artist_listeners",
        "approx_daily_distinct_tracks", "artist_universe", "referenced_artist_ids",
        "artists_missing_genres", "tag_lookup_requests", "genres_from_tags", "orphan_genre_artists",
        "orphan_genre_artists_strict", "genre_counts", "single_genre_artists",
        "genre_listening_share", "artist_name_conflicts", "genre_guess", "ranking_history_tracks",
        "ranking_movement", "poll_actions", "up_next", "plays_by_device", "device_usage", "playback_timeline",
        "quarantine_bad_responses", "duplicate_landings", "late_landings", "key_violations",
        "play_conflicts", "poll_coverage_gaps", "new_plays"]
# One-row results: a global aggregate after partial aggregation.
GLOBAL = {"release_date_range", "approx_referenced_artists"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS + sorted(GLOBAL))
def test_plan_shape(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    if name not in GLOBAL:
        assert "SinglePartition" not in plan
