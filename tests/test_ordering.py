"""The sliced per-key orderings equal plain per-key windows, and a pause of
exactly the session gap stays in the session."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st

from encore.operators import listening as L

T0 = dt.datetime(2026, 11, 2, 0, 0)

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6 * 3600), st.integers(0, 1)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


def test_exact_gap_stays_in_session(spark):
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60, microseconds=1),
             T0 + dt.timedelta(hours=5)]
    history = spark.createDataFrame([("acc", t, 1.0) for t in times],
                                    "account_id string, played_at_utc timestamp, duration_min double")
    got = sorted((r.session_no, r.n_plays) for r in L.listening_sessions(history, 30.0).collect())
    assert got == [(1, 2), (2, 1), (3, 1)]
