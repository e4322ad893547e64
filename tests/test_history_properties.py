"""Properties of the history merge on generated polls: merging in landing-order
batches, or twice, gives the same table as one merge of everything. Polls
overlap, repeat play times with other tracks, and are sometimes malformed."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore import schemas as S
from encore.operators import plays as P
from encore.plans.refresh import insert_unseen_plays
from encore.sources.landed import parse_payload
from encore.sources.tables import TableStore

T0 = dt.datetime(2026, 11, 2, 0, 0)


def poll_rows(draw_polls):
    rows = []
    for rid, (acc, landed_min, plays, junk) in enumerate(draw_polls):
        polled = T0 + dt.timedelta(minutes=landed_min)
        landed = polled + dt.timedelta(minutes=(rid * 7) % 3)
        if junk:
            # A truncated body, made up for the test.
            payload = '{"items":[{"played_at":"2026-11-02T'
        else:
            items = [{"played_at": (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
                      "track": {"id": f"t{track}", "name": f"T{track}", "artists": [{"id": "a", "name": "A"}],
                                "album": {"release_date": "1999", "images": []}}}
                     for m, track in plays]
            payload = json.dumps({"items": items})
        rows.append((rid, acc, polled, landed, payload))
    return rows


polls = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 3000),
              st.lists(st.tuples(st.integers(0, 60), st.integers(0, 3)), max_size=6),
              st.integers(0, 9).map(lambda n: n == 0)),
    min_size=1, max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(polls=polls, cut=st.integers(0, 3000))
def test_batches_and_repeats_equal_one_merge(spark, polls, cut):
    rows = poll_rows(polls)
    env = spark.createDataFrame(rows, S.ACCOUNT_ENVELOPE)
    items = P.play_items(parse_payload(env, "play_polls"))
    once = sorted(tuple(r) for r in P.history_rows(items).collect())

    store = TableStore(spark, tempfile.mkdtemp(prefix="encore-prop-", dir="/tmp"))
    cut_ts = T0 + dt.timedelta(minutes=cut)
    early = items.where(items.landed_at < cut_ts)
    late = items.where(items.landed_at >= cut_ts)
    insert_unseen_plays(store, P.history_rows(early))
    insert_unseen_plays(store, P.history_rows(late))
    insert_unseen_plays(store, P.history_rows(items))
    stored = sorted(tuple(r) for r in store.read("listening_history").collect())
    assert stored == once
