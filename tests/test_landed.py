"""Payload classification and flattening on hand-built responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from encore import schemas as S
from encore.operators import genres as G
from encore.operators import plays as P
from encore.operators import rankings as R
from encore.operators import snapshots as SN
from encore.sources.landed import Landing, parse_payload

T0 = dt.datetime(2026, 11, 2, 12, 0, 0)


def track(tid, artists=(("a1", "Artist One"),), images=("u1",), release="2020-05-17", **extra):
    t = {"id": tid, "name": f"Track {tid}", "duration_ms": 210000, "track_number": 1,
         "artists": [{"id": i, "name": n} for i, n in artists],
         "album": {"id": "al", "name": "Album", "release_date": release,
                   "images": [{"url": u} for u in images]}}
    t.update(extra)
    return t


def envelope(spark, rows, schema=S.ACCOUNT_ENVELOPE):
    return spark.createDataFrame(rows, schema)


def test_kinds(spark):
    rows = [(1, "x", T0, T0, json.dumps({"items": []})),
            (2, "x", T0, T0, None),
            (3, "x", T0, T0, '{"error":{"status":429,"message":"slow down"}}'),
            (4, "x", T0, T0, '{"items":[{"played_at"'),
            (5, "x", T0, T0, "[1, 2]"),
            (6, "x", T0, T0, ""),
            (7, "x", T0, T0, '{"items":[]} and more'),
            (8, "x", T0, T0, '{"items":[]},{"items":[]}'),
            (9, "x", T0, T0, '{"items":[]}]'),
            (10, "x", T0, T0, '{"items":"none"}\r\n')]
    light = parse_payload(envelope(spark, rows), "play_polls", classify_only=True).select("response_id", "kind", "status")
    got = parse_payload(envelope(spark, rows), "play_polls").select("response_id", "kind", "status").collect()
    assert [(r.kind, r.status) for r in sorted(got)] == [
        ("ok", None), ("empty", None), ("error", 429), ("malformed", None), ("malformed", None),
        ("malformed", None), ("malformed", None), ("malformed", None), ("malformed", None), ("ok", None)]
    assert sorted(light.collect()) == sorted(got)


def test_a_mistyped_field_is_null_by_itself(spark):
    items = [{"played_at": "2026-11-02T11:00:00Z", "track": track("t1", popularity=55.5, explicit="maybe")},
             {"played_at": "2026-11-02T11:05:00Z", "track": track("t2", popularity=7, explicit=True, duration_ms="1000")},
             {"played_at": "2026-11-02T11:10:00Z", "track": track("t3") | {"album": "a name"}}]
    rows = [(1, "acc", T0, T0, json.dumps({"items": items}))]
    out = P.play_items(parse_payload(envelope(spark, rows), "play_polls")).orderBy("position").collect()
    assert [(r.track_id, r.popularity, r.explicit, r.duration_ms, r.album) for r in out] == [
        ("t1", None, None, 210000, "Album"), ("t2", 7, True, 1000, "Album"), ("t3", None, None, 210000, None)]


def test_folder_names(spark, tmp_path):
    envelope(spark, [(1, "x", T0, T0, None)]).write.parquet(str(tmp_path / "play_polls"))
    landing = Landing(spark, str(tmp_path))
    assert landing.envelope("play_polls").count() == 1 and landing.envelope("queue_polls").count() == 0
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "play_polls")).envelope("play_polls")


def test_flatten_play_edge_cases(spark):
    items = [
        # two artists and no album image: first artist, null url
        {"played_at": "2026-11-02T11:00:00.500Z", "context": None,
         "track": track("t1", artists=(("a1", "First"), ("a2", "Second")), images=())},
        # no popularity or explicit field, null context
        {"played_at": "2026-11-02T11:05:00Z", "context": {"type": "album"}, "track": track("t2")},
        # a local file: no ids, no artists
        {"played_at": "2026-11-02T11:10:00Z", "context": None,
         "track": track(None, artists=(), images=(), release="0000")},
    ]
    rows = [(1, "acc", T0, T0, json.dumps({"items": items}))]
    out = P.play_items(parse_payload(envelope(spark, rows), "play_polls")).orderBy("position").collect()
    assert [(r.artist, r.artist_id, r.album_art_url, r.context_type) for r in out] == [
        ("First", "a1", None, None), ("Artist One", "a1", "u1", "album"), (None, None, None, None)]
    assert out[0].played_at_utc == dt.datetime(2026, 11, 2, 11, 0, 0, 500000)
    assert (out[1].popularity, out[1].explicit) == (None, None)
    assert out[2].album_release_date is None and out[2].track_id is None
    assert out[0].duration_min == 3.5


def test_history_winner_and_keys(spark):
    """First-landed copy wins; a stored time reported with another track keeps
    the stored row; two accounts sharing a time keep both rows."""
    t1 = dt.datetime(2026, 11, 2, 12, 0)
    t2 = dt.datetime(2026, 11, 2, 13, 0)

    def poll(rid, acc, landed, tid, when="2026-11-02T11:00:00Z"):
        return (rid, acc, landed, landed, json.dumps({"items": [{"played_at": when, "track": track(tid)}]}))
    rows = [poll(2, "a", t2, "late"), poll(1, "a", t1, "early"), poll(3, "b", t2, "other"),
            poll(4, "a", t1, "dup-same-landing")]
    items = P.play_items(parse_payload(envelope(spark, rows), "play_polls"))
    hist = {(r.account_id, r.track_id) for r in P.history_rows(items).collect()}
    assert hist == {("a", "early"), ("b", "other")}
    # merging again adds nothing; a later conflicting copy is not new
    again = P.new_plays(P.history_rows(items), P.history_rows(items))
    assert again.count() == 0


def test_rank_gap_and_complete_refresh(spark):
    """Two items at offset 0 and one at offset 50 rank 1, 2 and 51; a refresh
    missing a page is not complete."""
    pages = []
    rid = 0
    for rng in S.TIME_RANGES:
        for off in S.ARTIST_PAGE_OFFSETS:
            rid += 1
            items = []
            if rng == "short_term" and off == 0:
                items = [{"id": "x", "name": "X", "images": []}, {"id": "y", "name": "Y", "images": [{"url": "u"}]}]
            if rng == "short_term" and off == 50:
                items = [{"id": "z", "name": "Z"}]
            pages.append((rid, "acc", T0, T0, rng, off, json.dumps({"items": items})))
            if off != 150 or rng != "long_term":
                pages.append((rid + 1000, "partial", T0, T0, rng, off, json.dumps({"items": []})))
    resp = parse_payload(spark.createDataFrame(pages, S.PAGE_ENVELOPE), R.ARTISTS)
    latest = R.latest_complete_refresh(R.page_ids(resp, R.ARTISTS), R.ARTISTS)
    rows = R.flatten_top_artists(R.ranked_items(R.refresh_pages(resp, R.ARTISTS, latest), R.ARTISTS)).collect()
    assert sorted((r.account_id, r.rank, r.artist_id, r.artist_image_url) for r in rows) == [
        ("acc", 1, "x", None), ("acc", 2, "y", "u"), ("acc", 51, "z", None)]


def test_tags_to_genres(spark):
    df = spark.createDataFrame([("A", ["Rock", "rock", "a", "b", "c", "d"]), ("B", []), ("C", None)],
                               "artist string, tags array<string>")
    got = {(r.artist, r.genre, r.genre_rank) for r in G.tags_to_genres(df).collect()}
    assert got == {("A", "rock", 1), ("A", "a", 2), ("A", "b", 3), ("A", "c", 4),
                   ("B", "unknown", 1), ("C", "unknown", 1)}


def test_single_genre_fan_out(spark):
    genres = spark.createDataFrame([("1", "A", "x"), ("1", "B", "y"), ("1", "B", "z")],
                                   "artist_id string, artist string, genre string")
    got = sorted(tuple(r) for r in G.single_genre_artists(genres).collect())
    assert got == [("x", "1", "A", 1), ("y", "1", "A", 1), ("z", "1", "A", 1)]


def test_strict_orphans_emptied_by_a_null_id(spark):
    genres = spark.createDataFrame([("g1", "G"), ("r1", "R")], "artist_id string, artist string")
    refs = spark.createDataFrame([("r1",), (None,)], "artist_id string")
    assert G.orphan_genre_artists(genres, refs).collect()[0].artist_id == "g1"
    assert G.orphan_genre_artists_strict(genres, refs).count() == 0
    refs2 = refs.where(F.col("artist_id").isNotNull())
    assert G.orphan_genre_artists_strict(genres, refs2).count() == 1


@pytest.mark.parametrize("payload,action", [
    (None, "clear"),
    ({"item": None, "is_playing": False}, "clear"),
    ({"item": track("t"), "is_playing": False, "progress_ms": 100}, "replace"),
])
def test_playback_actions(spark, payload, action):
    rows = [(1, "acc", T0, T0, None if payload is None else json.dumps(payload))]
    latest = SN.latest_poll(parse_payload(envelope(spark, rows), "playback_polls"), "playback_polls")
    got = SN.poll_actions({"playback": latest}).collect()[0].action
    assert got == action


def test_queue_positions_and_up_next(spark):
    rows = [(1, "acc", T0, T0, json.dumps({"queue": [track("A"), track("B"), track("A")]}))]
    latest = SN.latest_poll(parse_payload(envelope(spark, rows), "queue_polls"), "queue_polls")
    q = SN.flatten_queue(latest)
    assert [r.track_id for r in q.orderBy("queue_position").collect()] == ["A", "B", "A"]
    nxt = SN.up_next(q).collect()[0]
    assert (nxt.track_name, nxt.more_queued) == ("Track A", 2)


def test_devices_empty_or_invalid_poll_keeps_older_list(spark):
    dev = {"id": "d", "name": "Den", "type": "TV", "is_active": True}
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [(1, "acc", t1, t1, json.dumps({"devices": [dev]})),
            (2, "acc", t2, t2, json.dumps({"devices": [dev, dict(dev, id="e")]})),  # a name twice
            (3, "acc", t3, t3, json.dumps({"devices": []}))]
    latest = SN.latest_valid_devices(parse_payload(envelope(spark, rows), "device_polls"))
    assert latest.collect()[0].response_id == 1


def test_streak_ties_take_the_earliest(spark):
    from encore.operators import listening as L
    days = [1, 2, 4, 5, 7]  # two runs of two days: the earlier one is reported
    history = spark.createDataFrame(
        [("acc", dt.datetime(2026, 11, d, 10), dt.date(2026, 11, d)) for d in days] +
        [("acc", dt.datetime(2026, 11, 2, 11), dt.date(2026, 11, 2))],
        "account_id string, played_at_utc timestamp, played_at_date_utc date")
    r = L.listening_streaks(history).collect()[0]
    assert (r.longest_streak, r.streak_start, r.streak_end) == (2, dt.date(2026, 11, 1), dt.date(2026, 11, 2))


def test_device_usage_counts_a_repeated_poll_once(spark):
    den = {"id": "d", "name": "Den", "type": "TV", "is_active": False}
    active = dict(den, is_active=True)
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [(1, "acc", t1, t1, json.dumps({"devices": [den]})),
            (2, "acc", t1, t2, json.dumps({"devices": [den]})),     # the same poll landed again
            (3, "acc", t2, t2, json.dumps({"devices": [den, dict(active, name="Den")]})),
            (4, "acc", t2, t2, '{"error":{"status":500}}')]
    out = SN.device_usage(parse_payload(envelope(spark, rows), "device_polls")).collect()
    assert [(r.device_name, r.n_polls_seen, r.n_polls_active, r.first_seen, r.last_seen) for r in out] == [
        ("Den", 2, 1, t1, t2)]


def test_tag_lookup_pending_names(spark):
    """A name with only malformed replies stays pending; an error reply counts
    as answered; names are percent-encoded."""
    missing = spark.createDataFrame([("1", "AC/DC & B*~é +"), ("2", "Answered"), ("3", "Errored")],
                                    "artist_id string, artist string")
    rows = [(1, "AC/DC & B*~é +", T0, T0, '{"toptags":'),            # made-up truncated reply
            (2, "Answered", T0, T0, json.dumps({"toptags": {"tag": []}})),
            (3, "Errored", T0, T0, '{"error":6,"message":"unknown artist"}')]
    replies = parse_payload(spark.createDataFrame(rows, S.TAG_ENVELOPE), "tag_responses")
    got = [tuple(r) for r in G.tag_lookup_requests(missing, replies).collect()]
    assert got == [("1", "AC/DC & B*~é +", "AC/DC%20%26%20B%2A~%C3%A9%20%2B")]


def test_an_over_long_artist_id_is_left_out_alone(spark):
    missing = spark.createDataFrame([("a" * 101, "One"), ("b", "One")], "artist_id string, artist string")
    genres = spark.createDataFrame([("One", "rock")], "artist string, genre string")
    assert [tuple(r) for r in G.enrich_genres(missing, genres).collect()] == [("b", "One", "rock")]
