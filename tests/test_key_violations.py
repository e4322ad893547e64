"""Every key, not-null and length rule on hand-built responses."""

from __future__ import annotations

import datetime as dt
import json

from encore import schemas as S
from encore.operators import quality as Q
from encore.sources.landed import parse_payload

T0 = dt.datetime(2026, 11, 2, 12, 0)
LONG_ID = "x" * 256
LONG_NAME = "n" * 101
LONG_TAG = "T" * 256


def test_each_rule(spark):
    plays = [(1, "acc", T0, T0, json.dumps({"items": [
        {"played_at": "2026-11-02T11:00:00Z", "track": {"id": "ok"}},
        {"played_at": "yesterday", "track": {"id": "bad"}},  # made-up broken time
        {"track": {"id": "no-time"}}]}))]
    tracks = [(2, "acc", T0, T0, "short_term", 0, json.dumps({"items": [
        {"id": "t1", "artists": [{"id": "a1"}]},
        {"id": None, "artists": []},
        {"id": LONG_ID, "artists": [{"id": "a2"}]}]}))]
    artists = [(3, "acc", T0, T0, "short_term", 0, json.dumps({"items": [{"id": None}, {"id": "a"}]}))]
    devices = [(4, "acc", T0, T0, json.dumps({"devices": [
        {"name": "Den"}, {"name": "Den"}, {"name": None}, {"name": LONG_NAME}]}))]
    tags = [(5, "Artist", T0, T0, json.dumps({"toptags": {"tag": [{"name": "rock"}, {"name": "Rock"}, {"name": LONG_TAG}]}}))]
    responses = {
        "play_polls": parse_payload(spark.createDataFrame(plays + plays, S.ACCOUNT_ENVELOPE), "play_polls"),
        "top_track_pages": parse_payload(spark.createDataFrame(tracks, S.PAGE_ENVELOPE), "top_track_pages"),
        "top_artist_pages": parse_payload(spark.createDataFrame(artists, S.PAGE_ENVELOPE), "top_artist_pages"),
        "device_polls": parse_payload(spark.createDataFrame(devices, S.ACCOUNT_ENVELOPE), "device_polls"),
        "tag_responses": parse_payload(spark.createDataFrame(tags, S.TAG_ENVELOPE), "tag_responses"),
    }
    got = sorted((tuple(r) for r in Q.key_violations(responses).collect()), key=repr)
    want = sorted([
        ("listening_history", "null_key", "played_at_utc", 1, 2, "yesterday"),
        ("listening_history", "null_key", "played_at_utc", 1, 3, None),
        ("top_tracks", "null_key", "artist_id", 2, 2, None),
        ("top_tracks", "null_key", "track_id", 2, 2, None),
        ("top_tracks", "too_long", "track_id", 2, 3, LONG_ID),
        ("top_artists", "null_key", "artist_id", 3, 1, None),
        ("available_devices", "null_key", "device_name", 4, 3, None),
        ("available_devices", "too_long", "device_name", 4, 4, LONG_NAME),
        ("available_devices", "duplicate_key", "device_name", 4, None, "Den"),
        ("artist_genres", "too_long", "genre", 5, 3, LONG_TAG.lower()),
    ], key=repr)
    assert got == want
