"""Declared schemas: landed envelopes, response payloads and built tables.

Nothing in the library infers a schema. Landed tables are read with their
envelope schema and every payload is parsed with a payload schema that names
only the fields the jobs use, so the JSON parser skips everything else.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- landed envelopes -------------------------------------------------------

ACCOUNT_ENVELOPE = struct(
    ("response_id", L), ("account_id", S), ("polled_at", TS), ("landed_at", TS), ("payload", S)
)
PAGE_ENVELOPE = struct(
    ("response_id", L), ("account_id", S), ("polled_at", TS), ("landed_at", TS),
    ("time_range", S), ("page_offset", I), ("payload", S),
)
TAG_ENVELOPE = struct(
    ("response_id", L), ("artist", S), ("polled_at", TS), ("landed_at", TS), ("payload", S)
)
GENRE_SEED = struct(("artist_id", S), ("artist", S), ("genre", S))
PLAY_ARCHIVE = struct(
    ("play_id", L), ("account_id", S), ("played_at", TS), ("track_id", S), ("track_name", S),
    ("artist_id", S), ("artist", S), ("played_ms", L))

# landed table name -> (envelope schema, subject column)
LANDED_TABLES: dict[str, tuple[T.StructType, str]] = {
    "play_polls": (ACCOUNT_ENVELOPE, "account_id"),
    "playback_polls": (ACCOUNT_ENVELOPE, "account_id"),
    "queue_polls": (ACCOUNT_ENVELOPE, "account_id"),
    "device_polls": (ACCOUNT_ENVELOPE, "account_id"),
    "top_track_pages": (PAGE_ENVELOPE, "account_id"),
    "top_artist_pages": (PAGE_ENVELOPE, "account_id"),
    "tag_responses": (TAG_ENVELOPE, "artist"),
}

# --- payloads ----------------------------------------------------------------

# Shared by every payload: the error body, kept as raw JSON text, since the music
# API sends an object and the tag API a number.
_COMMON = (("error", S),)

IMAGE = T.ArrayType(struct(("url", S)))
ARTIST_REF = T.ArrayType(struct(("id", S), ("name", S)))
TRACK = struct(
    ("id", S), ("name", S), ("duration_ms", L), ("track_number", I), ("popularity", I),
    ("explicit", B), ("artists", ARTIST_REF),
    ("album", struct(("id", S), ("name", S), ("release_date", S), ("images", IMAGE))),
)
DEVICE = struct(
    ("id", S), ("name", S), ("type", S), ("is_active", B), ("is_private_session", B),
    ("is_restricted", B), ("volume_percent", I), ("supports_volume", B),
)
TOP_ARTIST = struct(("id", S), ("name", S), ("images", IMAGE))

PLAYS_PAYLOAD = struct(
    ("items", T.ArrayType(struct(
        ("played_at", S), ("context", struct(("type", S))), ("track", TRACK)))),
    *_COMMON,
)
TOP_TRACKS_PAYLOAD = struct(("items", T.ArrayType(TRACK)), *_COMMON)
TOP_ARTISTS_PAYLOAD = struct(("items", T.ArrayType(TOP_ARTIST)), *_COMMON)
PLAYBACK_PAYLOAD = struct(
    ("item", TRACK), ("device", DEVICE), ("is_playing", B), ("progress_ms", L),
    ("shuffle_state", B), ("repeat_state", S), *_COMMON,
)
QUEUE_PAYLOAD = struct(("currently_playing", TRACK), ("queue", T.ArrayType(TRACK)), *_COMMON)
DEVICES_PAYLOAD = struct(("devices", T.ArrayType(DEVICE)), *_COMMON)
TAGS_PAYLOAD = struct(
    ("toptags", struct(("tag", T.ArrayType(struct(("name", S)))))), *_COMMON
)

PAYLOADS: dict[str, T.StructType] = {
    "play_polls": PLAYS_PAYLOAD,
    "playback_polls": PLAYBACK_PAYLOAD,
    "queue_polls": QUEUE_PAYLOAD,
    "device_polls": DEVICES_PAYLOAD,
    "top_track_pages": TOP_TRACKS_PAYLOAD,
    "top_artist_pages": TOP_ARTISTS_PAYLOAD,
    "tag_responses": TAGS_PAYLOAD,
}

# --- built tables ------------------------------------------------------------

PLAY_COLUMNS = struct(
    ("account_id", S), ("played_at_utc", TS), ("track_name", S), ("artist", S), ("artist_id", S),
    ("album", S), ("album_id", S), ("album_release_date", DT), ("album_art_url", S),
    ("track_number", I), ("context_type", S), ("duration_ms", L), ("popularity", I),
    ("explicit", B), ("track_id", S), ("duration_min", D), ("played_at_minute_utc", TS),
    ("played_at_hour_utc", TS), ("played_at_date_utc", DT),
)
RECENTLY_PLAYED = PLAY_COLUMNS
LISTENING_HISTORY = PLAY_COLUMNS
# The history with how long each track was really heard, from the exports.
HEARD_HISTORY = struct(*[(f.name, f.dataType) for f in PLAY_COLUMNS.fields], ("played_ms", L))
ARTIST_GENRES = GENRE_SEED
TOP_TRACKS = struct(
    ("account_id", S), ("time_range", S), ("rank", I), ("track_name", S), ("artist", S),
    ("artist_id", S), ("album", S), ("album_release_date", DT), ("album_art_url", S),
    ("duration_ms", L), ("duration_min", D), ("explicit", B), ("track_id", S),
)
TOP_ARTISTS = struct(
    ("account_id", S), ("time_range", S), ("rank", I), ("artist", S), ("artist_id", S),
    ("artist_image_url", S),
)
CURRENT_PLAYBACK = struct(
    ("account_id", S), ("observed_at_utc", TS), ("track_name", S), ("artist", S), ("track_id", S),
    ("album", S), ("album_art_url", S), ("device_id", S), ("device_name", S), ("device_type", S),
    ("is_playing", B), ("progress_ms", L), ("duration_ms", L), ("progress_pct", D),
    ("shuffle_state", B), ("repeat_state", S),
)
PLAY_QUEUE = struct(
    ("account_id", S), ("queue_position", I), ("track_name", S), ("artist", S), ("artist_id", S),
    ("album", S), ("album_art_url", S), ("duration_ms", L), ("track_id", S),
)
AVAILABLE_DEVICES = struct(
    ("account_id", S), ("observed_at_utc", TS), ("device_id", S), ("device_name", S),
    ("device_type", S), ("is_active", B), ("is_private_session", B), ("is_restricted", B),
    ("volume_percent", I), ("supports_volume", B),
)
TABLE_REFRESH_LOG = struct(("account_id", S), ("table_name", S), ("refreshed_at_utc", TS))
QUARANTINE = struct(
    ("table_name", S), ("response_id", L), ("subject", S), ("polled_at", TS), ("reason", S),
    ("status", I),
)

BUILT_TABLES: dict[str, T.StructType] = {
    "recently_played": RECENTLY_PLAYED,
    "listening_history": LISTENING_HISTORY,
    "artist_genres": ARTIST_GENRES,
    "top_tracks": TOP_TRACKS,
    "top_artists": TOP_ARTISTS,
    "current_playback": CURRENT_PLAYBACK,
    "play_queue": PLAY_QUEUE,
    "available_devices": AVAILABLE_DEVICES,
    "table_refresh_log": TABLE_REFRESH_LOG,
}

# Key columns of the built tables: unique and never null.
TABLE_KEYS: dict[str, list[str]] = {
    "recently_played": ["account_id", "played_at_utc"],
    "listening_history": ["account_id", "played_at_utc"],
    "artist_genres": ["artist_id", "genre"],
    "top_tracks": ["account_id", "time_range", "rank"],
    "top_artists": ["account_id", "time_range", "rank"],
    "current_playback": ["account_id"],
    "play_queue": ["account_id", "queue_position"],
    "available_devices": ["account_id", "device_name"],
    "table_refresh_log": ["account_id", "table_name"],
}

# Column length limits of the built tables, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "artist_genres": {"artist_id": 100, "genre": 255},
    "top_tracks": {"time_range": 100, "artist_id": 255, "track_id": 255},
    "top_artists": {"time_range": 100, "artist_id": 255},
    "available_devices": {"device_name": 100},
    "table_refresh_log": {"table_name": 100},
}

# Columns that must be present besides the key.
REQUIRED: dict[str, list[str]] = {
    "top_tracks": ["artist_id", "track_id"],
    "top_artists": ["artist_id"],
}

TIME_RANGES = ["short_term", "medium_term", "long_term"]
# Pages a complete ranking refresh holds: offsets 0..450 for tracks, 0..150 for artists.
TRACK_PAGE_OFFSETS = list(range(0, 500, 50))
ARTIST_PAGE_OFFSETS = list(range(0, 200, 50))
