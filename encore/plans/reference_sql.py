"""DuckDB SQL that states what the jobs return, computed straight from the
landed tables (registered as views under their table names).

These statements are an independent second implementation used by the tests:
they parse the JSON payloads with DuckDB's JSON functions and follow the
documented rules row by row, with no Spark involved. Times are returned as
naive UTC timestamps.
"""

from __future__ import annotations

# A response counts when its payload is null or a JSON object without an error field.
_USABLE = ("(payload IS NULL OR (json_valid(payload) AND json_type(payload) = 'OBJECT' "
           "AND json_extract(payload, '$.error') IS NULL))")
_OK = ("(payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' "
       "AND json_extract(payload, '$.error') IS NULL)")


def _release(path: str) -> str:
    rd = f"({path})"
    return (f"CASE WHEN regexp_full_match({rd}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') "
            f"AND NOT starts_with({rd}, '0000') THEN CASE length({rd}) "
            f"WHEN 4 THEN try_cast({rd} || '-01-01' AS DATE) "
            f"WHEN 7 THEN try_cast({rd} || '-01' AS DATE) ELSE try_cast({rd} AS DATE) END END")


def _track(t: str) -> str:
    """Track columns from JSON expression ``t``."""
    return f"""
      {t}->>'$.name' AS track_name,
      {t}->>'$.artists[0].name' AS artist,
      {t}->>'$.artists[0].id' AS artist_id,
      {t}->>'$.album.name' AS album,
      {t}->>'$.album.id' AS album_id,
      {_release(f"{t}->>'$.album.release_date'")} AS album_release_date,
      {t}->>'$.album.images[0].url' AS album_art_url,
      CAST({t}->>'$.track_number' AS INTEGER) AS track_number,
      CAST({t}->>'$.duration_ms' AS BIGINT) AS duration_ms,
      CAST({t}->>'$.popularity' AS INTEGER) AS popularity,
      CAST({t}->>'$.explicit' AS BOOLEAN) AS explicit,
      {t}->>'$.id' AS track_id"""


PLAY_COLS = ("account_id, played_at_utc, track_name, artist, artist_id, album, album_id, "
             "album_release_date, album_art_url, track_number, context_type, duration_ms, "
             "popularity, explicit, track_id, duration_min, played_at_minute_utc, "
             "played_at_hour_utc, played_at_date_utc")

# Every item of every usable play response, flattened (CTE ``play_items``).
PLAY_ITEMS_CTE = f"""
play_resp AS (
  SELECT DISTINCT response_id, account_id, polled_at AT TIME ZONE 'UTC' AS polled_at,
         landed_at AT TIME ZONE 'UTC' AS landed_at, payload
  FROM play_polls WHERE {_OK}
),
play_raw AS (
  SELECT response_id, account_id, polled_at, landed_at,
         unnest(json_extract(payload, '$.items[*]')) AS item,
         unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS position
  FROM play_resp
),
play_flat AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, polled_at, landed_at, account_id,
         date_trunc('millisecond', try_cast(item->>'$.played_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS played_at_utc,
         item->>'$.played_at' AS played_at_raw,
         item->>'$.context.type' AS context_type,
         {_track("(item->'$.track')")}
  FROM play_raw
),
play_items AS (
  SELECT *, duration_ms / 60000.0 AS duration_min,
         date_trunc('minute', played_at_utc) AS played_at_minute_utc,
         date_trunc('hour', played_at_utc) AS played_at_hour_utc,
         CAST(played_at_utc AS DATE) AS played_at_date_utc
  FROM play_flat
)"""

# The history: first-landed copy per (account_id, played_at_utc) (CTE ``history``).
HISTORY_CTE = PLAY_ITEMS_CTE + f""",
history AS (
  SELECT {PLAY_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, played_at_utc
                                 ORDER BY landed_at, polled_at, response_id, position) AS rn
    FROM play_items WHERE played_at_utc IS NOT NULL) WHERE rn = 1
)"""

MERGE_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

PLAY_ITEMS_SQL = (f"WITH {PLAY_ITEMS_CTE} SELECT response_id, position, polled_at, landed_at, "
                  f"{PLAY_COLS} FROM play_items")

HISTORY_NEWEST_FIRST_SQL = (f"WITH {HISTORY_CTE} SELECT * FROM history "
                            "ORDER BY played_at_utc DESC, account_id")

LATEST_PLAYS_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY account_id ORDER BY played_at_utc DESC) AS INTEGER) AS rank,
         * FROM history) WHERE rank <= 50"""

DAILY_LISTENING_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, played_at_date_utc, count(*) AS n_plays,
       coalesce(sum(duration_min), 0.0) AS minutes,
       count(DISTINCT track_id) AS n_tracks, count(DISTINCT artist_id) AS n_artists
FROM history GROUP BY account_id, played_at_date_utc"""

WEEKLY_LISTENING_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, CAST(date_trunc('week', played_at_utc) AS DATE) AS week_start, count(*) AS n_plays,
       coalesce(sum(duration_min), 0.0) AS minutes, count(DISTINCT artist_id) AS n_artists
FROM history GROUP BY 1, 2"""

HOURLY_LISTENING_PROFILE_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, CAST(hour(played_at_utc) AS INTEGER) AS hour_of_day, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share
FROM history GROUP BY account_id, hour(played_at_utc)"""

CONTEXT_MIX_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, context_type, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share
FROM history GROUP BY account_id, context_type"""

RELEASE_DECADE_MIX_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, CAST(floor(year(album_release_date) / 10) * 10 AS INTEGER) AS decade,
       count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share
FROM history GROUP BY 1, 2"""

ACCOUNT_OVERVIEW_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, count(*) AS n_plays, count(DISTINCT played_at_date_utc) AS n_days_active,
       min(played_at_utc) AS first_play, max(played_at_utc) AS last_play,
       coalesce(sum(duration_min), 0.0) AS minutes,
       count(DISTINCT track_id) AS n_tracks, count(DISTINCT artist_id) AS n_artists,
       CASE WHEN count(explicit) > 0 THEN count(*) FILTER (WHERE explicit) / count(explicit) END AS explicit_share,
       count(*) FILTER (WHERE track_id IS NULL) / count(*) AS local_share
FROM history GROUP BY account_id"""

HISTORY_RELEASE_RANGE_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, min(album_release_date) AS oldest, max(album_release_date) AS newest
FROM history GROUP BY account_id"""

RELEASE_DATE_RANGE_SQL = f"""WITH {HISTORY_CTE}
SELECT min(album_release_date) AS oldest, max(album_release_date) AS newest FROM history"""

TOP_ARTISTS_FROM_HISTORY_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT account_id, artist_id, count(*) AS n_plays, arg_max(artist, played_at_utc) AS artist
      FROM history WHERE artist_id IS NOT NULL GROUP BY 1, 2)
SELECT account_id, rank, artist_id, artist, n_plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY n_plays DESC, artist_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10"""

TOP_TRACKS_FROM_HISTORY_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT account_id, track_id, count(*) AS n_plays,
             arg_max(track_name, played_at_utc) AS track_name, arg_max(artist, played_at_utc) AS artist
      FROM history WHERE track_id IS NOT NULL GROUP BY 1, 2)
SELECT account_id, rank, track_id, track_name, artist, n_plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY n_plays DESC, track_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10"""

ARTIST_FIRST_PLAYS_SQL = f"""WITH {HISTORY_CTE}
SELECT account_id, artist_id, min(played_at_utc) AS first_played_at,
       arg_min(track_id, played_at_utc) AS first_track_id, count(*) AS n_plays,
       count(DISTINCT played_at_date_utc) AS n_days
FROM history WHERE artist_id IS NOT NULL GROUP BY 1, 2"""

ARTIST_DISCOVERY_RATE_SQL = f"""WITH {HISTORY_CTE},
h AS (SELECT *, played_at_utc = min(played_at_utc) OVER (PARTITION BY account_id, artist_id) AS is_first
      FROM history WHERE artist_id IS NOT NULL)
SELECT account_id, played_at_date_utc, count(*) AS n_plays, count(*) FILTER (WHERE is_first) AS n_first_plays,
       count(*) FILTER (WHERE is_first) / count(*) AS discovery_share
FROM h GROUP BY account_id, played_at_date_utc"""

LISTENING_SESSIONS_SQL = f"""WITH {HISTORY_CTE},
g AS (SELECT *, CASE WHEN lag(played_at_utc) OVER w IS NULL
                       OR played_at_utc - lag(played_at_utc) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM history WINDOW w AS (PARTITION BY account_id ORDER BY played_at_utc)),
n AS (SELECT *, sum(s) OVER (PARTITION BY account_id ORDER BY played_at_utc
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT account_id, CAST(session_no AS INTEGER) AS session_no, min(played_at_utc) AS session_start,
       max(played_at_utc) AS session_end, count(*) AS n_plays,
       coalesce(sum(duration_min), 0.0) AS minutes
FROM n GROUP BY account_id, session_no"""

LISTENING_STREAKS_SQL = f"""WITH {HISTORY_CTE},
d AS (SELECT DISTINCT account_id, played_at_date_utc AS d FROM history),
r AS (SELECT account_id, d, d - CAST(row_number() OVER (PARTITION BY account_id ORDER BY d) AS INTEGER) AS grp FROM d),
runs AS (SELECT account_id, count(*) AS len, min(d) AS s, max(d) AS e FROM r GROUP BY account_id, grp)
SELECT account_id, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY len DESC, s) AS rn FROM runs) WHERE rn = 1"""

NEW_PLAYS_SQL = f"""WITH {PLAY_ITEMS_CTE},
ranked AS (
  SELECT *, landed_at < TIMESTAMP '2026-11-23 00:00:00' AS old,
         row_number() OVER (PARTITION BY account_id, played_at_utc, landed_at < TIMESTAMP '2026-11-23 00:00:00'
                            ORDER BY landed_at, polled_at, response_id, position) AS rn
  FROM play_items WHERE played_at_utc IS NOT NULL)
SELECT {PLAY_COLS} FROM ranked b WHERE NOT b.old AND b.rn = 1
  AND NOT EXISTS (SELECT 1 FROM ranked o WHERE o.old AND o.account_id = b.account_id
                  AND o.played_at_utc = b.played_at_utc)"""

PLAY_CONFLICTS_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT account_id, played_at_utc,
             count(DISTINCT coalesce(track_id, '<null>')) + 0 AS n_tracks
      FROM play_items WHERE played_at_utc IS NOT NULL GROUP BY 1, 2)
SELECT c.account_id, c.played_at_utc, c.n_tracks, h.track_id AS kept_track_id
FROM c LEFT JOIN history h USING (account_id, played_at_utc) WHERE c.n_tracks >= 2"""

REFRESH_RECENT_PLAYS_SQL = f"""WITH {PLAY_ITEMS_CTE},
latest AS (SELECT account_id, max(polled_at AT TIME ZONE 'UTC') AS polled_at FROM play_polls
           WHERE {_USABLE} GROUP BY account_id),
chosen AS (SELECT p.* FROM play_items p JOIN latest l USING (account_id, polled_at)
           WHERE p.played_at_utc IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, played_at_utc
                                                    ORDER BY response_id, position) AS rn FROM chosen)
        WHERE rn = 1)
SELECT {PLAY_COLS} FROM one"""

# --- genres ----------------------------------------------------------------------

GENRES_FROM_TAGS_SQL = f"""
WITH usable AS (
  SELECT artist, polled_at, landed_at, response_id, payload FROM tag_responses
  WHERE payload IS NULL OR (json_valid(payload) AND json_type(payload) = 'OBJECT')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY polled_at DESC, landed_at DESC) AS rn
                 FROM usable) WHERE rn = 1),
tags AS (
  SELECT artist, unnest(json_extract_string(payload, '$.toptags.tag[*].name')) AS tag,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.toptags.tag'), 0) AS BIGINT))) AS pos
  FROM latest),
first5 AS (SELECT artist, lower(tag) AS genre, pos FROM tags WHERE pos < 5 AND tag IS NOT NULL),
dedup AS (SELECT artist, genre, min(pos) AS pos FROM first5 GROUP BY artist, genre),
ranked AS (SELECT artist, genre, CAST(row_number() OVER (PARTITION BY artist ORDER BY pos) AS INTEGER) AS genre_rank
           FROM dedup)
SELECT * FROM ranked
UNION ALL
SELECT artist, 'unknown', 1 FROM latest l WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.artist = l.artist)"""

GENRE_COUNTS_SQL = """SELECT artist_id, artist, count(*) AS genre_count FROM known_genres
GROUP BY artist_id, artist"""

SINGLE_GENRE_ARTISTS_SQL = """SELECT g.genre, t.artist_id, t.artist, t.genre_count FROM known_genres g JOIN (
  SELECT artist_id, artist, count(*) AS genre_count FROM known_genres GROUP BY artist_id, artist
  HAVING count(*) = 1) t ON g.artist_id = t.artist_id"""

# --- rankings --------------------------------------------------------------------


def _complete_refresh_cte(table: str, n_offsets: int, depth: int, item_cols: str,
                          chosen: str = "latest") -> str:
    return f"""
pages AS (
  SELECT account_id, polled_at AT TIME ZONE 'UTC' AS polled_at, time_range, page_offset, response_id, payload
  FROM {table}
  WHERE {_USABLE} AND time_range IN ('short_term', 'medium_term', 'long_term')
    AND page_offset % 50 = 0 AND page_offset BETWEEN 0 AND {(n_offsets - 1) * 50}),
complete AS (
  SELECT account_id, polled_at FROM pages GROUP BY account_id, polled_at
  HAVING count(DISTINCT time_range || '/' || page_offset) = {3 * n_offsets}),
latest AS (SELECT account_id, max(polled_at) AS polled_at FROM complete GROUP BY account_id),
one_page AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.account_id, p.polled_at, time_range, page_offset
                                                ORDER BY response_id) AS rn
                 FROM pages p JOIN {chosen} USING (account_id, polled_at)) WHERE rn = 1),
raw AS (
  SELECT account_id, polled_at, time_range, page_offset,
         unnest(json_extract(payload, '$.items[*]')) AS item,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS pos
  FROM one_page),
ranked AS (
  SELECT account_id, polled_at, time_range, CAST(page_offset + pos + 1 AS INTEGER) AS rank, {item_cols}
  FROM raw WHERE page_offset + pos + 1 <= {depth})"""


_TRACK_ITEM = _track("item")

REFRESH_TOP_TRACKS_SQL = f"""WITH {_complete_refresh_cte('top_track_pages', 10, 500, _TRACK_ITEM)}
SELECT account_id, time_range, rank, track_name, artist, artist_id, album, album_release_date,
       album_art_url, duration_ms, duration_ms / 60000.0 AS duration_min, explicit, track_id
FROM ranked"""

REFRESH_TOP_ARTISTS_SQL = f"""WITH {_complete_refresh_cte('top_artist_pages', 4, 200,
    "item->>'$.name' AS artist, item->>'$.id' AS artist_id, item->>'$.images[0].url' AS artist_image_url")}
SELECT account_id, time_range, rank, artist, artist_id, artist_image_url FROM ranked"""

RECORD_REFRESH_SQL = f"""WITH {_complete_refresh_cte('top_track_pages', 10, 500, "1 AS x")}
SELECT account_id, 'top_tracks' AS table_name, date_trunc('millisecond', polled_at) AS refreshed_at_utc FROM latest
UNION ALL
SELECT * FROM (WITH {_complete_refresh_cte('top_artist_pages', 4, 200, "1 AS x")}
  SELECT account_id, 'top_artists', date_trunc('millisecond', polled_at) FROM latest)"""


def _referenced(select: str) -> str:
    return f"""
hist AS (SELECT * FROM ({MERGE_HISTORY_SQL})),
tt AS (SELECT * FROM ({REFRESH_TOP_TRACKS_SQL})),
ta AS (SELECT * FROM ({REFRESH_TOP_ARTISTS_SQL})),
universe AS (
  SELECT DISTINCT artist_id, artist FROM (
    SELECT artist_id, artist FROM hist UNION ALL SELECT artist_id, artist FROM tt
    UNION ALL SELECT artist_id, artist FROM ta) WHERE artist_id IS NOT NULL)
{select}"""


ARTIST_UNIVERSE_SQL = "WITH " + _referenced("SELECT * FROM universe")
REFERENCED_ARTIST_IDS_SQL = "WITH " + _referenced("SELECT DISTINCT artist_id FROM universe")
ARTISTS_MISSING_GENRES_SQL = "WITH " + _referenced(
    "SELECT * FROM universe u WHERE NOT EXISTS "
    "(SELECT 1 FROM known_genres g WHERE g.artist_id = u.artist_id)")
ORPHAN_GENRE_ARTISTS_SQL = "WITH " + _referenced(
    "SELECT DISTINCT artist_id, artist FROM known_genres g WHERE NOT EXISTS "
    "(SELECT 1 FROM universe u WHERE u.artist_id = g.artist_id)")
ORPHAN_GENRE_ARTISTS_STRICT_SQL = "WITH " + _referenced(
    "SELECT DISTINCT artist_id, artist FROM known_genres g WHERE artist_id NOT IN ("
    "SELECT artist_id FROM hist UNION ALL SELECT artist_id FROM tt UNION ALL SELECT artist_id FROM ta)")
ENRICH_GENRES_SQL = "WITH " + _referenced(f""", missing AS (SELECT * FROM universe u WHERE NOT EXISTS
              (SELECT 1 FROM known_genres g WHERE g.artist_id = u.artist_id)),
name_genres AS (SELECT * FROM ({GENRES_FROM_TAGS_SQL}))
SELECT m.artist_id, min(m.artist) AS artist, n.genre FROM missing m JOIN name_genres n ON m.artist = n.artist
WHERE length(n.genre) <= 255 GROUP BY m.artist_id, n.genre""")

# --- snapshots -------------------------------------------------------------------


def _latest_usable(table: str) -> str:
    return f"""
latest AS (
  SELECT * FROM (
    SELECT account_id, polled_at AT TIME ZONE 'UTC' AS polled_at, response_id, payload,
           row_number() OVER (PARTITION BY account_id ORDER BY polled_at DESC, response_id) AS rn
    FROM {table} WHERE {_USABLE}) WHERE rn = 1)"""


POLL_ACTIONS_SQL = f"""
SELECT * FROM (WITH {_latest_usable('playback_polls')}
  SELECT 'playback' AS feed, account_id, polled_at,
         CASE WHEN payload IS NULL OR json_extract(payload, '$.item') IS NULL
                   OR json_type(json_extract(payload, '$.item')) = 'NULL' THEN 'clear' ELSE 'replace' END AS action
  FROM latest)
UNION ALL
SELECT * FROM (WITH {_latest_usable('queue_polls')}
  SELECT 'queue', account_id, polled_at,
         CASE WHEN payload IS NULL OR coalesce(json_array_length(payload, '$.queue'), 0) = 0
              THEN 'clear' ELSE 'replace' END FROM latest)
UNION ALL
SELECT * FROM (WITH {_latest_usable('device_polls')}
  SELECT 'devices', account_id, polled_at,
         CASE WHEN payload IS NULL OR coalesce(json_array_length(payload, '$.devices'), 0) = 0
              THEN 'keep' ELSE 'replace' END FROM latest)"""

REFRESH_QUEUE_SQL = f"""WITH {_latest_usable('queue_polls')},
raw AS (SELECT account_id, unnest(json_extract(payload, '$.queue[*]')) AS t,
               unnest(range(CAST(coalesce(json_array_length(payload, '$.queue'), 0) AS BIGINT))) AS pos
        FROM latest WHERE payload IS NOT NULL)
SELECT account_id, CAST(pos + 1 AS INTEGER) AS queue_position, t->>'$.name' AS track_name,
       t->>'$.artists[0].name' AS artist, t->>'$.artists[0].id' AS artist_id, t->>'$.album.name' AS album,
       t->>'$.album.images[0].url' AS album_art_url, CAST(t->>'$.duration_ms' AS BIGINT) AS duration_ms,
       t->>'$.id' AS track_id
FROM raw"""

UP_NEXT_SQL = f"""WITH q AS ({REFRESH_QUEUE_SQL})
SELECT account_id, arg_min(track_name, queue_position) AS track_name, arg_min(artist, queue_position) AS artist,
       count(*) - 1 AS more_queued FROM q GROUP BY account_id"""

PLAYBACK_TIMELINE_SQL = f"""
SELECT DISTINCT ON (account_id, observed_at_utc) account_id, observed_at_utc, state, track_id, device_name, progress_ms
FROM (SELECT account_id, polled_at AT TIME ZONE 'UTC' AS observed_at_utc, response_id,
             CASE WHEN payload IS NULL THEN 'idle'
                  WHEN json_extract(payload, '$.item') IS NULL OR json_type(json_extract(payload, '$.item')) = 'NULL' THEN 'no_item'
                  WHEN CAST(payload->>'$.is_playing' AS BOOLEAN) THEN 'playing' ELSE 'paused' END AS state,
             payload->>'$.item.id' AS track_id, payload->>'$.device.name' AS device_name,
             CAST(payload->>'$.progress_ms' AS BIGINT) AS progress_ms
      FROM playback_polls WHERE {_USABLE})
ORDER BY account_id, observed_at_utc, response_id"""

DEVICE_USAGE_SQL = f"""
WITH polls AS (SELECT DISTINCT account_id, polled_at AT TIME ZONE 'UTC' AS polled_at, payload FROM device_polls WHERE {_OK}),
d AS (SELECT account_id, polled_at, unnest(json_extract(payload, '$.devices[*]')) AS dev FROM polls),
per_poll AS (SELECT account_id, dev->>'$.name' AS device_name, dev->>'$.type' AS device_type, polled_at,
                    max(CASE WHEN CAST(dev->>'$.is_active' AS BOOLEAN) THEN 1 ELSE 0 END) AS active
             FROM d GROUP BY 1, 2, 3, 4)
SELECT account_id, device_name, device_type, count(*) AS n_polls_seen, sum(active) AS n_polls_active,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen FROM per_poll GROUP BY 1, 2, 3"""

# --- landing quality -----------------------------------------------------------------

_LANDED = [("play_polls", "account_id"), ("playback_polls", "account_id"), ("queue_polls", "account_id"),
           ("device_polls", "account_id"), ("top_track_pages", "account_id"),
           ("top_artist_pages", "account_id"), ("tag_responses", "artist")]


def _quarantine_part(table: str, subject: str) -> str:
    error = "FALSE" if table == "tag_responses" else "json_extract(payload, '$.error') IS NOT NULL"
    return f"""SELECT DISTINCT '{table}' AS table_name, response_id, {subject} AS subject,
       polled_at AT TIME ZONE 'UTC' AS polled_at,
       CASE WHEN NOT (json_valid(payload) AND json_type(payload) = 'OBJECT') THEN 'malformed' ELSE 'error' END AS reason,
       CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
            THEN try_cast(json_extract_string(payload, '$.error.status') AS INTEGER) END AS status
FROM {table}
WHERE payload IS NOT NULL AND (NOT (json_valid(payload) AND json_type(payload) = 'OBJECT') OR {error})"""


QUARANTINE_BAD_RESPONSES_SQL = "\nUNION ALL\n".join(_quarantine_part(t, s) for t, s in _LANDED)

LATE_LANDINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{t}' AS table_name, response_id, {s} AS subject, polled_at AT TIME ZONE 'UTC' AS polled_at,
       landed_at AT TIME ZONE 'UTC' AS landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(polled_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM {t} WHERE epoch_us(landed_at) - epoch_us(polled_at) > CAST(3600 AS BIGINT) * 1000000""" for t, s in _LANDED)

DUPLICATE_LANDINGS_SQL = "WITH rows AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {s} AS subject, polled_at AT TIME ZONE 'UTC' AS polled_at,
       {"time_range" if "pages" in t else "CAST(NULL AS VARCHAR)"} AS time_range,
       {"page_offset" if "pages" in t else "CAST(NULL AS INTEGER)"} AS page_offset,
       response_id, landed_at AT TIME ZONE 'UTC' AS landed_at, payload FROM {t}""" for t, s in _LANDED) + """)
SELECT table_name, subject, polled_at, time_range, page_offset, count(*) AS n_rows,
       count(DISTINCT response_id) AS n_ids, count(DISTINCT coalesce(payload, chr(0))) AS n_payloads,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM rows GROUP BY table_name, subject, polled_at, time_range, page_offset HAVING count(*) >= 2"""

# --- more snapshots ------------------------------------------------------------


def _round_tenths(x: str) -> str:
    """Round double ``x`` to one decimal from its exact binary value:
    ``y = 8x + 2x`` is ``10x`` rounded once and ``e`` its exact error, which
    decides only when ``y`` lies on a half."""
    y = f"(({x}) * CAST(8 AS DOUBLE) + ({x}) * CAST(2 AS DOUBLE))"
    e = f"(({x}) * CAST(2 AS DOUBLE) - ({y} - ({x}) * CAST(8 AS DOUBLE)))"
    return (f"(CASE WHEN {y} - floor({y}) = 0.5 AND {e} > 0 THEN ceil({y}) "
            f"WHEN {y} - floor({y}) = 0.5 AND {e} < 0 THEN floor({y}) "
            f"ELSE round_even({y}, 0) END) / CAST(10 AS DOUBLE)")


_PCT = ("CASE WHEN CAST(payload->>'$.item.duration_ms' AS BIGINT) <> 0 THEN "
        "CAST(payload->>'$.progress_ms' AS DOUBLE) / CAST(payload->>'$.item.duration_ms' AS DOUBLE) * 100 END")

REFRESH_PLAYBACK_SQL = f"""WITH {_latest_usable('playback_polls')}
SELECT account_id, date_trunc('second', polled_at) AS observed_at_utc,
       payload->>'$.item.name' AS track_name, payload->>'$.item.artists[0].name' AS artist,
       payload->>'$.item.id' AS track_id, payload->>'$.item.album.name' AS album,
       payload->>'$.item.album.images[0].url' AS album_art_url,
       payload->>'$.device.id' AS device_id, payload->>'$.device.name' AS device_name,
       payload->>'$.device.type' AS device_type, CAST(payload->>'$.is_playing' AS BOOLEAN) AS is_playing,
       CAST(payload->>'$.progress_ms' AS BIGINT) AS progress_ms,
       CAST(payload->>'$.item.duration_ms' AS BIGINT) AS duration_ms,
       CAST({_round_tenths(_PCT)} AS DOUBLE) AS progress_pct,
       CAST(payload->>'$.shuffle_state' AS BOOLEAN) AS shuffle_state,
       payload->>'$.repeat_state' AS repeat_state
FROM latest
WHERE payload IS NOT NULL AND json_extract(payload, '$.item') IS NOT NULL
  AND json_type(json_extract(payload, '$.item')) <> 'NULL'"""

REFRESH_DEVICES_SQL = f"""
WITH cand AS (
  SELECT account_id, polled_at AT TIME ZONE 'UTC' AS polled_at, response_id, payload,
         json_extract_string(payload, '$.devices[*].name') AS names
  FROM device_polls WHERE {_OK}),
valid AS (
  SELECT * FROM cand
  WHERE len(names) > 0 AND list_count(names) = len(names)
    AND list_max(list_transform(names, lambda x: length(x))) <= 100
    AND len(list_distinct(names)) = len(names)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY polled_at DESC, response_id) AS rn
                 FROM valid) WHERE rn = 1),
d AS (SELECT account_id, polled_at, unnest(json_extract(payload, '$.devices[*]')) AS dev FROM latest)
SELECT account_id, date_trunc('second', polled_at) AS observed_at_utc, dev->>'$.id' AS device_id,
       dev->>'$.name' AS device_name, dev->>'$.type' AS device_type,
       CAST(dev->>'$.is_active' AS BOOLEAN) AS is_active,
       CAST(dev->>'$.is_private_session' AS BOOLEAN) AS is_private_session,
       CAST(dev->>'$.is_restricted' AS BOOLEAN) AS is_restricted,
       CAST(dev->>'$.volume_percent' AS INTEGER) AS volume_percent,
       CAST(dev->>'$.supports_volume' AS BOOLEAN) AS supports_volume
FROM d"""

POLL_COVERAGE_GAPS_SQL = f"""WITH {PLAY_ITEMS_CTE},
per_response AS (
  SELECT response_id, account_id, polled_at, count(*) AS n, min(played_at_utc) AS oldest,
         max(played_at_utc) AS newest
  FROM play_items GROUP BY response_id, account_id, polled_at),
polls AS (
  SELECT account_id, polled_at, max(n) AS n, min(oldest) AS oldest, max(newest) AS newest
  FROM per_response GROUP BY account_id, polled_at),
pairs AS (
  SELECT *, lag(polled_at) OVER w AS prev_polled_at, lag(newest) OVER w AS prev_newest_play
  FROM polls WINDOW w AS (PARTITION BY account_id ORDER BY polled_at))
SELECT account_id, prev_polled_at, polled_at AS next_polled_at, prev_newest_play, oldest AS next_oldest_play
FROM pairs WHERE prev_polled_at IS NOT NULL AND n >= 50 AND oldest > prev_newest_play"""

# --- more genres -------------------------------------------------------------------

GENRE_LISTENING_SHARE_SQL = f"""
WITH hist AS ({MERGE_HISTORY_SQL}),
added AS ({ENRICH_GENRES_SQL}),
genres AS (SELECT DISTINCT artist_id, genre FROM (
  SELECT artist_id, genre FROM known_genres UNION ALL SELECT artist_id, genre FROM added)),
h AS (SELECT account_id, artist_id FROM hist WHERE artist_id IS NOT NULL),
totals AS (SELECT account_id, count(*) AS total FROM h GROUP BY account_id),
j AS (SELECT h.account_id, coalesce(g.genre, 'unassigned') AS genre
      FROM h LEFT JOIN genres g ON g.artist_id = h.artist_id)
SELECT j.account_id, j.genre, count(*) AS n_plays, count(*) / any_value(t.total) AS share
FROM j JOIN totals t USING (account_id) GROUP BY j.account_id, j.genre"""

ARTIST_NAME_CONFLICTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT artist_id, artist FROM (
    SELECT artist_id, artist FROM ({MERGE_HISTORY_SQL})
    UNION ALL SELECT artist_id, artist FROM ({REFRESH_TOP_TRACKS_SQL})
    UNION ALL SELECT artist_id, artist FROM ({REFRESH_TOP_ARTISTS_SQL})
    UNION ALL SELECT artist_id, artist FROM known_genres)
  WHERE artist_id IS NOT NULL AND artist IS NOT NULL)
SELECT artist_id, count(*) AS n_names, list_sort(list(artist)) AS names
FROM pairs GROUP BY artist_id HAVING count(*) >= 2"""

TAG_LOOKUP_REQUESTS_SQL = f"""
WITH missing AS ({ARTISTS_MISSING_GENRES_SQL})
SELECT artist_id, artist, replace(url_encode(artist), '%2F', '/') AS encoded_artist
FROM missing m
WHERE NOT EXISTS (
  SELECT 1 FROM tag_responses t
  WHERE t.artist = m.artist
    AND (t.payload IS NULL OR (json_valid(t.payload) AND json_type(t.payload) = 'OBJECT')))"""

# --- dimensions ----------------------------------------------------------------------

_TRACK_SIGHTINGS = f"""
resp_plays AS (SELECT * FROM play_polls WHERE {_OK}),
resp_tops AS (SELECT * FROM top_track_pages WHERE {_OK}),
resp_queue AS (SELECT * FROM queue_polls WHERE {_OK}),
resp_playback AS (SELECT * FROM playback_polls WHERE {_OK}),
sightings AS (
  SELECT polled_at, landed_at, response_id, CAST(pos AS INTEGER) AS position, it->'$.track' AS t FROM (
    SELECT polled_at, landed_at, response_id, unnest(json_extract(payload, '$.items[*]')) AS it,
           unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS pos FROM resp_plays)
  UNION ALL
  SELECT polled_at, landed_at, response_id, CAST(pos AS INTEGER), it FROM (
    SELECT polled_at, landed_at, response_id, unnest(json_extract(payload, '$.items[*]')) AS it,
           unnest(range(CAST(coalesce(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS pos FROM resp_tops)
  UNION ALL
  SELECT polled_at, landed_at, response_id, CAST(pos AS INTEGER), it FROM (
    SELECT polled_at, landed_at, response_id, unnest(json_extract(payload, '$.queue[*]')) AS it,
           unnest(range(CAST(coalesce(json_array_length(payload, '$.queue'), 0) AS BIGINT))) AS pos FROM resp_queue)
  UNION ALL
  SELECT polled_at, landed_at, response_id, -1, json_extract(payload, '$.currently_playing') FROM resp_queue
  UNION ALL
  SELECT polled_at, landed_at, response_id, -1, json_extract(payload, '$.item') FROM resp_playback)"""

TRACK_DIMENSION_SQL = f"""
WITH {_TRACK_SIGHTINGS},
flat AS (
  SELECT polled_at AT TIME ZONE 'UTC' AS polled_at, landed_at, response_id, position,
         {_track("t")}
  FROM sightings WHERE t IS NOT NULL AND json_type(t) = 'OBJECT'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id
                               ORDER BY polled_at DESC, landed_at DESC, response_id DESC, position) AS rn,
         min(polled_at) OVER (PARTITION BY track_id) AS first_seen,
         max(polled_at) OVER (PARTITION BY track_id) AS last_seen
  FROM flat WHERE track_id IS NOT NULL)
SELECT track_id, track_name, artist_id, artist, album_id, album, album_release_date, duration_ms,
       explicit, popularity, first_seen, last_seen
FROM ranked WHERE rn = 1"""

ARTIST_DIMENSION_SQL = f"""
WITH {_TRACK_SIGHTINGS},
artists AS (
  SELECT polled_at AT TIME ZONE 'UTC' AS polled_at, unnest(json_extract(t, '$.artists[*]')) AS a
  FROM sightings WHERE t IS NOT NULL AND json_type(t) = 'OBJECT'
  UNION ALL
  SELECT polled_at AT TIME ZONE 'UTC', unnest(json_extract(payload, '$.items[*]'))
  FROM top_artist_pages WHERE {_OK}),
s AS (SELECT polled_at, a->>'$.id' AS artist_id, a->>'$.name' AS artist FROM artists),
named AS (
  SELECT artist_id, artist FROM (
    SELECT artist_id, artist, row_number() OVER (PARTITION BY artist_id
                                                 ORDER BY polled_at DESC, artist ASC NULLS LAST) AS rn
    FROM s WHERE artist_id IS NOT NULL) WHERE rn = 1),
agg AS (SELECT artist_id, count(DISTINCT artist) AS n_names, min(polled_at) AS first_seen,
               max(polled_at) AS last_seen FROM s WHERE artist_id IS NOT NULL GROUP BY artist_id),
added AS ({ENRICH_GENRES_SQL}),
g AS (SELECT artist_id, list_sort(list(DISTINCT genre)) AS genres FROM (
        SELECT artist_id, genre FROM known_genres UNION ALL SELECT artist_id, genre FROM added)
      WHERE genre IS NOT NULL GROUP BY artist_id)
SELECT a.artist_id, n.artist, a.n_names, a.first_seen, a.last_seen,
       coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres
FROM agg a JOIN named n USING (artist_id) LEFT JOIN g USING (artist_id)"""

# --- key checks and counts -------------------------------------------------------------

KEY_VIOLATIONS_SQL = f"""
WITH plays AS (
  SELECT response_id, unnest(json_extract(payload, '$.items[*]')) AS it,
         unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS pos
  FROM (SELECT DISTINCT response_id, payload FROM play_polls WHERE {_OK})),
tracks AS (
  SELECT response_id, unnest(json_extract(payload, '$.items[*]')) AS it,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS pos
  FROM (SELECT DISTINCT response_id, payload FROM top_track_pages WHERE {_OK})),
artists AS (
  SELECT response_id, unnest(json_extract(payload, '$.items[*]')) AS it,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS pos
  FROM (SELECT DISTINCT response_id, payload FROM top_artist_pages WHERE {_OK})),
devices AS (
  SELECT response_id, unnest(json_extract(payload, '$.devices[*]')) AS it,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.devices'), 0) AS BIGINT))) AS pos
  FROM (SELECT DISTINCT response_id, payload FROM device_polls WHERE {_OK})),
tags AS (
  SELECT response_id, unnest(json_extract_string(payload, '$.toptags.tag[*].name')) AS tag,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.toptags.tag'), 0) AS BIGINT))) AS pos
  FROM (SELECT DISTINCT response_id, payload FROM tag_responses WHERE {_OK})),
kept AS (
  SELECT response_id, lower(tag) AS genre, min(pos) + 1 AS position FROM tags WHERE pos < 5 AND tag IS NOT NULL
  GROUP BY response_id, lower(tag))
SELECT 'listening_history' AS table_name, 'null_key' AS rule, 'played_at_utc' AS column_name, response_id,
       CAST(pos + 1 AS INTEGER) AS position, it->>'$.played_at' AS value
FROM plays WHERE try_cast(it->>'$.played_at' AS TIMESTAMPTZ) IS NULL
UNION ALL
SELECT 'top_tracks', CASE WHEN it->>'$.artists[0].id' IS NULL THEN 'null_key' ELSE 'too_long' END, 'artist_id',
       response_id, CAST(pos + 1 AS INTEGER), it->>'$.artists[0].id'
FROM tracks WHERE it->>'$.artists[0].id' IS NULL OR length(it->>'$.artists[0].id') > 255
UNION ALL
SELECT 'top_tracks', CASE WHEN it->>'$.id' IS NULL THEN 'null_key' ELSE 'too_long' END, 'track_id',
       response_id, CAST(pos + 1 AS INTEGER), it->>'$.id'
FROM tracks WHERE it->>'$.id' IS NULL OR length(it->>'$.id') > 255
UNION ALL
SELECT 'top_artists', CASE WHEN it->>'$.id' IS NULL THEN 'null_key' ELSE 'too_long' END, 'artist_id',
       response_id, CAST(pos + 1 AS INTEGER), it->>'$.id'
FROM artists WHERE it->>'$.id' IS NULL OR length(it->>'$.id') > 255
UNION ALL
SELECT 'available_devices', CASE WHEN it->>'$.name' IS NULL THEN 'null_key' ELSE 'too_long' END, 'device_name',
       response_id, CAST(pos + 1 AS INTEGER), it->>'$.name'
FROM devices WHERE it->>'$.name' IS NULL OR length(it->>'$.name') > 100
UNION ALL
SELECT 'available_devices', 'duplicate_key', 'device_name', response_id, CAST(NULL AS INTEGER), it->>'$.name'
FROM devices WHERE it->>'$.name' IS NOT NULL GROUP BY response_id, it->>'$.name' HAVING count(*) > 1
UNION ALL
SELECT 'artist_genres', 'too_long', 'genre', response_id, CAST(position AS INTEGER), genre
FROM kept WHERE length(genre) > 255"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows"
    for name, sql in [
        ("recently_played", REFRESH_RECENT_PLAYS_SQL),
        ("listening_history", MERGE_HISTORY_SQL),
        ("artist_genres", "SELECT artist_id FROM known_genres UNION ALL SELECT artist_id FROM ("
                          + ENRICH_GENRES_SQL + ")"),
        ("top_tracks", REFRESH_TOP_TRACKS_SQL),
        ("top_artists", REFRESH_TOP_ARTISTS_SQL),
        ("current_playback", REFRESH_PLAYBACK_SQL),
        ("play_queue", REFRESH_QUEUE_SQL),
        ("available_devices", REFRESH_DEVICES_SQL),
        ("table_refresh_log", RECORD_REFRESH_SQL),
    ])

# Stream jobs end equal to their batch counterparts; the genre stream takes the
# first-landed usable reply for each name instead of the latest.
STREAM_GENRE_ENRICHMENT_SQL = ENRICH_GENRES_SQL.replace(
    "ORDER BY polled_at DESC, landed_at DESC", "ORDER BY landed_at, response_id")

RANKING_HISTORY_TRACKS_SQL = f"""WITH {_complete_refresh_cte('top_track_pages', 10, 500, _TRACK_ITEM, chosen='complete')}
SELECT account_id, polled_at, time_range, rank, track_id, track_name, artist_id FROM ranked"""

RANKING_MOVEMENT_SQL = f"""WITH {_complete_refresh_cte('top_track_pages', 10, 500, _TRACK_ITEM, chosen='complete')},
best AS (SELECT account_id, time_range, polled_at, track_id, min(rank) AS rank FROM ranked
         WHERE track_id IS NOT NULL GROUP BY 1, 2, 3, 4),
prev AS (SELECT account_id, polled_at, lag(polled_at) OVER (PARTITION BY account_id ORDER BY polled_at) AS prev_at
         FROM complete)
SELECT b.account_id, b.time_range, b.polled_at, b.track_id, CAST(b.rank AS INTEGER) AS rank,
       CAST(o.rank AS INTEGER) AS previous_rank, CAST(o.rank - b.rank AS INTEGER) AS change
FROM best b JOIN prev p USING (account_id, polled_at)
LEFT JOIN best o ON o.account_id = b.account_id AND o.time_range = b.time_range
                AND o.polled_at = p.prev_at AND o.track_id = b.track_id"""

# Query name -> SQL stating its result.
PLAYS_BY_DEVICE_SQL = f"""
WITH plays AS ({MERGE_HISTORY_SQL}),
polls AS (
  SELECT account_id, polled_at, payload->'$.device' AS device FROM playback_polls
  WHERE {_OK} AND json_type(payload, '$.device') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY account_id, polled_at ORDER BY landed_at DESC, response_id DESC) = 1)
SELECT h.account_id, h.played_at_utc, h.track_id, p.polled_at,
       p.device->>'$.id' AS device_id, p.device->>'$.name' AS device_name, p.device->>'$.type' AS device_type
FROM plays h LEFT JOIN polls p ON p.account_id = h.account_id
QUALIFY row_number() OVER (PARTITION BY h.account_id, h.played_at_utc
                           ORDER BY abs(epoch_us(h.played_at_utc) - epoch_us(p.polled_at)), p.polled_at) = 1
"""

RANKING_VS_HISTORY_SQL = f"""WITH {_complete_refresh_cte('top_track_pages', 10, 500, _TRACK_ITEM)},
service AS (SELECT account_id, track_id, min(rank) AS service_rank FROM ranked
            WHERE time_range = 'short_term' AND track_id IS NOT NULL GROUP BY ALL),
own AS (SELECT account_id, track_id, count(*) AS n_plays FROM ({MERGE_HISTORY_SQL}) JOIN latest USING (account_id)
        WHERE track_id IS NOT NULL AND played_at_utc <= polled_at AND played_at_utc > polled_at - INTERVAL 28 DAYS
        GROUP BY ALL),
placed AS (SELECT *, CAST(rank() OVER (PARTITION BY account_id ORDER BY n_plays DESC) AS INTEGER) AS history_rank FROM own)
SELECT account_id, track_id, service_rank, coalesce(n_plays, 0) AS n_plays, history_rank
FROM service FULL JOIN placed USING (account_id, track_id)"""

IMPORT_ARCHIVE_SQL = f"""WITH stored AS (SELECT * FROM ({MERGE_HISTORY_SQL})),
archive AS (
  SELECT *, date_trunc('second', played_at AT TIME ZONE 'UTC') AS started FROM play_archive
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('second', played_at) ORDER BY play_id) = 1)
SELECT s.*, a.played_ms FROM stored s
LEFT JOIN archive a ON a.account_id = s.account_id AND a.started = date_trunc('second', s.played_at_utc)
UNION ALL BY NAME
SELECT account_id, started AS played_at_utc, track_name, artist, artist_id, track_id, played_ms,
       date_trunc('minute', started) AS played_at_minute_utc, date_trunc('hour', started) AS played_at_hour_utc,
       CAST(started AS DATE) AS played_at_date_utc
FROM archive a WHERE NOT EXISTS (
  SELECT 1 FROM stored s WHERE a.account_id = s.account_id AND a.started = date_trunc('second', s.played_at_utc))"""

WEEKLY_CHART_SQL = f"""
WITH heard AS ({IMPORT_ARCHIVE_SQL}),
plays AS (SELECT *, CAST(date_trunc('week', played_at_date_utc) AS DATE) AS week_start FROM heard WHERE track_id IS NOT NULL),
names AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY week_start, track_id ORDER BY played_at_utc DESC, account_id) = 1
),
counts AS (SELECT week_start, track_id, count(*) AS n_plays, count(DISTINCT account_id) AS n_listeners FROM plays GROUP BY ALL),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, n_listeners DESC, track_id) AS rank
  FROM counts QUALIFY rank <= 50
)
SELECT c.week_start, c.rank, c.track_id, n.track_name, n.artist, c.n_plays, c.n_listeners,
       (SELECT max(p.rank) FROM chart p WHERE p.track_id = c.track_id AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT min(p.rank) FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS best_rank,
       (SELECT count(*) FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c JOIN names n USING (week_start, track_id)
"""

REFERENCE_SQL: dict[str, str] = {
    "weekly_chart": WEEKLY_CHART_SQL,
    "ranking_vs_history": RANKING_VS_HISTORY_SQL,
    "plays_by_device": PLAYS_BY_DEVICE_SQL,
    "import_archive": IMPORT_ARCHIVE_SQL,
    "merge_history": MERGE_HISTORY_SQL,
    "replay_recent_plays": MERGE_HISTORY_SQL,
    "play_items": PLAY_ITEMS_SQL,
    "history_newest_first": HISTORY_NEWEST_FIRST_SQL,
    "latest_plays": LATEST_PLAYS_SQL,
    "daily_listening": DAILY_LISTENING_SQL,
    "weekly_listening": WEEKLY_LISTENING_SQL,
    "hourly_listening_profile": HOURLY_LISTENING_PROFILE_SQL,
    "context_mix": CONTEXT_MIX_SQL,
    "release_decade_mix": RELEASE_DECADE_MIX_SQL,
    "account_overview": ACCOUNT_OVERVIEW_SQL,
    "history_release_range": HISTORY_RELEASE_RANGE_SQL,
    "release_date_range": RELEASE_DATE_RANGE_SQL,
    "top_artists_from_history": TOP_ARTISTS_FROM_HISTORY_SQL,
    "top_tracks_from_history": TOP_TRACKS_FROM_HISTORY_SQL,
    "artist_first_plays": ARTIST_FIRST_PLAYS_SQL,
    "artist_discovery_rate": ARTIST_DISCOVERY_RATE_SQL,
    "listening_sessions": LISTENING_SESSIONS_SQL,
    "listening_streaks": LISTENING_STREAKS_SQL,
    "new_plays": NEW_PLAYS_SQL,
    "play_conflicts": PLAY_CONFLICTS_SQL,
    "refresh_recent_plays": REFRESH_RECENT_PLAYS_SQL,
    "genres_from_tags": GENRES_FROM_TAGS_SQL,
    "genre_counts": GENRE_COUNTS_SQL,
    "single_genre_artists": SINGLE_GENRE_ARTISTS_SQL,
    "refresh_top_tracks": REFRESH_TOP_TRACKS_SQL,
    "refresh_top_artists": REFRESH_TOP_ARTISTS_SQL,
    "record_refresh": RECORD_REFRESH_SQL,
    "artist_universe": ARTIST_UNIVERSE_SQL,
    "referenced_artist_ids": REFERENCED_ARTIST_IDS_SQL,
    "artists_missing_genres": ARTISTS_MISSING_GENRES_SQL,
    "orphan_genre_artists": ORPHAN_GENRE_ARTISTS_SQL,
    "orphan_genre_artists_strict": ORPHAN_GENRE_ARTISTS_STRICT_SQL,
    "enrich_genres": ENRICH_GENRES_SQL,
    "poll_actions": POLL_ACTIONS_SQL,
    "refresh_queue": REFRESH_QUEUE_SQL,
    "up_next": UP_NEXT_SQL,
    "playback_timeline": PLAYBACK_TIMELINE_SQL,
    "device_usage": DEVICE_USAGE_SQL,
    "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES_SQL,
    "late_landings": LATE_LANDINGS_SQL,
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "refresh_playback": REFRESH_PLAYBACK_SQL,
    "refresh_devices": REFRESH_DEVICES_SQL,
    "poll_coverage_gaps": POLL_COVERAGE_GAPS_SQL,
    "genre_listening_share": GENRE_LISTENING_SHARE_SQL,
    "artist_name_conflicts": ARTIST_NAME_CONFLICTS_SQL,
    "tag_lookup_requests": TAG_LOOKUP_REQUESTS_SQL,
    "track_dimension": TRACK_DIMENSION_SQL,
    "artist_dimension": ARTIST_DIMENSION_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "refresh_all": ROW_COUNTS_SQL,
    "ranking_history_tracks": RANKING_HISTORY_TRACKS_SQL,
    "ranking_movement": RANKING_MOVEMENT_SQL,
}
