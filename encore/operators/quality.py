"""Checks on the landed responses and on the rows they would build.

These reports watch the collector (bad, repeated and late landings), the
source data (values that break the built tables' rules) and the plays
themselves (conflicting reports of one play time, gaps between polls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas as S
from encore.functions.scalar import first_element, normalize_genre, parse_played_at
from encore.operators.genres import MAX_TAGS
from encore.operators.ordering import sliced_lag
from encore.sources.landed import ERROR, MALFORMED, OK, is_usable

PAGE_TABLES = ("top_track_pages", "top_artist_pages")


def _subject(table: str) -> str:
    return S.LANDED_TABLES[table][1]


def quarantine_rows(responses: DataFrame, table: str, dedupe: bool = True) -> DataFrame:
    """Responses of one landed table that cannot be used: malformed text, or
    (outside the tag API, whose error reply is a valid answer) an error body.
    Exact repeats appear once (unless ``dedupe`` is off, for a caller that
    deduplicates a union of tables in one step)."""
    bad = F.col("kind") == MALFORMED
    if table != "tag_responses":
        bad = bad | (F.col("kind") == ERROR)
    rows = (responses.where(bad)
            .select(F.lit(table).alias("table_name"), "response_id",
                    F.col(_subject(table)).alias("subject"), "polled_at",
                    F.col("kind").alias("reason"),
                    F.when(F.col("kind") == ERROR, F.col("status")).cast("int").alias("status")))
    return rows.dropDuplicates(["table_name", "response_id"]) if dedupe else rows


def quarantine(classified: dict[str, DataFrame]) -> DataFrame:
    """Unusable responses of several landed tables, each (table, landing id)
    once, deduplicated in a single shuffle."""
    rows = union_all([quarantine_rows(df, t, dedupe=False) for t, df in classified.items()])
    return rows.dropDuplicates(["table_name", "response_id"])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_landings(envelopes: dict[str, DataFrame]) -> DataFrame:
    """Groups of landed rows for one subject, poll time (and page) holding two
    or more rows: exact repeats and re-deliveries under a new landing id.
    Payloads are compared by SHA-256 digest so that only fixed-size values
    take part in the distinct count."""
    frames = []
    for table, env in envelopes.items():
        page = table in PAGE_TABLES
        frames.append(env.select(
            F.lit(table).alias("table_name"), F.col(_subject(table)).alias("subject"), "polled_at",
            (F.col("time_range") if page else F.lit(None).cast("string")).alias("time_range"),
            (F.col("page_offset") if page else F.lit(None).cast("int")).alias("page_offset"),
            "response_id", "landed_at", F.sha2(F.col("payload"), 256).alias("_digest")))
    rows = union_all(frames)
    key = ["table_name", "subject", "polled_at", "time_range", "page_offset"]
    return (rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("response_id").alias("n_ids"),
        F.count_distinct(F.struct("_digest")).alias("n_payloads"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
        .where(F.col("n_rows") >= 2))


def late_landings(envelopes: dict[str, DataFrame], lag_seconds: int = 3600) -> DataFrame:
    """Responses that landed more than ``lag_seconds`` after their poll, once
    per (table, landing id)."""
    frames = []
    for table, env in envelopes.items():
        lag_us = F.unix_micros("landed_at") - F.unix_micros("polled_at")
        frames.append(env.where(lag_us > lag_seconds * 1_000_000).select(
            F.lit(table).alias("table_name"), "response_id",
            F.col(_subject(table)).alias("subject"), "polled_at", "landed_at",
            F.floor(lag_us / 1_000_000).cast("long").alias("lag_seconds")))
    return union_all(frames).dropDuplicates(["table_name", "response_id"])


def _violation(table: str, rule, column: str, response_id, position, value) -> list:
    return [F.lit(table).alias("table_name"), rule.alias("rule"), F.lit(column).alias("column_name"),
            response_id.alias("response_id"), position.cast("int").alias("position"),
            value.cast("string").alias("value")]


def _null_or_long(value, limit: int):
    return F.when(value.isNull(), F.lit("null_key")).when(F.length(value) > limit, F.lit("too_long"))


def key_violations(responses: dict[str, DataFrame]) -> DataFrame:
    """Source values that break a built table's key, not-null or length rules
    and so would block its write. Responses are JSON objects without an error
    field; an exact repeat counts once. One row per offending value, ``position``
    being its place in the response's list. Only offending values are shuffled, to
    leave out repeats."""
    def ok(table):
        return responses[table].where(F.col("kind") == OK)

    out = []
    # listening_history: a play time that does not parse leaves the key null.
    plays = ok("play_polls").select("response_id", F.posexplode("doc.items").alias("pos", "item"))
    out.append(plays.where(parse_played_at(F.col("item.played_at")).isNull()).select(
        *_violation("listening_history", F.lit("null_key"), "played_at_utc", F.col("response_id"),
                    F.col("pos") + 1, F.col("item.played_at"))))
    # top_tracks: first artist's id and the track id, present and at most 255 characters.
    tracks = ok("top_track_pages").select("response_id", F.posexplode("doc.items").alias("pos", "t"))
    for column, value in (("artist_id", first_element(F.col("t.artists"), "id")),
                          ("track_id", F.col("t.id"))):
        rule = _null_or_long(value, S.LENGTH_LIMITS["top_tracks"][column])
        out.append(tracks.where(rule.isNotNull()).select(
            *_violation("top_tracks", rule, column, F.col("response_id"), F.col("pos") + 1, value)))
    artists = ok("top_artist_pages").select("response_id", F.posexplode("doc.items").alias("pos", "a"))
    rule = _null_or_long(F.col("a.id"), S.LENGTH_LIMITS["top_artists"]["artist_id"])
    out.append(artists.where(rule.isNotNull()).select(
        *_violation("top_artists", rule, "artist_id", F.col("response_id"), F.col("pos") + 1, F.col("a.id"))))
    # available_devices: names present, at most 100 characters, unique within a poll.
    devices = ok("device_polls").select("response_id", F.posexplode("doc.devices").alias("pos", "d"))
    name = F.col("d.name")
    rule = _null_or_long(name, S.LENGTH_LIMITS["available_devices"]["device_name"])
    out.append(devices.where(rule.isNotNull()).select(
        *_violation("available_devices", rule, "device_name", F.col("response_id"), F.col("pos") + 1, name)))
    names = F.filter("doc.devices.name", lambda n: n.isNotNull())
    repeated = F.filter(F.array_distinct(names), lambda n: F.size(F.filter(names, lambda other: other == n)) > 1)
    dups = ok("device_polls").select("response_id", F.explode(repeated).alias("name"))
    out.append(dups.select(*_violation("available_devices", F.lit("duplicate_key"), "device_name",
                                       F.col("response_id"), F.lit(None), F.col("name"))))
    # artist_genres: a kept tag (first five, lower-cased, deduplicated) over 255 characters.
    tags = F.transform(F.slice("doc.toptags.tag.name", 1, MAX_TAGS), normalize_genre)
    limit = S.LENGTH_LIMITS["artist_genres"]["genre"]
    too_long = F.filter(F.array_distinct(tags), lambda g: F.length(g) > limit)
    genres = ok("tag_responses").select("response_id", tags.alias("tags"), F.explode(too_long).alias("genre"))
    out.append(genres.select(*_violation("artist_genres", F.lit("too_long"), "genre", F.col("response_id"),
                                         F.array_position("tags", F.col("genre")), F.col("genre"))))
    return union_all(out).dropDuplicates()


def play_conflicts(items: DataFrame, history: DataFrame) -> DataFrame:
    """Play times that responses report with two or more different tracks (a
    null id is one value), with the track the history kept."""
    keyed = items.where(F.col("played_at_utc").isNotNull())
    conflicts = (keyed.groupBy("account_id", "played_at_utc")
                 .agg(F.count_distinct(F.struct("track_id")).alias("n_tracks"))
                 .where(F.col("n_tracks") >= 2))
    kept = history.select("account_id", "played_at_utc", F.col("track_id").alias("kept_track_id"))
    return conflicts.join(kept, ["account_id", "played_at_utc"], "left")


def poll_coverage_gaps(responses: DataFrame, full_page: int = 50) -> DataFrame:
    """Consecutive play polls of a listener between which plays may be lost: the
    newer poll is full (``full_page`` items or more) and its oldest play is later
    than the older poll's newest play.

    Each poll is first reduced to one summary row (item count, oldest and newest
    play); polls are then paired inside (listener, hour) slices, so a listener
    with very many polls is not ordered in one task.
    """
    usable = responses.where(is_usable("play_polls") & (F.size("doc.items") > 0))
    times = F.transform("doc.items", lambda it: parse_played_at(it.getField("played_at")))
    polls = (usable.select("account_id", "polled_at", F.size("doc.items").alias("n"),
                           F.array_min(times).alias("oldest"), F.array_max(times).alias("newest"))
             .groupBy("account_id", "polled_at")
             .agg(F.max("n").alias("n"), F.min("oldest").alias("oldest"), F.max("newest").alias("newest")))
    pairs = sliced_lag(polls, ["account_id"], "polled_at", ["polled_at", "newest"],
                       F.date_trunc("hour", "polled_at")).withColumnRenamed("prev_newest", "prev_newest_play")
    return pairs.where(F.col("prev_polled_at").isNotNull() & (F.col("n") >= full_page)
                       & (F.col("oldest") > F.col("prev_newest_play"))).select(
        "account_id", "prev_polled_at", F.col("polled_at").alias("next_polled_at"),
        "prev_newest_play", F.col("oldest").alias("next_oldest_play"))
