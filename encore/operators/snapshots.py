"""Player snapshots: now playing, play queue and available devices.

Each listener's snapshot comes from their latest usable poll of the feed.
What that poll does to the stored snapshot is the poll's *action*:

* playback: an empty answer or no item clears the row; anything else, a paused
  track included, replaces it;
* queue: an empty answer or an empty queue clears it; otherwise it is replaced;
* devices: an empty answer or an empty list keeps the old list; otherwise it is
  replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas as S
from encore.functions.scalar import observation_time, progress_percent
from encore.operators.ordering import sliced_nearest
from encore.operators.plays import track_columns
from encore.sources.landed import is_usable

REPLACE, CLEAR, KEEP = "replace", "clear", "keep"
FEEDS = {"playback": "playback_polls", "queue": "queue_polls", "devices": "device_polls"}
DEVICE_NAME_MAX = 100
# The part of a device poll that decides whether its list may replace the stored one.
DEVICE_NAMES = S.struct(("devices", T.ArrayType(S.struct(("name", S.S)))))


def latest_poll(responses: DataFrame, table: str) -> DataFrame:
    """Each account's usable response with the greatest ``polled_at``
    (repeats are identical, so the lowest landing id among ties is taken)."""
    usable = responses.where(is_usable(table))
    best = F.min_by(F.struct("response_id", "payload", "doc"),
                    F.struct((-F.unix_micros("polled_at")).alias("p"), F.col("response_id").alias("r")))
    return (usable.groupBy("account_id").agg(F.max("polled_at").alias("polled_at"), best.alias("_b"))
            .select("account_id", "polled_at", F.col("_b.response_id").alias("response_id"),
                    F.col("_b.payload").alias("payload"), F.col("_b.doc").alias("doc")))


def poll_action(feed: str) -> F.Column:
    """The action a poll of ``feed`` takes on the stored snapshot."""
    if feed == "playback":
        return F.when(F.col("payload").isNull() | F.col("doc.item").isNull(), CLEAR).otherwise(REPLACE)
    if feed == "queue":
        empty = F.col("payload").isNull() | (F.coalesce(F.size("doc.queue"), F.lit(0)) <= 0)
        return F.when(empty, CLEAR).otherwise(REPLACE)
    empty = F.col("payload").isNull() | (F.coalesce(F.size("doc.devices"), F.lit(0)) <= 0)
    return F.when(empty, KEEP).otherwise(REPLACE)


def poll_actions(latest_by_feed: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, account_id): the latest poll's time and action."""
    out = None
    for feed, latest in latest_by_feed.items():
        rows = latest.select(F.lit(feed).alias("feed"), "account_id", "polled_at",
                             poll_action(feed).alias("action"))
        out = rows if out is None else out.unionByName(rows)
    return out


def flatten_playback(latest: DataFrame) -> DataFrame:
    """The now-playing row of each account whose latest playback poll replaces it."""
    t = track_columns(F.col("doc.item"))
    return latest.where(poll_action("playback") == REPLACE).select(
        "account_id", observation_time(F.col("polled_at"), "second").alias("observed_at_utc"),
        t["track_name"].alias("track_name"), t["artist"].alias("artist"),
        t["track_id"].alias("track_id"), t["album"].alias("album"),
        t["album_art_url"].alias("album_art_url"),
        F.col("doc.device.id").alias("device_id"), F.col("doc.device.name").alias("device_name"),
        F.col("doc.device.type").alias("device_type"), F.col("doc.is_playing").alias("is_playing"),
        F.col("doc.progress_ms").alias("progress_ms"), t["duration_ms"].alias("duration_ms"),
        progress_percent(F.col("doc.progress_ms"), t["duration_ms"]).alias("progress_pct"),
        F.col("doc.shuffle_state").alias("shuffle_state"),
        F.col("doc.repeat_state").alias("repeat_state"))


def flatten_queue(latest: DataFrame) -> DataFrame:
    """Queue rows of each account whose latest queue poll replaces the queue:
    1-based positions, a track queued twice kept twice."""
    entries = latest.where(poll_action("queue") == REPLACE).select(
        "account_id", F.posexplode("doc.queue").alias("pos", "track"))
    t = track_columns(F.col("track"))
    return entries.select(
        "account_id", (F.col("pos") + 1).cast("int").alias("queue_position"),
        t["track_name"].alias("track_name"), t["artist"].alias("artist"),
        t["artist_id"].alias("artist_id"), t["album"].alias("album"),
        t["album_art_url"].alias("album_art_url"), t["duration_ms"].alias("duration_ms"),
        t["track_id"].alias("track_id"))


def device_rows(polls: DataFrame) -> DataFrame:
    """One row per device of each poll, all devices of a poll sharing its
    observation time (the poll time floored to the second)."""
    return polls.select("account_id", "polled_at", "response_id",
                        F.posexplode("doc.devices").alias("pos", "d")).select(
        "account_id", "polled_at", "response_id", "pos",
        observation_time(F.col("polled_at"), "second").alias("observed_at_utc"),
        F.col("d.id").alias("device_id"), F.col("d.name").alias("device_name"),
        F.col("d.type").alias("device_type"), F.col("d.is_active").alias("is_active"),
        F.col("d.is_private_session").alias("is_private_session"),
        F.col("d.is_restricted").alias("is_restricted"),
        F.col("d.volume_percent").alias("volume_percent"),
        F.col("d.supports_volume").alias("supports_volume"))


def valid_device_list(devices: F.Column) -> F.Column:
    """A device list that may replace the stored one: non-empty, every name
    present, at most 100 characters, and no name twice (exact comparison)."""
    names = F.transform(devices, lambda d: d.getField("name"))
    return ((F.coalesce(F.size(devices), F.lit(0)) > 0)
            & F.forall(names, lambda n: n.isNotNull() & (F.length(n) <= DEVICE_NAME_MAX))
            & (F.size(F.array_distinct(names)) == F.size(names)))


def latest_valid_devices(responses: DataFrame) -> DataFrame:
    """Each account's latest device poll whose list may replace the stored one;
    empty and invalid polls are skipped, leaving the older list in force."""
    ok = responses.where((F.col("kind") == "ok") & valid_device_list(F.col("doc.devices")))
    return latest_poll(ok, "device_polls")


def flatten_devices(latest_valid: DataFrame) -> DataFrame:
    return device_rows(latest_valid).drop("polled_at", "response_id", "pos")


def up_next(queue: DataFrame) -> DataFrame:
    """Each account's next queued track and how many more follow it."""
    return (queue.groupBy("account_id")
            .agg(F.min_by(F.struct("track_name", "artist"), "queue_position").alias("_h"),
                 (F.count(F.lit(1)) - 1).alias("more_queued"))
            .select("account_id", F.col("_h.track_name").alias("track_name"),
                    F.col("_h.artist").alias("artist"), "more_queued"))


def device_usage(responses: DataFrame) -> DataFrame:
    """How often each device (account, name, type) was seen, and seen active,
    across all usable device polls; a poll repeated at one time counts once."""
    ok = responses.where(F.col("kind") == "ok")
    rows = device_rows(ok).select("account_id", "device_name", "device_type", "polled_at", "is_active")
    per_poll = rows.groupBy("account_id", "device_name", "device_type", "polled_at").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False)).cast("int")).alias("_active"))
    return per_poll.groupBy("account_id", "device_name", "device_type").agg(
        F.count(F.lit(1)).alias("n_polls_seen"),
        F.sum("_active").cast("long").alias("n_polls_active"),
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"))


def playback_timeline(responses: DataFrame) -> DataFrame:
    """Every observed player state, one per (account, poll time)."""
    usable = responses.where(is_usable("playback_polls"))
    state = (F.when(F.col("payload").isNull(), "idle")
             .when(F.col("doc.item").isNull(), "no_item")
             .when(F.col("doc.is_playing"), "playing").otherwise("paused"))
    rows = usable.select("account_id", F.col("polled_at").alias("observed_at_utc"),
                         state.alias("state"), F.col("doc.item.id").alias("track_id"),
                         F.col("doc.device.name").alias("device_name"),
                         F.col("doc.progress_ms").alias("progress_ms"), "response_id")
    w = Window.partitionBy("account_id", "observed_at_utc").orderBy("response_id")
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n", "response_id"))


# The part of a playback poll that says where the music was heard.
PLAYING_DEVICE = S.struct(("device", S.struct(("id", S.S), ("name", S.S), ("type", S.S))))


def plays_by_device(history: DataFrame, polls: DataFrame) -> DataFrame:
    """The device on which each play was most likely heard: that of the listener's playback
    poll nearest in time, also of an idle or paused player. ``polls`` need no more than the
    fields of ``PLAYING_DEVICE``. Of polls taken at one time the last landed counts. The
    device is null for listeners without a poll that names one."""
    named = polls.where((F.col("kind") == "ok") & F.col("doc.device").isNotNull())
    one = (named.groupBy("account_id", "polled_at")
           .agg(F.max_by("doc.device", F.struct("landed_at", "response_id")).alias("device")))
    plays = sliced_nearest(history.select("account_id", "played_at_utc", "track_id"), "played_at_utc", one, "polled_at",
                           "account_id", lambda time: F.date_trunc("hour", time), "poll")
    return plays.select("account_id", "played_at_utc", "track_id", F.col("poll._at").alias("polled_at"),
                        *[F.col(f"poll.device.{c}").alias(f"device_{c}") for c in ("id", "name", "type")])
