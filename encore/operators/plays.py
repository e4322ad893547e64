"""Recently-played responses to plays, and plays to a duplicate-free history.

Consecutive polls of one listener overlap, so the same play arrives many times.
The history keeps one row per (account_id, played_at_utc): the copy from the
first-landed response wins, ties broken by poll time, landing id and the item's
position. Stored rows never change, so folding new polls in is an anti-join
followed by an append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas as S
from encore.functions.scalar import (
    duration_minutes, first_element, parse_played_at, parse_release_date, time_buckets,
)
from encore.sources.landed import is_usable

HISTORY_KEY = ["account_id", "played_at_utc"]
PLAY_COLUMNS = [f.name for f in S.PLAY_COLUMNS.fields]
# Order in which copies of one play compete: the first-landed response wins.
WINNER_ORDER = ["landed_at", "polled_at", "response_id", "position"]


def track_columns(track: Column) -> dict[str, Column]:
    """Columns every feed takes from a track object: the first listed artist,
    the first album image, and the leniently parsed release date."""
    return {
        "track_name": track.getField("name"),
        "artist": first_element(track.getField("artists"), "name"),
        "artist_id": first_element(track.getField("artists"), "id"),
        "album": track.getField("album").getField("name"),
        "album_id": track.getField("album").getField("id"),
        "album_release_date": parse_release_date(
            track.getField("album").getField("release_date")),
        "album_art_url": first_element(track.getField("album").getField("images"), "url"),
        "track_number": track.getField("track_number"),
        "duration_ms": track.getField("duration_ms"),
        "popularity": track.getField("popularity"),
        "explicit": track.getField("explicit"),
        "track_id": track.getField("id"),
    }


def flatten_play(item: Column, account: Column) -> list[Column]:
    """The 19 history columns of one recently-played item."""
    played = parse_played_at(item.getField("played_at"))
    minute, hour, day = time_buckets(played)
    cols = track_columns(item.getField("track"))
    cols.update({
        "account_id": account,
        "played_at_utc": played,
        "context_type": item.getField("context").getField("type"),
        "duration_min": duration_minutes(cols["duration_ms"]),
        "played_at_minute_utc": minute,
        "played_at_hour_utc": hour,
        "played_at_date_utc": day,
    })
    return [cols[c].alias(c) for c in PLAY_COLUMNS]


def play_items(responses: DataFrame) -> DataFrame:
    """Every item of every usable recently-played response, flattened, with the
    response's id, poll and landing times and the item's 0-based position.

    ``responses`` are parsed play polls (``Landing.responses('play_polls')``).
    Empty answers carry no items and so give no rows.
    """
    exploded = (responses.where(is_usable("play_polls"))
                .select("response_id", "polled_at", "landed_at", "account_id",
                        F.posexplode("doc.items").alias("position", "item")))
    return exploded.select("response_id", F.col("position").cast("int").alias("position"),
                           "polled_at", "landed_at",
                           *flatten_play(F.col("item"), F.col("account_id")))


def first_landed(items: DataFrame) -> DataFrame:
    """One row per (account_id, played_at_utc): the first-landed copy.

    Items without a parseable time have no key and are left out (the key check
    reports them). ``row_number() = 1`` lets Spark keep only the best copy per key
    in each task before the shuffle, so overlapping polls cost little exchange.
    """
    w = Window.partitionBy(*HISTORY_KEY).orderBy(*WINNER_ORDER)
    return (items.where(F.col("played_at_utc").isNotNull())
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1)
            .drop("_n"))


def history_rows(items: DataFrame) -> DataFrame:
    """The history that one merge of ``items`` into an empty table gives."""
    return first_landed(items).select(*PLAY_COLUMNS)


def new_plays(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Plays of ``batch`` (already one per key) whose key the history lacks.
    A stored time that comes back with another track is not new."""
    return batch.join(history.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")


def latest_poll_items(responses: DataFrame) -> DataFrame:
    """Items of each listener's latest usable recently-played response.

    A time repeated inside that response keeps its lowest position. An empty
    latest response gives the listener no rows.
    """
    usable = responses.where(is_usable("play_polls"))
    latest = (usable.groupBy("account_id")
              .agg(F.max_by(F.struct("polled_at", "response_id", "doc"), F.struct("polled_at", -F.col("response_id"))).alias("r")))
    return poll_items(latest.select("account_id", "r.*"))


def poll_items(latest: DataFrame) -> DataFrame:
    """Items of one parsed response for each listener, as ``latest_poll_items`` gives them."""
    items = latest.select("account_id", "polled_at", "response_id", F.posexplode("doc.items").alias("position", "item"))
    flat = items.select("response_id", "polled_at", F.col("position").cast("int").alias("position"),
                        *flatten_play(F.col("item"), F.col("account_id")))
    w = Window.partitionBy(*HISTORY_KEY).orderBy("position")
    return (flat.where(F.col("played_at_utc").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))
