"""Track and artist dimensions, merged from every feed that mentions them.

Each feed contributes *sightings*: one row per track or artist object in a
usable response, with the response's poll and landing times. A dimension row
keeps the attributes of the latest sighting and the first and last sighting
times. ``merge_track_dimension`` and ``merge_artist_dimension`` fold a new
batch into a stored dimension: changed rows are updated, new ones inserted, the
rest left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.plays import track_columns
from encore.sources.landed import OK

TRACK_ATTRS = ["track_name", "artist_id", "artist", "album_id", "album", "album_release_date",
               "duration_ms", "explicit", "popularity"]


def _ok(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("kind") == OK)


def _track_sightings(responses: DataFrame, array_path: str | None, single_path: str | None,
                     item_field: str | None = None) -> DataFrame:
    base = _ok(responses)
    frames = []
    if array_path:
        ex = base.select("polled_at", "landed_at", "response_id",
                         F.posexplode(array_path).alias("position", "_it"))
        t = F.col("_it").getField(item_field) if item_field else F.col("_it")
        frames.append(ex.select("polled_at", "landed_at", "response_id", "position", t.alias("t")))
    if single_path:
        frames.append(base.where(F.col(single_path).isNotNull()).select(
            "polled_at", "landed_at", "response_id", F.lit(-1).alias("position"),
            F.col(single_path).alias("t")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def track_sightings(plays: DataFrame, top_tracks: DataFrame, queue: DataFrame,
                    playback: DataFrame) -> DataFrame:
    """Every track object of usable play, ranking, queue and playback responses,
    flattened; ``currently_playing`` of a queue poll counts ahead of its entries."""
    t = track_columns(F.col("t"))
    return track_sightings_raw(plays, top_tracks, queue, playback).select(
        "polled_at", "landed_at", "response_id", "position",
        t["track_id"].alias("track_id"),
        *[t[c].alias(c) for c in TRACK_ATTRS]).where(F.col("track_id").isNotNull())


def track_dimension(sightings: DataFrame) -> DataFrame:
    """One row per track id: attributes of the latest sighting (greatest poll
    time, then landing time, then landing id, then lowest position) and the
    first and last sighting times. A single aggregation with partial combining."""
    order = F.struct("polled_at", "landed_at", "response_id", (-F.col("position")).alias("p"))
    return (sightings.groupBy("track_id")
            .agg(F.max_by(F.struct(*TRACK_ATTRS), order).alias("_a"),
                 F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"))
            .select("track_id", *[F.col(f"_a.{c}").alias(c) for c in TRACK_ATTRS],
                    "first_seen", "last_seen"))


def artist_sightings(plays: DataFrame, top_tracks: DataFrame, top_artists: DataFrame,
                     queue: DataFrame, playback: DataFrame) -> DataFrame:
    """Every listed artist (not only the first) of every track object, plus the
    top-artist items: (artist_id, artist, polled_at)."""
    tracks = track_sightings_raw(plays, top_tracks, queue, playback)
    from_tracks = tracks.select("polled_at", F.explode("t.artists").alias("a")).select(
        "polled_at", F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist"))
    from_top = _ok(top_artists).select("polled_at", F.explode("doc.items").alias("a")).select(
        "polled_at", F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist"))
    return from_tracks.unionByName(from_top).where(F.col("artist_id").isNotNull())


def track_sightings_raw(plays: DataFrame, top_tracks: DataFrame, queue: DataFrame,
                        playback: DataFrame) -> DataFrame:
    """Raw track objects (column ``t``) of every usable track-bearing response."""
    frames = [
        _track_sightings(plays, "doc.items", None, item_field="track"),
        _track_sightings(top_tracks, "doc.items", None),
        _track_sightings(queue, "doc.queue", "doc.currently_playing"),
        _track_sightings(playback, None, "doc.item"),
    ]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows


def artist_dimension(sightings: DataFrame, genres: DataFrame, keep_names: bool = False) -> DataFrame:
    """One row per artist id: the name of the latest sighting (smallest name on
    ties, a known name before a missing one), the number of distinct names,
    first and last sighting, and the artist's distinct genres sorted ascending
    (empty when none). ``keep_names`` adds the sorted distinct names, which a
    stored dimension keeps so that later merges can count names exactly."""
    # Reduce to one row per (id, name) first: a popular artist is sighted in
    # most responses, but has only a name or two.
    per_name = sightings.groupBy("artist_id", "artist").agg(
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"))
    dim = per_name.groupBy("artist_id").agg(
        F.min_by("artist", _latest_name_order()).alias("artist"),
        F.array_sort(F.collect_list("artist")).alias("names"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    g = (genres.where(F.col("artist_id").isNotNull() & F.col("genre").isNotNull())
         .groupBy("artist_id").agg(F.array_sort(F.collect_set("genre")).alias("genres")))
    out = (dim.join(g, "artist_id", "left")
           .withColumn("genres", F.coalesce(F.col("genres"), F.array().cast("array<string>")))
           .withColumn("n_names", F.size("names").cast("long")))
    cols = ["artist_id", "artist", "n_names", "first_seen", "last_seen", "genres"]
    return out.select(*cols, "names") if keep_names else out.select(*cols)


def _latest_name_order():
    """Ordering for ``min_by`` that puts the latest sighting's name first,
    then a known name before a missing one, then the smallest name."""
    return F.struct((-F.unix_micros("last_seen")).alias("t"), F.col("artist").isNull().alias("n"),
                    F.col("artist"))


def merge_artist_dimension(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's artist rows (with ``names``) into a stored artist
    dimension: names are united and counted again, the name of the later
    sighting wins (smallest on ties), sightings widen, and the batch's genres,
    read from the current genre table, replace the stored ones."""
    both = (stored.select(*stored.columns, F.lit(0).alias("_batch"))
            .unionByName(batch.select(*stored.columns, F.lit(1).alias("_batch"))))
    merged = both.groupBy("artist_id").agg(
        F.min_by("artist", _latest_name_order()).alias("artist"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max_by("genres", "_batch").alias("genres"))
    return merged.select("artist_id", "artist", F.size("names").cast("long").alias("n_names"),
                         "first_seen", "last_seen", "genres", "names")


def merge_track_dimension(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's track rows into a stored track dimension: a changed track
    takes the attributes of whichever side was sighted later (the batch on a
    tie), its first and last sighting widen, new tracks are inserted and
    untouched tracks keep their row."""
    both = (stored.select(*stored.columns, F.lit(0).alias("_batch"))
            .unionByName(batch.select(*stored.columns, F.lit(1).alias("_batch"))))
    order = F.struct("last_seen", "_batch")
    return (both.groupBy("track_id")
            .agg(F.max_by(F.struct(*TRACK_ATTRS), order).alias("_a"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .select("track_id", *[F.col(f"_a.{c}").alias(c) for c in TRACK_ATTRS],
                    "first_seen", "last_seen"))
