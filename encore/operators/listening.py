"""Listening analytics over the play history.

All functions take the history (one row per account and play time, columns as
in ``encore.schemas.LISTENING_HISTORY``) and return a DataFrame. Aggregations
are written so that Spark combines partial results before shuffling. Per-listener
orderings over whole histories (sessions) are split by hour so that one very
active listener does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ordering import sliced_lag, sliced_running_count
from encore.operators.plays import PLAY_COLUMNS


def _share(df: DataFrame, count_col: str, by: list[str]) -> DataFrame:
    """Add ``share`` = count over the per-``by`` total. ``df`` is already
    aggregated (a few rows per listener), so the window is small and unskewed."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.withColumn("share", F.col(count_col) / total)


def daily_listening(history: DataFrame) -> DataFrame:
    """Plays, minutes (whole tracks assumed) and distinct tracks and artists
    per listener per UTC day."""
    return (history.groupBy("account_id", "played_at_date_utc")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("minutes"),
                 F.count_distinct("track_id").alias("n_tracks"),
                 F.count_distinct("artist_id").alias("n_artists")))


def weekly_listening(history: DataFrame) -> DataFrame:
    """Plays, minutes (whole tracks assumed) and distinct artists per listener
    per ISO week (weeks start on Monday), for trend charts."""
    week = F.date_trunc("week", "played_at_utc").cast("date")
    return (history.groupBy("account_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("minutes"),
                 F.count_distinct("artist_id").alias("n_artists")))


def hourly_listening_profile(history: DataFrame) -> DataFrame:
    """Share of each listener's plays in each UTC hour of the day."""
    counts = (history.groupBy("account_id", F.hour("played_at_utc").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("n_plays")))
    return _share(counts, "n_plays", ["account_id"]).select(
        "account_id", F.col("hour_of_day").cast("int"), "n_plays", "share")


def context_mix(history: DataFrame) -> DataFrame:
    """Share of each listener's plays per play context; a null context is a group."""
    counts = history.groupBy("account_id", "context_type").agg(F.count(F.lit(1)).alias("n_plays"))
    return _share(counts, "n_plays", ["account_id"]).select(
        "account_id", "context_type", "n_plays", "share")


def release_decade_mix(history: DataFrame) -> DataFrame:
    """Share of each listener's plays per release decade; a null date is a group."""
    decade = (F.floor(F.year("album_release_date") / 10) * 10).cast("int")
    counts = history.groupBy("account_id", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_plays"))
    return _share(counts, "n_plays", ["account_id"]).select("account_id", "decade", "n_plays", "share")


def account_overview(history: DataFrame) -> DataFrame:
    """One dashboard row per listener."""
    return (history.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_distinct("played_at_date_utc").alias("n_days_active"),
        F.min("played_at_utc").alias("first_play"),
        F.max("played_at_utc").alias("last_play"),
        F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("minutes"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.count_distinct("artist_id").alias("n_artists"),
        F.sum(F.when(F.col("explicit"), 1).otherwise(0)).alias("_explicit"),
        F.count("explicit").alias("_known"),
        F.sum(F.when(F.col("track_id").isNull(), 1).otherwise(0)).alias("_local"),
    ).select(
        "account_id", "n_plays", "n_days_active", "first_play", "last_play", "minutes",
        "n_tracks", "n_artists",
        F.when(F.col("_known") > 0, F.col("_explicit") / F.col("_known")).alias("explicit_share"),
        (F.col("_local") / F.col("n_plays")).alias("local_share"),
    ))


def release_date_range(history: DataFrame) -> DataFrame:
    """Oldest and newest release date over the whole history: always one row."""
    return history.agg(F.min("album_release_date").alias("oldest"),
                       F.max("album_release_date").alias("newest"))


def history_release_range(history: DataFrame) -> DataFrame:
    """Oldest and newest release date per listener."""
    return history.groupBy("account_id").agg(F.min("album_release_date").alias("oldest"),
                                             F.max("album_release_date").alias("newest"))


def history_newest_first(history: DataFrame) -> DataFrame:
    """The whole history, newest play first, then by account (a range-partitioned sort)."""
    return history.select(*PLAY_COLUMNS).orderBy(F.col("played_at_utc").desc(), F.col("account_id"))


def latest_plays(history: DataFrame, n: int = 50) -> DataFrame:
    """Each listener's ``n`` most recent plays, rank 1 the newest. Spark keeps
    only the top ``n`` per listener in each task before the shuffle."""
    w = Window.partitionBy("account_id").orderBy(F.col("played_at_utc").desc())
    return (history.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("rank").cast("int"), *PLAY_COLUMNS))


def _top_by_plays(history: DataFrame, key: str, names: list[str], n: int) -> DataFrame:
    """Per listener, the ``n`` most played values of ``key`` (ties by key), with
    the ``names`` of the listener's latest play of each."""
    latest = F.max_by(F.struct(*names), "played_at_utc")
    counts = (history.where(F.col(key).isNotNull())
              .groupBy("account_id", key)
              .agg(F.count(F.lit(1)).alias("n_plays"), latest.alias("_latest")))
    w = Window.partitionBy("account_id").orderBy(F.col("n_plays").desc(), F.col(key))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("account_id", F.col("rank").cast("int"), key,
                    *[F.col(f"_latest.{c}").alias(c) for c in names], "n_plays"))


def top_artists_from_history(history: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played artists."""
    return _top_by_plays(history, "artist_id", ["artist"], n)


def top_tracks_from_history(history: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played tracks."""
    return _top_by_plays(history, "track_id", ["track_name", "artist"], n)


def artist_first_plays(history: DataFrame) -> DataFrame:
    """When each listener first played each artist, with what track, and how
    much they played the artist since."""
    return (history.where(F.col("artist_id").isNotNull())
            .groupBy("account_id", "artist_id")
            .agg(F.min("played_at_utc").alias("first_played_at"),
                 F.min_by("track_id", "played_at_utc").alias("first_track_id"),
                 F.count(F.lit(1)).alias("n_plays"),
                 F.count_distinct("played_at_date_utc").alias("n_days")))


def artist_discovery_rate(history: DataFrame) -> DataFrame:
    """Per listener and UTC day, the plays of artists and how many of them were
    the listener's first play of that artist ever, with their share.

    Each (listener, artist) has exactly one first play, so first plays per day
    are counted from the per-pair minimum times; the plays are never joined
    back to their first plays, and only two small aggregates meet."""
    with_artist = history.where(F.col("artist_id").isNotNull())
    firsts = (with_artist.groupBy("account_id", "artist_id")
              .agg(F.min("played_at_utc").alias("_first"))
              .groupBy("account_id", F.to_date("_first").alias("played_at_date_utc"))
              .agg(F.count(F.lit(1)).alias("n_first_plays")))
    plays = with_artist.groupBy("account_id", "played_at_date_utc").agg(F.count(F.lit(1)).alias("n_plays"))
    return (plays.join(firsts, ["account_id", "played_at_date_utc"], "left")
            .select("account_id", "played_at_date_utc", "n_plays",
                    F.coalesce(F.col("n_first_plays"), F.lit(0)).cast("long").alias("n_first_plays"))
            .withColumn("discovery_share", F.col("n_first_plays") / F.col("n_plays")))


def listening_streaks(history: DataFrame) -> DataFrame:
    """Each listener's longest run of consecutive active days (earliest on ties).

    Days are first reduced to distinct (listener, day) pairs, so the window only
    sees one row per active day. Consecutive days share ``day - row_number``.
    """
    days = history.select("account_id", F.col("played_at_date_utc").alias("d")).distinct()
    w = Window.partitionBy("account_id").orderBy("d")
    runs = (days.withColumn("_grp", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
            .groupBy("account_id", "_grp")
            .agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start"), F.max("d").alias("end")))
    best = runs.groupBy("account_id").agg(
        F.min_by(F.struct("len", "start", "end"), F.struct((-F.col("len")).alias("l"), F.col("start").alias("s"))
                 ).alias("b"))
    return best.select("account_id", F.col("b.len").cast("int").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def plays_in_sessions(plays: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """``plays`` with ``session_no``: each listener's plays split where the pause between
    two is longer than ``gap_minutes`` (a pause of exactly the gap stays in the session).

    A listener can hold a large share of all plays, so the ordering runs inside
    (listener, hour) slices: the previous play time and the running count of
    session starts carry across slices through small per-slice summaries.
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    hour = F.date_trunc("hour", "played_at_utc")
    plays = sliced_lag(plays, ["account_id"], "played_at_utc", ["played_at_utc"], hour)
    prev = F.col("prev_played_at_utc")
    starts = prev.isNull() | ((F.unix_micros("played_at_utc") - F.unix_micros(prev)) > gap_us)
    plays = plays.withColumn("_start", starts.cast("int"))
    return sliced_running_count(plays, ["account_id"], "played_at_utc", "_start", hour, "session_no")


def listening_sessions(history: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Start, end, plays and minutes of each listener's sessions, which pauses longer than
    ``gap_minutes`` separate."""
    numbered = plays_in_sessions(history.select("account_id", "played_at_utc", "duration_min"), gap_minutes)
    return (numbered.groupBy("account_id", F.col("session_no").cast("int").alias("session_no"))
            .agg(F.min("played_at_utc").alias("session_start"),
                 F.max("played_at_utc").alias("session_end"),
                 F.count(F.lit(1)).alias("n_plays"),
                 F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("minutes")))


def weekly_chart(history: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` most played tracks of every week (from Monday) over all listeners, ties
    going to the track with more listeners, then by id. Names are those of the track's latest
    play in the week. previous_rank is the place a week earlier (null if absent), best_rank
    and weeks_on_chart count up to the week itself.

    Plays are counted per listener first, so a hit costs a task one row for each listener;
    only chart rows, ``size`` a week, are ordered by track."""
    week = F.date_trunc("week", "played_at_date_utc").cast("date")
    latest = F.struct((-F.unix_micros("played_at_utc")).alias("age"), "account_id", "track_name", "artist")
    tracks = (history.where("track_id is not null").groupBy(week.alias("week_start"), "track_id", "account_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min(latest).alias("latest"))
              .groupBy("week_start", "track_id")
              .agg(F.sum("n").alias("n_plays"), F.count(F.lit(1)).alias("n_listeners"), F.min("latest").alias("latest")))
    place = Window.partitionBy("week_start").orderBy(F.desc("n_plays"), F.desc("n_listeners"), "track_id")
    chart = tracks.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= size)
    weeks = Window.partitionBy("track_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(weeks)
    return (chart.withColumns({"_before": before, "best_rank": F.min("rank").over(weeks), "weeks_on_chart": F.row_number().over(weeks)})
            .select("week_start", "rank", "track_id", "latest.track_name", "latest.artist", "n_plays", "n_listeners",
                    F.when(F.col("_before.week_start") == F.date_sub("week_start", 7), F.col("_before.rank")).alias("previous_rank"),
                    "best_rank", "weeks_on_chart"))
