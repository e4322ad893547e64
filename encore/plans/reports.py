"""Read-only jobs over a landing folder: each takes ``(spark, folder)`` and
returns a DataFrame, computing everything from the landed tables.

``folder`` holds the landed feeds (``play_polls``, ``playback_polls``,
``queue_polls``, ``device_polls``, ``top_track_pages``, ``top_artist_pages``,
``tag_responses``) and the stored ``known_genres`` seed, one Parquet table each.
Jobs that maintain stored tables live in ``encore.plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import dimensions as D
from encore.operators import genres as G
from encore.operators import listening as L
from encore.operators import quality as Q
from encore.operators import rankings as R
from encore.operators import snapshots as SN
from encore.operators.changes import listening_changes as lasting_changes
from encore.operators.names import near_artist_names as near_names_of
from encore.operators.recommend import recommended_artists
from encore.operators.sequences import track_sequences as frequent_runs
from encore.plans.feeds import Feeds
from encore.schemas import LANDED_TABLES
from encore.session import Stages

# --- the history and its analytics -------------------------------------------


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate-free listening history of every landed recently-played poll."""
    return Feeds(spark, folder).history


def play_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every usable recently-played response (exact repeats of a
    response once), with its response id, position, poll and landing times."""
    responses = Feeds(spark, folder).responses("play_polls").dropDuplicates(["response_id"])
    from encore.operators.plays import play_items as flatten
    return flatten(responses)


def history_release_range(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest and newest album release date in each listener's history."""
    return L.history_release_range(Feeds(spark, folder).history)


def release_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest and newest album release date over the whole history (one row)."""
    return L.release_date_range(Feeds(spark, folder).history)


def history_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    return L.history_newest_first(Feeds(spark, folder).history)


def latest_plays(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_plays(Feeds(spark, folder).history, 50)


def daily_listening(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_listening(Feeds(spark, folder).history)


def weekly_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, minutes and distinct artists per listener per week starting Monday."""
    return L.weekly_listening(Feeds(spark, folder).history)


def hourly_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.hourly_listening_profile(Feeds(spark, folder).history)


def top_artists_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.top_artists_from_history(Feeds(spark, folder).history, 10)


def top_tracks_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.top_tracks_from_history(Feeds(spark, folder).history, 10)


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return L.listening_sessions(Feeds(spark, folder).history, 30.0)


def artist_first_plays(spark: SparkSession, folder: str) -> DataFrame:
    return L.artist_first_plays(Feeds(spark, folder).history)


def artist_discovery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each listener's daily plays that were first plays of an artist."""
    return L.artist_discovery_rate(Feeds(spark, folder).history)


def release_decade_mix(spark: SparkSession, folder: str) -> DataFrame:
    return L.release_decade_mix(Feeds(spark, folder).history)


def context_mix(spark: SparkSession, folder: str) -> DataFrame:
    return L.context_mix(Feeds(spark, folder).history)


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    return L.account_overview(Feeds(spark, folder).history)


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return L.listening_streaks(Feeds(spark, folder).history)


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listeners per artist (1% relative error). A sketch
    stays small for the many artists with few listeners."""
    h = Feeds(spark, folder).history.where(F.col("artist_id").isNotNull())
    return h.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", F.lit(14))).alias("listeners"))


def approx_daily_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tracks played per UTC day across all listeners."""
    h = Feeds(spark, folder).history.where(F.col("track_id").isNotNull())
    return h.groupBy("played_at_date_utc").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("track_id", F.lit(14))).alias("n_tracks"))


def approx_referenced_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct artist ids referenced by the history and
    the current rankings: one pass, no distinct shuffle."""
    f = Feeds(spark, folder)
    ids = (f.history.select("artist_id").unionByName(f.top_tracks.select("artist_id"))
           .unionByName(f.top_artists.select("artist_id")))
    return ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", F.lit(16))).alias("n_artists"))


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most played tracks of every week, from polls and exports."""
    return L.weekly_chart(Feeds(spark, folder).heard)


def listening_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a listener began to play lastingly more or less, to notice who
    drifts away or comes back."""
    return lasting_changes(Feeds(spark, folder).heard)


def track_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of tracks often played one after another, for playlists and for what to queue next."""
    f = Feeds(spark, folder)
    return frequent_runs(f.heard, Stages(f.spark))


# --- genres --------------------------------------------------------------------


def artist_universe(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).universe


def referenced_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).referenced_ids


def artists_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).missing


def tag_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return G.tag_lookup_requests(f.missing, f.responses("tag_responses"))


def near_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Tag replies under a slightly different spelling for artists still without
    genres, to take their genres over after a check."""
    f = Feeds(spark, folder)
    return near_names_of(G.tag_lookup_requests(f.missing, f.responses("tag_responses")), f.name_genres, Stages(f.spark))


def genres_from_tags(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).name_genres


def orphan_genre_artists(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return G.orphan_genre_artists(f.known_genres, f.referenced_ids)


def orphan_genre_artists_strict(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    refs = (f.history.select("artist_id").unionByName(f.top_tracks.select("artist_id"))
            .unionByName(f.top_artists.select("artist_id")))
    return G.orphan_genre_artists_strict(f.known_genres, refs)


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_counts(Feeds(spark, folder).known_genres)


def single_genre_artists(spark: SparkSession, folder: str) -> DataFrame:
    return G.single_genre_artists(Feeds(spark, folder).known_genres)


def genre_listening_share(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return G.genre_listening_share(f.history, f.all_genres)


def artist_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return G.artist_name_conflicts(f.history, f.top_tracks, f.top_artists, f.known_genres)


def genre_guess(spark: SparkSession, folder: str) -> DataFrame:
    """Genre guesses for artists stored as 'unknown' or still pending."""
    f = Feeds(spark, folder)
    unknown = f.all_genres.where(F.col("genre") == G.UNKNOWN).select("artist_id", "artist")
    still_missing = f.missing.join(f.new_genres.select("artist_id"), "artist_id", "left_anti")
    targets = unknown.unionByName(still_missing)
    return G.genre_guess(f.heard, f.all_genres, targets)


def genre_guess_check(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the guesses on artists whose genres are stored, hiding those of each."""
    f = Feeds(spark, folder)
    return G.genre_guess_check(f.heard, f.known_genres)


# --- rankings --------------------------------------------------------------------


def ranking_history_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return R.ranking_history_tracks(Feeds(spark, folder).responses(R.TRACKS))


def ranking_movement(spark: SparkSession, folder: str) -> DataFrame:
    return R.ranking_movement(Feeds(spark, folder).responses(R.TRACKS))


def ranking_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    """How complete the collected history is: the service's ranking beside own counts."""
    f = Feeds(spark, folder)
    return R.ranking_vs_history(f.responses(R.TRACKS), f.history)


# --- snapshots ---------------------------------------------------------------------


def poll_actions(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return SN.poll_actions({feed: SN.latest_poll(f.responses(t), t) for feed, t in SN.FEEDS.items()})


def up_next(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return SN.up_next(SN.flatten_queue(SN.latest_poll(f.responses("queue_polls"), "queue_polls")))


def device_usage(spark: SparkSession, folder: str) -> DataFrame:
    return SN.device_usage(Feeds(spark, folder).responses("device_polls"))


def playback_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return SN.playback_timeline(Feeds(spark, folder).responses("playback_polls"))


def plays_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Every play of the history with the device it was most likely heard on."""
    f = Feeds(spark, folder)
    return SN.plays_by_device(f.history, f.landing.classified("playback_polls", SN.PLAYING_DEVICE))


def recommend_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Ten artists for each listener that they have not heard yet, from polls and exports."""
    f = Feeds(spark, folder)
    heard = f.history.select("account_id", "artist_id").union(f.archive.select("account_id", "artist_id"))
    return recommended_artists(heard, Stages(f.spark))


# --- landing quality -------------------------------------------------------------


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return Q.quarantine({t: f.classified(t) for t in LANDED_TABLES})


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_landings(Feeds(spark, folder).all_envelopes())


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_landings(Feeds(spark, folder).all_envelopes(), 3600)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.key_violations(Feeds(spark, folder).all_responses())


def play_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return Q.play_conflicts(f.items, f.history)


def poll_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.poll_coverage_gaps(Feeds(spark, folder).responses("play_polls"))


def new_plays(spark: SparkSession, folder: str, cut: str = "2026-11-23 00:00:00") -> DataFrame:
    """Plays from responses landed at or after ``cut`` (UTC) that the history
    built from earlier landings lacks, each the batch's first-landed copy."""
    from encore.operators import plays as P
    f = Feeds(spark, folder)
    cut_ts = F.to_timestamp(F.lit(cut))
    old = P.history_rows(f.items.where(F.col("landed_at") < cut_ts))
    batch = P.history_rows(f.items.where(F.col("landed_at") >= cut_ts))
    return P.new_plays(batch, old)


# --- dimensions ------------------------------------------------------------------


def _dimension_sources(f: Feeds):
    return (f.responses("play_polls"), f.responses("top_track_pages"),
            f.responses("queue_polls"), f.responses("playback_polls"))


def track_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per track id with its latest-seen attributes (no store involved)."""
    return D.track_dimension(D.track_sightings(*_dimension_sources(Feeds(spark, folder))))


def artist_dimension_rows(spark: SparkSession, folder: str, keep_names: bool = False) -> DataFrame:
    """One row per artist id with its latest name, sightings and genres (no store involved)."""
    f = Feeds(spark, folder)
    plays, tracks, queue, playback = _dimension_sources(f)
    sightings = D.artist_sightings(plays, tracks, f.responses("top_artist_pages"), queue, playback)
    return D.artist_dimension(sightings, f.all_genres, keep_names=keep_names)
