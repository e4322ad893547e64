"""Top-track and top-artist rankings from landed ranking pages.

A ranking refresh is every page an account's refresh fetched at one
``polled_at``: three time ranges, ten pages of tracks (offsets 0-450) or four of
artists (0-150). A refresh is complete when every page has a usable response.
The rank of an item is ``page offset + position + 1``, so a short page leaves a
gap in the ranks; this is positional, not ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas as S
from encore.functions.scalar import duration_minutes, first_element
from encore.operators.plays import track_columns
from encore.sources.landed import is_usable

TRACKS, ARTISTS = "top_track_pages", "top_artist_pages"
OFFSETS = {TRACKS: S.TRACK_PAGE_OFFSETS, ARTISTS: S.ARTIST_PAGE_OFFSETS}
DEPTH = {TRACKS: 500, ARTISTS: 200}
BUILT = {TRACKS: "top_tracks", ARTISTS: "top_artists"}
REFRESH = ["account_id", "polled_at"]


def _expected_pages(table: str) -> int:
    return len(S.TIME_RANGES) * len(OFFSETS[table])


def usable_pages(responses: DataFrame, table: str) -> DataFrame:
    """Usable pages that belong to a refresh: a known time range and offset."""
    return responses.where(
        is_usable(table) & F.col("time_range").isin(S.TIME_RANGES)
        & F.col("page_offset").isin(OFFSETS[table]))


def page_ids(responses: DataFrame, table: str) -> DataFrame:
    """Which response to take for every usable page, without its content: one row for each
    page of a refresh. Repeated pages are identical, so the lowest landing id is taken."""
    return (usable_pages(responses, table).groupBy(*REFRESH, "time_range", "page_offset")
            .agg(F.min("response_id").alias("response_id"), F.min("kind").alias("kind")))


def complete_refreshes(responses: DataFrame, table: str) -> DataFrame:
    """(account_id, polled_at) of every complete refresh: all pages present
    with a usable response. Only envelope columns take part in the shuffle."""
    page = F.concat_ws("/", "time_range", F.col("page_offset").cast("string"))
    return (usable_pages(responses, table).groupBy(*REFRESH)
            .agg(F.count_distinct(page).alias("_pages"))
            .where(F.col("_pages") == _expected_pages(table)).select(*REFRESH))


def latest_complete_refresh(responses: DataFrame, table: str) -> DataFrame:
    """Each account's complete refresh with the greatest ``polled_at``."""
    return complete_refreshes(responses, table).groupBy("account_id").agg(
        F.max("polled_at").alias("polled_at"))


def refresh_pages(responses: DataFrame, table: str, refreshes: DataFrame) -> DataFrame:
    """The pages of the given refreshes, one response per page (repeated pages
    are identical, so any copy will do; the lowest landing id is taken)."""
    pages = usable_pages(responses, table).join(refreshes, REFRESH, "left_semi")
    return (pages.groupBy(*REFRESH, "time_range", "page_offset")
            .agg(F.min_by("doc", "response_id").alias("doc")))


def ranked_items(pages: DataFrame, table: str) -> DataFrame:
    """One row per item with its positional rank, ranks beyond the table's depth dropped."""
    items = pages.select(*REFRESH, "time_range", "page_offset",
                         F.posexplode("doc.items").alias("pos", "item"))
    rank = (F.col("page_offset") + F.col("pos") + 1).cast("int")
    return (items.withColumn("rank", rank).where(F.col("rank") <= DEPTH[table])
            .drop("page_offset", "pos"))


def flatten_top_tracks(items: DataFrame) -> DataFrame:
    """Ranked track items to top_tracks rows (first artist, first image,
    lenient release date, minutes)."""
    t = track_columns(F.col("item"))
    return items.select(
        "account_id", "polled_at", "time_range", "rank",
        t["track_name"].alias("track_name"), t["artist"].alias("artist"),
        t["artist_id"].alias("artist_id"), t["album"].alias("album"),
        t["album_release_date"].alias("album_release_date"),
        t["album_art_url"].alias("album_art_url"), t["duration_ms"].alias("duration_ms"),
        duration_minutes(t["duration_ms"]).alias("duration_min"),
        t["explicit"].alias("explicit"), t["track_id"].alias("track_id"))


def flatten_top_artists(items: DataFrame) -> DataFrame:
    """Ranked artist items to top_artists rows (first image or null)."""
    return items.select(
        "account_id", "polled_at", "time_range", "rank",
        F.col("item.name").alias("artist"), F.col("item.id").alias("artist_id"),
        first_element(F.col("item.images"), "url").alias("artist_image_url"))


FLATTEN = {TRACKS: flatten_top_tracks, ARTISTS: flatten_top_artists}


def all_rankings(responses: DataFrame, table: str) -> DataFrame:
    """Every complete refresh flattened, to follow rankings over time."""
    refreshes = complete_refreshes(responses, table)
    return FLATTEN[table](ranked_items(refresh_pages(responses, table, refreshes), table))


def ranking_history_tracks(responses: DataFrame) -> DataFrame:
    """Every complete top-track refresh: rank, track and first artist."""
    return all_rankings(responses, TRACKS).select(
        "account_id", "polled_at", "time_range", "rank", "track_id", "track_name", "artist_id")


def ranking_movement(responses: DataFrame) -> DataFrame:
    """Rank change of each track between an account's consecutive complete
    refreshes, per time range. A track's rank in a refresh is its best rank."""
    best = (ranking_history_tracks(responses).where(F.col("track_id").isNotNull())
            .groupBy("account_id", "time_range", "polled_at", "track_id")
            .agg(F.min("rank").alias("rank")))
    # Consecutive refreshes come from the small refresh list, not the items.
    refreshes = complete_refreshes(responses, TRACKS)
    w = Window.partitionBy("account_id").orderBy("polled_at")
    pairs = refreshes.withColumn("_prev_at", F.lag("polled_at").over(w))
    current = best.join(pairs, REFRESH)
    previous = best.select("account_id", "time_range", F.col("polled_at").alias("_prev_at"),
                           "track_id", F.col("rank").alias("previous_rank"))
    out = current.join(previous, ["account_id", "time_range", "_prev_at", "track_id"], "left")
    return out.select("account_id", "time_range", "polled_at", "track_id",
                      F.col("rank").cast("int"), F.col("previous_rank").cast("int"),
                      (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"))


def ranking_vs_history(responses: DataFrame, history: DataFrame, days: int = 28) -> DataFrame:
    """The service's short-term ranking of each listener's latest complete refresh beside
    their own plays in the ``days`` before it: one row for each track of either side.

    Tracks with equally many plays share a rank. It is summed up over the distinct
    play counts of a listener, so a listener with very many tracks needs no sort of them."""
    latest = latest_complete_refresh(responses, TRACKS)
    items = ranked_items(refresh_pages(responses, TRACKS, latest).where("time_range = 'short_term'"), TRACKS)
    key = ["account_id", "track_id"]
    service = (items.select("account_id", F.col("item.id").alias("track_id"), "rank").where("track_id is not null")
               .groupBy(*key).agg(F.min("rank").alias("service_rank")))
    plays = (history.select(*key, "played_at_utc").where("track_id is not null").join(latest, "account_id")
             .where((F.col("played_at_utc") <= F.col("polled_at"))
                    & (F.col("played_at_utc") > F.col("polled_at") - F.expr(f"interval {days} days")))
             .groupBy(*key).agg(F.count(F.lit(1)).alias("n_plays")))
    more = Window.partitionBy("account_id").orderBy(F.desc("n_plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (plays.groupBy("account_id", "n_plays").agg(F.count(F.lit(1)).alias("_tracks"))
             .select("account_id", "n_plays",
                     (F.coalesce(F.sum("_tracks").over(more), F.lit(0)) + 1).cast("int").alias("history_rank")))
    return (service.join(plays.join(ranks, ["account_id", "n_plays"]), key, "full")
            .select(*key, "service_rank", F.coalesce("n_plays", F.lit(0)).cast("long").alias("n_plays"), "history_rank"))
