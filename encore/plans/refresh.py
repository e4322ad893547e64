"""Jobs that maintain the nine built tables in a ``TableStore``.

One refresh run reads a landing folder and:

1. replaces each polled listener's ``recently_played`` rows with the items of
   their latest recently-played poll;
2. merges every poll's plays into ``listening_history`` (insert unseen keys only);
3. replaces the rankings of listeners with a complete refresh (``top_tracks``,
   ``top_artists``) and logs those refreshes in ``table_refresh_log``;
4. adds genre rows for referenced artists missing from ``artist_genres``;
5. replaces or clears ``current_playback`` and ``play_queue``, and replaces
   ``available_devices`` unless the latest poll is empty or invalid.

Each step commits its own tables; a failure later leaves earlier tables in
place. Rankings run before genres so newly ranked artists are enriched in the
same run. Running the same input twice changes no table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore import schemas as S
from encore.operators import genres as G
from encore.operators import plays as P
from encore.operators import quality as Q
from encore.operators import rankings as R
from encore.operators import snapshots as SN
from encore.operators.archive import with_archive
from encore.plans.feeds import Feeds
from encore.session import Stages, work_folder
from encore.session import materialize as materialize_once
from encore.sources.tables import DAY, TableStore, validated

log = logging.getLogger(__name__)

TABLE_ORDER = ["recently_played", "listening_history", "artist_genres", "top_tracks",
               "top_artists", "current_playback", "play_queue", "available_devices",
               "table_refresh_log"]


class Refresh:
    """Refresh steps from one landing folder into one table store."""

    def __init__(self, spark: SparkSession, folder: str, store: TableStore, seed_genres: bool = True):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        # Intermediate tables of a full run, removed when the run ends.
        self.stages = Stages(spark)
        self._latest_refresh: dict[str, DataFrame] = {}
        self.store = store
        if seed_genres and not store.exists("artist_genres"):
            # The stored dimension starts from the landed seed.
            store.replace("artist_genres", self.feeds.known_genres)

    # -- plays -------------------------------------------------------------------

    def quarantine(self, tables=None) -> None:
        """Set aside the unusable responses of the landed tables (malformed text,
        error bodies) in the ``quarantine`` table, each (table, landing id) once."""
        self.store.ensure("quarantine")
        bad = Q.quarantine({t: self.feeds.classified(t) for t in tables or S.LANDED_TABLES})
        stored = self.store.read("quarantine").select("table_name", "response_id")
        self.store.append("quarantine", bad.join(stored, ["table_name", "response_id"], "left_anti"))

    def recent_plays(self) -> None:
        """Replace the recently-played rows of every listener with a usable poll,
        reporting the malformed and error responses in the quarantine."""
        self.quarantine(["play_polls"])
        latest = self.stages.materialize(self.feeds.latest("play_polls"))
        self.store.replace_accounts("recently_played", P.poll_items(latest).select(*P.PLAY_COLUMNS), latest)

    def merge_history(self, items: DataFrame | None = None) -> DataFrame:
        """Insert the first-landed copy of every play whose key is not stored.
        Keys are unique and non-null by construction (one winner per key, null
        times left out), so no separate key check runs. Returns the row count."""
        batch = P.history_rows(self.feeds.items if items is None else items)
        if not self.store.exists("listening_history"):
            # Creating the table: every key of the batch is unseen.
            self.store.replace("listening_history", batch)
        else:
            self._insert_unseen(batch)
        return self.store.count("listening_history")

    def _insert_unseen(self, batch: DataFrame) -> None:
        insert_unseen_plays(self.store, batch, self.stages)

    def replay_recent_plays(self) -> DataFrame:
        """Merge the stored recently-played rows into the history again, reading
        no landed responses; after a normal run it inserts nothing."""
        self.store.ensure("listening_history")
        self.store.ensure("artist_genres")
        self._insert_unseen(self.store.read("recently_played"))
        return self.store.read("listening_history")

    # -- rankings ------------------------------------------------------------------

    def ranking(self, table: str) -> None:
        """Replace the ranking of every listener with a complete refresh. Two items of one
        rank refuse the write; items with missing or long ids are logged and stay."""
        # The list of pages, which is small without their content, tells which refreshes are complete.
        pages = self.stages.materialize(R.page_ids(self.feeds.classified(table), table))
        latest = self._latest_refresh[table] = self.stages.materialize(R.latest_complete_refresh(pages, table))
        self.store.replace_accounts(R.BUILT[table], self.feeds.ranking(table, pages), latest)

    def record_refresh(self, tables: tuple[str, ...] = (R.TRACKS, R.ARTISTS)) -> None:
        """Set each refreshed listener's refresh time for the given ranking
        tables (both by default); other rows of the log stay."""
        self.store.ensure("table_refresh_log")
        parts = []
        for table in tables:
            latest = self._latest_refresh.get(table)
            if latest is None:
                latest = R.latest_complete_refresh(self.feeds.classified(table), table)
            parts.append(latest.select(
                "account_id", F.lit(R.BUILT[table]).alias("table_name"),
                F.date_trunc("millisecond", "polled_at").alias("refreshed_at_utc")))
        times = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        self.store.upsert("table_refresh_log", times, ["account_id", "table_name"])

    # -- genres ----------------------------------------------------------------------

    def enrich_genres(self) -> DataFrame:
        """Append genre rows for referenced artists with none stored, from the
        latest landed tag reply of their exact name. Reads the stored history and
        rankings (absent tables read as empty); writes nothing when no artist is
        missing. Returns the added rows."""
        self.store.ensure("artist_genres")
        stored = self.store.read("artist_genres")
        universe = G.artist_universe(self.store.read("listening_history"),
                                     self.store.read("top_tracks"), self.store.read("top_artists"))
        missing = G.artists_missing_genres(universe, stored)
        added = self.stages.materialize(G.enrich_genres(missing, self.feeds.name_genres))
        added = validated(added, "artist_genres")
        if not added.isEmpty():
            self.store.append("artist_genres", added)
        return added

    # -- snapshots -----------------------------------------------------------------

    def playback(self) -> None:
        latest = self.stages.materialize(self.feeds.latest("playback_polls"))
        self.store.replace_accounts("current_playback", SN.flatten_playback(latest), latest)

    def queue(self) -> DataFrame:
        """Replace or clear each polled listener's queue; returns the next track
        and how many follow it for the listeners with a queue."""
        latest = self.stages.materialize(self.feeds.latest("queue_polls"))
        self.store.replace_accounts("play_queue", SN.flatten_queue(latest), latest)
        return SN.up_next(self.store.read("play_queue"))

    def devices(self) -> None:
        """Replace device lists from each listener's latest valid, non-empty poll;
        validity (names present, short, unique) is checked per poll, so a bad
        poll is skipped instead of failing the write."""
        latest = self.stages.materialize(self.feeds.latest_devices())
        self.store.replace_accounts("available_devices", SN.flatten_devices(latest), latest)

    # -- whole run -------------------------------------------------------------------

    def run(self, refresh_rankings: bool = True) -> DataFrame:
        """One full refresh; returns the row count of every built table."""
        self.quarantine([t for t in S.LANDED_TABLES if t != "play_polls"])
        self.recent_plays()
        self.merge_history()
        if refresh_rankings:
            self.ranking(R.TRACKS)
            self.ranking(R.ARTISTS)
            self.record_refresh()
        self.enrich_genres()
        self.playback()
        self.queue()
        self.devices()
        self.stages.clear()
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """Row count of each built table; an empty or absent table counts 0."""
        out = None
        for name in TABLE_ORDER:
            c = self.store.count(name)
            out = c if out is None else out.unionByName(c)
        return out


def insert_unseen_plays(store: TableStore, batch: DataFrame, stages: Stages | None = None) -> DataFrame:
    """Append the rows of ``batch`` (one per key) whose key the stored history
    lacks, and return them.

    The stored history is partitioned by play date, and a key fixes its date,
    so only the batch's dates are read. The batch is cut from its lineage
    first; its distinct dates (bounded by the calendar span of one batch) are
    collected and name the partitions to read. Days that many appends have scattered
    over small files are written anew afterwards.
    """
    store.ensure("listening_history")
    materialize = stages.materialize if stages is not None else materialize_once
    batch = materialize(batch)
    days = [r[0] for r in batch.select("played_at_date_utc").distinct().collect()]
    stored = store.read("listening_history", [f"{DAY}={day}" for day in days])
    fresh = materialize(P.new_plays(batch, stored))
    store.append("listening_history", fresh)
    store.tidy("listening_history")
    return fresh


def fresh_store(spark: SparkSession, name: str) -> TableStore:
    """An empty table store in a new folder under the shared checkpoint folder."""
    return TableStore(spark, work_folder(spark, name))


# --- jobs of (spark, folder) ------------------------------------------------------


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """One full refresh into a new store; the built tables' row counts."""
    return Refresh(spark, folder, fresh_store(spark, "refresh")).run(True)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_all(spark, folder)


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed poll into a new history table; the stored history."""
    r = Refresh(spark, folder, fresh_store(spark, "history"), seed_genres=False)
    r.merge_history()
    return r.store.read("listening_history")


def import_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history from the listeners' exports into a new table and log how
    many plays were added and how many stored ones were found in the exports."""
    feeds = Feeds(spark, folder)
    store = fresh_store(spark, "heard-history")
    store.register("heard_history", S.HEARD_HISTORY)
    seen = Observation("import")
    plays = with_archive(feeds.history, feeds.archive).observe(
        seen, F.count_if(F.col("imported") == "added").alias("added"),
        F.count_if(F.col("imported") == "matched").alias("matched"))
    store.replace("heard_history", plays)
    log.info("archive import: %(added)d plays added, %(matched)d matched", seen.get)
    return store.read("heard_history")


def refresh_recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "recent"), seed_genres=False)
    r.recent_plays()
    return r.store.read("recently_played")


def replay_recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """A normal plays refresh, then a dry-run replay of the stored recent plays."""
    r = Refresh(spark, folder, fresh_store(spark, "replay"), seed_genres=False)
    r.recent_plays()
    r.merge_history()
    return r.replay_recent_plays()


def refresh_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "rankings"), seed_genres=False)
    r.ranking(R.TRACKS)
    r.record_refresh((R.TRACKS,))
    return r.store.read("top_tracks")


def refresh_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "rankings"), seed_genres=False)
    r.ranking(R.ARTISTS)
    r.record_refresh((R.ARTISTS,))
    return r.store.read("top_artists")


def record_refresh(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "refresh-log"), seed_genres=False)
    r.ranking(R.TRACKS)
    r.ranking(R.ARTISTS)
    r.record_refresh()
    return r.store.read("table_refresh_log")


def enrich_genres(spark: SparkSession, folder: str) -> DataFrame:
    """History and rankings refreshed first, then the genre enrichment; the added rows."""
    r = Refresh(spark, folder, fresh_store(spark, "genres"))
    r.merge_history()
    r.ranking(R.TRACKS)
    r.ranking(R.ARTISTS)
    return r.enrich_genres().select("artist_id", "artist", "genre")


def refresh_playback(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "playback"), seed_genres=False)
    r.playback()
    return r.store.read("current_playback")


def refresh_queue(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "queue"), seed_genres=False)
    r.queue()
    return r.store.read("play_queue")


def refresh_devices(spark: SparkSession, folder: str) -> DataFrame:
    r = Refresh(spark, folder, fresh_store(spark, "devices"), seed_genres=False)
    r.devices()
    return r.store.read("available_devices")


def track_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the track dimension from every feed into a stored dimension."""
    from encore.operators.dimensions import merge_track_dimension
    from encore.plans.reports import track_dimension_rows
    rows = track_dimension_rows(spark, folder)
    store = fresh_store(spark, "track_dimension")
    store.register("track_dimension", rows.schema)
    store.ensure("track_dimension")
    store.replace("track_dimension", merge_track_dimension(store.read("track_dimension"), rows))
    return store.read("track_dimension")


def artist_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the artist dimension from every feed into a stored dimension
    (which keeps each artist's distinct names for later merges)."""
    from encore.operators.dimensions import merge_artist_dimension
    from encore.plans.reports import artist_dimension_rows
    rows = artist_dimension_rows(spark, folder, keep_names=True)
    store = fresh_store(spark, "artist_dimension")
    store.register("artist_dimension", rows.schema)
    store.ensure("artist_dimension")
    store.replace("artist_dimension", merge_artist_dimension(store.read("artist_dimension"), rows))
    return store.read("artist_dimension").drop("names")


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable responses of all seven landed tables to a new
    quarantine table; the stored rows."""
    r = Refresh(spark, folder, fresh_store(spark, "quarantine"), seed_genres=False)
    r.quarantine()
    return r.store.read("quarantine")
