"""Bring the built tables up to date from newly landed responses alone.

A scheduled run need not work through the whole landing archive again. What a run
must remember lies in the store beside the built tables: the time of the last poll applied
for each listener and feed, and the pages of ranking refreshes that are not complete
yet. New landings are then folded in by the same steps as a stream's micro-batch: an old poll
that lands late restores nothing, and a refresh may have pages in several runs.

Any run may be repeated, also after it failed half-way.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import genres as G
from encore.operators import rankings as R
from encore.operators import snapshots as SN
from encore.plans.refresh import TABLE_ORDER, fresh_store
from encore.session import Stages, materialize, utc
from encore.sources.landed import Landing, parse_payload
from encore.sources.tables import TableStore
from encore.streaming import streams


class IncrementalRefresh:
    """Refreshes one table store from parts of a landing folder."""

    def __init__(self, spark: SparkSession, folder: str, store: TableStore):
        self.spark, self.store = utc(spark), store
        self.landing = Landing(spark, folder)
        store.register("applied_polls", streams.APPLIED)
        store.ensure("applied_polls")
        streams.prepare_rankings(store)
        if not store.exists("artist_genres"):
            store.replace("artist_genres", self.landing.known_genres())

    def landed(self, table: str, since: str | datetime | None, before: str | datetime | None) -> DataFrame:
        rows = self.landing.envelope(table)
        if since is not None:
            rows = rows.where(F.col("landed_at") >= F.lit(since).cast("timestamp"))
        if before is not None:
            rows = rows.where(F.col("landed_at") < F.lit(before).cast("timestamp"))
        return rows

    def run(self, landed_since: str | datetime | None = None, landed_before: str | datetime | None = None) -> None:
        """Take in the responses landed at or after ``landed_since`` and before
        ``landed_before`` (UTC; None: no bound)."""
        steps = [("play_polls", streams.HistoryStream(self.store, quarantine=False)), ("play_polls", streams.RecentPlaysStream(self.store)),
                 *[(table, streams.RankingStream(self.store, table)) for table in (R.TRACKS, R.ARTISTS)]]
        for table, step in steps:
            step(self.landed(table, landed_since, landed_before), 0)
        self.enrich_genres(landed_before)
        for feed, table in SN.FEEDS.items():
            streams.SnapshotStream(self.store, feed)(self.landed(table, landed_since, landed_before), 0)

    def enrich_genres(self, landed_before: str | datetime | None) -> None:
        """Add genres for artists that have none. An artist may be new and the reply to
        their name old, so replies of all times count, but only those to such names are parsed."""
        stages = Stages(self.spark)
        universe = G.artist_universe(*[self.store.read(t) for t in ("listening_history", "top_tracks", "top_artists")])
        missing = stages.materialize(G.artists_missing_genres(universe, self.store.read("artist_genres")))
        replies = self.landed("tag_responses", None, landed_before).join(missing.select("artist"), "artist", "left_semi")
        genres = G.genres_from_tags(parse_payload(replies, "tag_responses"))
        self.store.append("artist_genres", stages.materialize(G.enrich_genres(missing, genres)))
        stages.clear()

    def rows_of_listeners(self) -> DataFrame:
        """Rows (n) of each built table for each listener. The genre table belongs to
        none and has one row with a null account_id."""
        out = None
        for name in TABLE_ORDER:
            rows = self.store.read(name)
            account = F.col("account_id") if "account_id" in rows.columns else F.lit(None).cast("string")
            counts = (rows.groupBy(account.alias("account_id")).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("table_name"), "account_id", "n"))
            out = counts if out is None else out.union(counts)
        return out


def incremental_refresh(spark: SparkSession, folder: str, landed_since: str = "2026-11-23 00:00:00") -> DataFrame:
    """A first run over what landed before ``landed_since`` (UTC), a second over the rest;
    each listener's rows in every built table before and after the second."""
    refresh = IncrementalRefresh(spark, folder, fresh_store(spark, "incremental"))
    refresh.run(landed_before=landed_since)
    before = materialize(refresh.rows_of_listeners(), "rows-before")
    refresh.run(landed_since=landed_since)
    none = F.lit(0).cast("long")
    both = (before.select("table_name", "account_id", F.col("n").alias("before"), none.alias("after"))
            .union(refresh.rows_of_listeners().select("table_name", "account_id", none, "n")))
    return both.groupBy("table_name", "account_id").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
