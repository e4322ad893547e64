"""Lazily built views of one landing folder, shared by the jobs.

``Feeds`` parses each landed table once per job and derives the frames most
jobs start from: play items, the history a merge of every poll gives, the
current rankings, and the genre dimension with the rows an enrichment adds.
Nothing is computed until a job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from encore.operators import genres as G
from encore.operators import plays as P
from encore.operators import rankings as R
from encore.operators import snapshots as SN
from encore.operators.archive import with_archive
from encore.session import utc
from encore.sources.landed import Landing, latest_response


class Feeds:
    """The landed tables of ``folder`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = utc(spark)
        self.folder = folder
        self.landing = Landing(spark, folder)
        self._responses: dict[str, DataFrame] = {}

    def responses(self, table: str) -> DataFrame:
        """Parsed, classified responses of a landed table (one plan per table
        per job; results that several steps read are materialised by the steps)."""
        if table not in self._responses:
            self._responses[table] = self.landing.responses(table)
        return self._responses[table]

    def envelope(self, table: str) -> DataFrame:
        return self.landing.envelope(table)

    def classified(self, table: str) -> DataFrame:
        """Landed rows with only their kind and error status (a light parse)."""
        return self.landing.classified(table)

    def latest(self, table: str) -> DataFrame:
        """Each listener's latest usable response, the only ones that are parsed in full."""
        return self.landing.chosen(table, latest_response(self.classified(table), table))

    def latest_devices(self) -> DataFrame:
        """Each listener's latest device poll whose list may replace the stored one. Names
        alone decide that, so only they are read from the other polls."""
        polls = self.landing.classified("device_polls", SN.DEVICE_NAMES)
        return self.landing.chosen("device_polls", SN.latest_valid_devices(polls))

    def ranking(self, table: str, pages: DataFrame | None = None) -> DataFrame:
        """The ranking rows of each listener's latest complete refresh. ``pages`` are the
        ranking's pages as ``rankings.page_ids`` lists them, if they are known."""
        pages = R.page_ids(self.classified(table), table) if pages is None else pages
        wanted = pages.join(R.latest_complete_refresh(pages, table), R.REFRESH, "left_semi")
        return R.FLATTEN[table](R.ranked_items(self.landing.chosen(table, wanted), table)).drop("polled_at")

    @cached_property
    def items(self) -> DataFrame:
        """Every item of every usable recently-played response."""
        return P.play_items(self.responses("play_polls"))

    @cached_property
    def history(self) -> DataFrame:
        """The listening history one merge of every landed poll gives."""
        return P.history_rows(self.items)

    @cached_property
    def top_tracks(self) -> DataFrame:
        """Current top-track ranking of every account with a complete refresh."""
        return self.ranking(R.TRACKS)

    @cached_property
    def top_artists(self) -> DataFrame:
        return self.ranking(R.ARTISTS)

    @cached_property
    def known_genres(self) -> DataFrame:
        return self.landing.known_genres()

    @cached_property
    def archive(self) -> DataFrame:
        return self.landing.play_archive()

    @cached_property
    def heard(self) -> DataFrame:
        """The history extended by the exports' plays."""
        return with_archive(self.history, self.archive)

    @cached_property
    def universe(self) -> DataFrame:
        return G.artist_universe(self.history, self.top_tracks, self.top_artists)

    @cached_property
    def referenced_ids(self) -> DataFrame:
        return G.referenced_artist_ids(self.history, self.top_tracks, self.top_artists)

    @cached_property
    def missing(self) -> DataFrame:
        return G.artists_missing_genres(self.universe, self.known_genres)

    @cached_property
    def name_genres(self) -> DataFrame:
        return G.genres_from_tags(self.responses("tag_responses"))

    @cached_property
    def new_genres(self) -> DataFrame:
        """Genre rows an enrichment adds for the missing artists."""
        return G.enrich_genres(self.missing, self.name_genres)

    @cached_property
    def all_genres(self) -> DataFrame:
        """Stored genres plus the enrichment's new rows."""
        return self.known_genres.select("artist_id", "artist", "genre").unionByName(self.new_genres)

    def all_envelopes(self) -> dict[str, DataFrame]:
        from encore.schemas import LANDED_TABLES
        return {t: self.envelope(t) for t in LANDED_TABLES}

    def all_responses(self) -> dict[str, DataFrame]:
        from encore.schemas import LANDED_TABLES
        return {t: self.responses(t) for t in LANDED_TABLES}
