"""Plays from the data exports that listeners asked the service for.

An export says how long each track was really heard, and reaches further back than
the polls. It gives times in whole seconds, so plays are matched by listener and second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.scalar import time_buckets
from encore.schemas import HEARD_HISTORY

KEY = ["account_id", "_second"]
FROM_ARCHIVE = ["track_name", "artist", "artist_id", "track_id"]


def archived_plays(archive: DataFrame) -> DataFrame:
    """One row for each listener and second: a play in several exports counts once,
    as the row with the least ``play_id``."""
    play = F.struct(*FROM_ARCHIVE, "played_ms")
    return (archive.groupBy("account_id", F.date_trunc("second", "played_at").alias("_second"))
            .agg(F.min_by(play, "play_id").alias("_play")))


def with_archive(history: DataFrame, archive: DataFrame) -> DataFrame:
    """``history`` extended by the archive's plays. Stored plays keep their values and
    take ``played_ms`` from the archive's play of their second; plays of seconds without
    a stored one are added, with the columns that an export lacks null.

    ``history`` may be the result of an earlier import: a time heard that the archive
    does not have stays. ``imported`` tells what became of a row: ``added``, ``matched``
    or null for a stored play that the archive lacks."""
    if "played_ms" not in history.columns:
        history = history.withColumn("played_ms", F.lit(None).cast("long"))
    stored = (history.withColumn("_second", F.date_trunc("second", "played_at_utc"))
              .withColumn("_stored", F.lit(True)))
    minute, hour, day = time_buckets(F.col("_second"))
    added = {"account_id": F.col("account_id"), "played_at_utc": F.col("_second"), "played_at_minute_utc": minute,
             "played_at_hour_utc": hour, "played_at_date_utc": day,
             **{c: F.col(f"_play.{c}") for c in FROM_ARCHIVE}}

    def column(name: str):
        if name == "played_ms":
            return F.coalesce("_play.played_ms", "played_ms").alias(name)
        return F.when(F.col("_stored"), F.col(name)).otherwise(added.get(name, F.lit(None))).alias(name)
    imported = F.when(F.col("_stored").isNull(), "added").when(F.col("_play").isNotNull(), "matched")
    return stored.join(archived_plays(archive), KEY, "full").select(
        *[column(f.name) for f in HEARD_HISTORY.fields], imported.alias("imported"))
