"""Runs of tracks that are often played one after another.

Runs are found by length: a run can only be frequent if both the run without its last
track and the run without its first are. Each step therefore joins the places of frequent
runs with the next place of the same session, and the places left become few quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.listening import plays_in_sessions
from encore.operators.ordering import sliced_running_count
from encore.session import Stages

SESSION = ["account_id", "session_no"]


def frequent(places: DataFrame, min_sessions: int) -> DataFrame:
    """In how many sessions, and of how many listeners, each run of ``places`` occurs.
    Each step combines before it shuffles, so a popular run is no burden on one task."""
    return (places.groupBy("tracks", *SESSION).agg(F.lit(1).alias("_one"))
            .groupBy("tracks", "account_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("tracks").agg(F.sum("n").alias("n_sessions"), F.count(F.lit(1)).alias("n_listeners"))
            .where(F.col("n_sessions") >= min_sessions))


def track_sequences(history: DataFrame, stages: Stages, min_sessions: int = 3, gap_minutes: float = 30.0) -> DataFrame:
    """Runs of two or more tracks that follow each other directly in at least
    ``min_sessions`` listening sessions: tracks (ids in playing order), n_sessions and
    n_listeners.

    A run inside a longer one that occurs in just as many sessions is left out. A play
    without a track id separates its neighbours. Intermediate tables are kept in ``stages``."""
    plays = plays_in_sessions(history.select("account_id", "played_at_utc", "track_id", F.lit(1).alias("_one")), gap_minutes)
    plays = sliced_running_count(plays, ["account_id"], "played_at_utc", "_one", F.date_trunc("hour", "played_at_utc"), "place")
    places = stages.materialize(plays.where("track_id is not null")
                                .select(*SESSION, "place", F.array("track_id").alias("tracks")), "plays")
    out, shorter, length = None, None, 1
    while True:
        following = places.select(*SESSION, (F.col("place") - 1).alias("place"), F.element_at("tracks", -1).alias("_next"))
        longer = (places.join(following, [*SESSION, "place"])
                  .select(*SESSION, "place", F.concat("tracks", F.array("_next")).alias("tracks")))
        longer = stages.materialize(longer, "longer-runs")
        runs = stages.materialize(frequent(longer, min_sessions), "frequent-runs")
        if shorter is not None:
            ends = F.array(F.slice("tracks", 1, length), F.slice("tracks", 2, length))
            closed = shorter.join(runs.select(F.explode(ends).alias("tracks"), "n_sessions"), ["tracks", "n_sessions"], "left_anti")
            closed = closed.select("tracks", "n_sessions", "n_listeners")
            out = closed if out is None else out.union(closed)
        elif runs.isEmpty():
            return runs
        if runs.isEmpty():
            return out
        places = stages.materialize(longer.join(runs.select("tracks"), "tracks", "left_semi"), "places")
        shorter, length = runs, length + 1
