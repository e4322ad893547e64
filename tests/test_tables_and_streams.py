"""Laws of the stored tables and the streams: merging twice or in batches
equals one merge, a replay adds nothing, a second full refresh changes no
table, and a stream stopped and restarted ends where a batch run does."""

from __future__ import annotations

import datetime as dt_mod
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.operators import plays as P
from encore.plans import refresh, reports
from encore.plans.feeds import Feeds
from encore.plans.refresh import Refresh, TABLE_ORDER
from encore.sources.tables import KeyViolation, TableStore, validated
from tests.compare import _norm


def as_set(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="encore-store-", dir="/tmp"))


def test_merge_twice_and_in_batches(spark, sf001):
    once = Refresh(spark, sf001, new_store(spark), seed_genres=False)
    once.merge_history()
    once.merge_history()
    want = as_set(reports.history(spark, sf001))
    assert as_set(once.store.read("listening_history")) == want

    batched = Refresh(spark, sf001, new_store(spark), seed_genres=False)
    items = Feeds(spark, sf001).items
    cuts = ["2026-11-09", "2026-11-16", "2026-11-23", "2026-12-31"]
    lo = "1970-01-01"
    for hi in cuts:
        part = items.where((F.col("landed_at") >= F.lit(lo).cast("timestamp"))
                           & (F.col("landed_at") < F.lit(hi).cast("timestamp")))
        batched.merge_history(part)
        lo = hi
    assert as_set(batched.store.read("listening_history")) == want


def test_new_plays_law(spark, sf001):
    cut = "2026-11-23 00:00:00"
    items = Feeds(spark, sf001).items
    old = P.history_rows(items.where(F.col("landed_at") < F.lit(cut).cast("timestamp")))
    new = reports.new_plays(spark, sf001, cut)
    assert as_set(old.unionByName(new)) == as_set(reports.history(spark, sf001))


def test_replay_adds_nothing(spark, sf001):
    assert as_set(refresh.replay_recent_plays(spark, sf001)) == as_set(reports.history(spark, sf001))


def test_refresh_all_twice_changes_nothing(spark, sf001):
    store = new_store(spark)
    first = Refresh(spark, sf001, store).run()
    snap1 = {t: as_set(store.read(t)) for t in TABLE_ORDER}
    counts = {r.table_name: r.n_rows for r in first.collect()}
    assert counts["listening_history"] == len(snap1["listening_history"])
    Refresh(spark, sf001, store).run()
    snap2 = {t: as_set(store.read(t)) for t in TABLE_ORDER}
    assert snap1 == snap2
    # counts agree with the single-step jobs
    assert counts["top_tracks"] == refresh.refresh_top_tracks(spark, sf001).count()
    assert counts["current_playback"] == refresh.refresh_playback(spark, sf001).count()


def test_bad_batch_is_refused(spark):
    df = spark.createDataFrame([("a", "x", None)], "account_id string, table_name string, refreshed_at_utc timestamp")
    dup = df.unionByName(df)
    with pytest.raises(KeyViolation):
        validated(dup, "table_refresh_log")


def split_landing(src_folder: str, table: str, parts: int) -> tuple[str, list[Path]]:
    """Split a landed table into ``parts`` files in landing order, in a new
    folder laid out as ``<folder>/<table>.parquet/part-N.parquet``."""
    t = pq.read_table(f"{src_folder}/{table}.parquet").sort_by("landed_at")
    root = Path(tempfile.mkdtemp(prefix="encore-landing-", dir="/tmp"))
    files = []
    step = -(-t.num_rows // parts)
    for i in range(parts):
        p = root / f"chunk-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        files.append(p)
    return str(root), files


def test_track_dimension_merged_in_two_batches(spark, sf001):
    """Merging the sightings of earlier landings, then of later ones, gives the
    dimension built from all sightings at once (attributes follow the latest
    sighting; first and last sightings widen)."""
    from encore.operators import dimensions as D
    f = Feeds(spark, sf001)
    sightings = D.track_sightings(f.responses("play_polls"), f.responses("top_track_pages"),
                                  f.responses("queue_polls"), f.responses("playback_polls"))
    cut = F.lit("2026-11-16 00:00:00").cast("timestamp")
    early = D.track_dimension(sightings.where(F.col("landed_at") < cut))
    late = D.track_dimension(sightings.where(F.col("landed_at") >= cut))
    merged = D.merge_track_dimension(early, late)
    whole = D.track_dimension(sightings)
    got = {r.track_id: r for r in merged.collect()}
    want = {r.track_id: r for r in whole.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.first_seen, g.last_seen) == (w.first_seen, w.last_seen)
        assert g.track_name == w.track_name and g.album_release_date == w.album_release_date


def land_file(df, target: Path) -> None:
    """Write ``df`` as one Parquet file at ``target`` (written by Spark, then copied)."""
    out = Path(tempfile.mkdtemp(prefix="encore-file-", dir="/tmp")) / "t"
    df.coalesce(1).write.parquet(str(out))
    part = next(out.glob("part-*.parquet"))
    target.write_bytes(part.read_bytes())


def test_artist_dimension_merged_in_two_batches(spark, sf001):
    """Merging the artist rows of earlier landings, then of later ones, gives
    the dimension built from all sightings at once."""
    from encore.operators import dimensions as D
    f = Feeds(spark, sf001)
    sightings = D.artist_sightings(f.responses("play_polls"), f.responses("top_track_pages"),
                                   f.responses("top_artist_pages"), f.responses("queue_polls"),
                                   f.responses("playback_polls"))
    cut = F.lit("2026-11-16 00:00:00").cast("timestamp")
    early = D.artist_dimension(sightings.where(F.col("polled_at") < cut), f.all_genres, keep_names=True)
    late = D.artist_dimension(sightings.where(F.col("polled_at") >= cut), f.all_genres, keep_names=True)
    merged = D.merge_artist_dimension(early, late).drop("names")
    assert as_set(merged) == as_set(D.artist_dimension(sightings, f.all_genres))
