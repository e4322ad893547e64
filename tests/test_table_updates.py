"""Updates of stored tables write only the partitions they touch, and only sound rows.
The listeners, plays and rankings here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from encore import schemas as S
from encore.plans.feeds import Feeds
from encore.plans.refresh import insert_unseen_plays
from encore.sources.tables import KeyViolation, TableStore


def files(root: Path) -> set[Path]:
    return {p for p in root.rglob("*.parquet")}


def rankings(spark, rows):
    return spark.createDataFrame([(a, "short_term", rank, f"{a}-{rank}", artist) for a, rank, artist in rows],
                                 "account_id string, time_range string, rank int, artist string, artist_id string").withColumn(
        "artist_image_url", F.lit(None).cast("string"))


def test_an_update_for_one_listener_rewrites_one_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=7)
    store.replace("top_artists", rankings(spark, [(f"u{i}", r, "x") for i in range(60) for r in (1, 2)]))
    before = files(tmp_path)
    assert len(before) == 7
    one = spark.createDataFrame([("u5",)], "account_id string")
    store.replace_accounts("top_artists", rankings(spark, [("u5", 1, "new")]), one)
    added = files(tmp_path) - before
    assert len(added) == 1 and before <= files(tmp_path)
    again = TableStore(spark, str(tmp_path), buckets=3)  # a stored table keeps its number of buckets
    rows = {(r.account_id, r["rank"]): r.artist_id for r in again.read("top_artists").collect()}
    assert len(rows) == 119 and rows["u5", 1] == "new" and rows["u6", 2] == "x"
    again.replace_accounts("top_artists", rankings(spark, []), spark.createDataFrame([(f"u{i}",) for i in range(60)], "account_id string"))
    assert again.read("top_artists").isEmpty()
    again.forget_superseded("top_artists")
    assert before <= files(tmp_path)  # files of earlier runs stay


def test_refresh_times_are_set_in_their_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=5)
    def times(rows):
        return spark.createDataFrame([(a, t, datetime(2026, 11, d)) for a, t, d in rows], S.TABLE_REFRESH_LOG)
    store.upsert("table_refresh_log", times([(f"u{i}", "top_tracks", 1) for i in range(40)]), ["account_id", "table_name"])
    before = files(tmp_path)
    store.upsert("table_refresh_log", times([("u1", "top_tracks", 2), ("u1", "top_artists", 2)]), ["account_id", "table_name"])
    assert len(files(tmp_path) - before) == 1
    days = {(r.account_id, r.table_name): r.refreshed_at_utc.day for r in store.read("table_refresh_log").collect()}
    assert len(days) == 41 and days["u1", "top_tracks"] == days["u1", "top_artists"] == 2


def test_a_repeated_rank_blocks_the_write_and_a_missing_id_stays(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("top_artists", rankings(spark, [("a", 1, "x"), ("b", 1, None), ("b", 2, "y" * 256)]))
    assert store.remarks["top_artists"] == {"null_key:artist_id": 1, "too_long:artist_id": 1}
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("ranking write", "")
    with pytest.raises(KeyViolation, match="duplicate_key"):
        store.replace("top_artists", rankings(spark, [("a", 1, "x"), ("a", 1, "z")]).coalesce(1))
    assert len(jobs.getJobIdsForGroup("ranking write")) <= 2  # the shuffle's and the write's own
    spark.sparkContext.setJobGroup("", "")
    assert store.read("top_artists").count() == 3 and len([*(tmp_path / "top_artists").iterdir()]) == 1


def plays(spark, first: int, n: int, tasks: int):
    start = datetime(2026, 11, 2)
    rows = [(f"u{i % 9}", start + timedelta(minutes=7 * i)) for i in range(first, first + n)]
    df = spark.createDataFrame(rows, "account_id string, played_at_utc timestamp").repartition(tasks)
    df = df.withColumn("played_at_date_utc", F.to_date("played_at_utc"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.PLAY_COLUMNS.fields if f.name not in df.columns]
    return df.select("*", *missing).select(*S.PLAY_COLUMNS.names)


def test_files_for_each_day_do_not_grow_with_tasks_or_appends(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("listening_history", plays(spark, 0, 600, tasks=40))
    by_day = [len([*d.glob("*.parquet")]) for d in tmp_path.rglob("played_at_date_utc=*")]
    assert len(by_day) == 3 and set(by_day) == {1}
    for k in range(12):
        insert_unseen_plays(store, plays(spark, 590 + 10 * k, 10, tasks=4))
    assert store.read("listening_history").count() == 710
    assert max(map(len, store._partitions("listening_history").values())) <= 9
    assert store.tidy("listening_history", most_versions=1) > 0
    assert set(map(len, store._partitions("listening_history").values())) == {1}
    assert store.read("listening_history").select("account_id", "played_at_utc").distinct().count() == 710


def test_only_chosen_responses_get_the_full_parse(spark, odd_dir):
    feeds = Feeds(spark, odd_dir)
    for frame, field in ((feeds.latest("play_polls"), "album"), (feeds.latest("playback_polls"), "album"),
                         (feeds.latest_devices(), "volume_percent"), (feeds.top_tracks, "album")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        above, join, below = plan.partition("Join LeftSemi, (response_id")
        assert join and f"{field}" in above and f"StructField({field}," not in below
