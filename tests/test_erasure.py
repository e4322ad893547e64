"""An erased listener is gone from all tables and does not come back."""

from __future__ import annotations

import pyarrow.parquet as pq

from encore.plans.erasure import BUILT, LANDED, erase
from encore.plans.incremental import IncrementalRefresh
from encore.plans.refresh import Refresh
from encore.sources.landed import Landing
from encore.sources.tables import TableStore
from tests.test_incremental import contents


def test_refresh_over_the_copies_gives_the_cleaned_tables(spark, odd_dir, tmp_path):
    built = Refresh(spark, odd_dir, TableStore(spark, str(tmp_path / "built")))
    built.run()
    landing = Landing(spark, odd_dir)
    most = landing.envelope("play_polls").groupBy("account_id").count().orderBy("count", ascending=False).first().account_id
    accounts = spark.createDataFrame([(most,)], "account_id string")
    report = {name: (removed, left) for name, removed, left in erase(accounts, landing, built.store, str(tmp_path / "copies"))}
    assert set(report) == {*LANDED, "play_archive", *BUILT} and len(report) == 15
    polls = landing.envelope("play_polls")
    assert report["play_polls"][0] == polls.where(polls.account_id == most).count() > 0
    assert sum(report["play_polls"]) == polls.count()
    assert report["listening_history"][0] > 0
    assert built.store.read("quarantine").where(f"subject = '{most}' and table_name <> 'tag_responses'").isEmpty()
    again = Refresh(spark, str(tmp_path / "copies"), TableStore(spark, str(tmp_path / "again")))
    again.run()
    got, want = contents(built.store), contents(again.store)
    for table in BUILT:
        assert got[table] == want[table], table
    assert not built.store.holds_superseded("top_tracks") and not (tmp_path / "copies" / "store").exists()


def test_no_file_of_an_older_store_names_the_listener_in_its_copy(spark, odd_dir, tmp_path):
    IncrementalRefresh(spark, odd_dir, TableStore(spark, str(tmp_path / "built"))).run(landed_before="2026-11-23 00:00:00")
    old = IncrementalRefresh(spark, odd_dir, TableStore(spark, str(tmp_path / "built")))  # as in a later session
    listener = old.store.read("listening_history").groupBy("account_id").count().orderBy("count", ascending=False).first().account_id
    erase(spark.createDataFrame([(listener,)], "account_id string"), Landing(spark, odd_dir), old.store, str(tmp_path / "copies"))
    copy = tmp_path / "copies" / "store"
    assert {p.name for p in copy.iterdir() if p.is_dir()} >= {*BUILT, "applied_polls", "pending_top_track_pages"}
    for file in copy.rglob("*.parquet"):
        for column in pq.ParquetFile(file).read().select(naming_columns(file)).columns:
            assert listener not in column.to_pylist(), file


def naming_columns(file) -> list[str]:
    return [c for c in pq.ParquetFile(file).schema_arrow.names if c in ("account_id", "subject")]
