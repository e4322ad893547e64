"""Removal of listeners from all tables that hold their rows, for deletion requests.

Landed tables are input, so cleaned copies of them are written to a new folder and the
originals stay; whoever owns them puts the copies in their place. Built tables are
cleaned where they are stored. A refresh over the copies gives the cleaned built
tables, so nobody erased comes back.

A store may still hold superseded files of earlier runs, and these may name the listener
too. Only their owner can remove them, so a cleaned copy of the store is written for them
to put in its place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas as S
from encore.operators import rankings as R
from encore.plans.refresh import TABLE_ORDER, Refresh, fresh_store
from encore.session import work_folder
from encore.sources.landed import Landing
from encore.sources.tables import TableStore
from encore.streaming import streams

LANDED = [name for name, (schema, *_) in S.LANDED_TABLES.items() if "account_id" in schema.names]
BUILT = [name for name in TABLE_ORDER if "account_id" in S.BUILT_TABLES[name].names]
# What refreshes and streams remember beside the built tables.
REMEMBERED = {"applied_polls": streams.APPLIED, "daily_listening": streams.DAILY_SCHEMA, "heard_history": S.HEARD_HISTORY,
              "missing_artists": streams.MISSING, "answered_names": streams.ANSWERED,
              **{f"pending_{table}": S.PAGE_ENVELOPE for table in (R.TRACKS, R.ARTISTS)}}


log = logging.getLogger(__name__)


class NotErased(RuntimeError):
    """Rows of an erased listener are left."""


def erase(accounts: DataFrame, landing: Landing, store: TableStore, copies: str) -> list[tuple[str, int, int]]:
    """Remove the rows of ``accounts`` (account_id, compared exactly) from the tables of
    ``store``, and write copies of the landed tables without them to the folder
    ``copies``. Rows without an account_id stay. If superseded files of earlier runs lie in
    the store, ``copies/store`` is a store without them, to be put in its place.

    Returns for each landed and built table its name, the number of rows removed and the
    number left."""
    spark, report = store.spark, []
    for name, schema in REMEMBERED.items():
        store.register(name, schema)
    for name in [*LANDED, "play_archive"]:
        rows = landing.play_archive() if name == "play_archive" else landing.envelope(name)
        path = f"{copies}/{name}.parquet"
        rows.join(accounts, "account_id", "left_anti").select(*rows.columns).write.parquet(path)
        report.append((name, rows, spark.read.schema(rows.schema).parquet(path)))
    out = [counted(accounts, *tables) for tables in report]
    for name in dict.fromkeys([*BUILT, *store.names()]):
        if "account_id" not in store.schema(name).names:
            continue
        removed = store.read(name).join(accounts, "account_id", "left_semi").count()
        store.replace_accounts(name, spark.createDataFrame([], store.schema(name)), accounts)
        store.forget_superseded(name)
        left = counted(accounts, name, store.read(name), store.read(name))[2]
        if name in BUILT:
            out.append((name, removed, left))
    # Responses set aside as unusable name their listener too.
    store.ensure("quarantine")
    bad = store.read("quarantine")
    erased = (bad.subject == accounts.account_id) & (bad.table_name != "tag_responses")
    store.replace("quarantine", bad.join(accounts, erased, "left_anti"))
    store.forget_superseded("quarantine")
    if any(map(store.holds_superseded, store.names())):
        store.copy(f"{copies}/store")
        log.warning("%s holds files of earlier runs; put %s/store in its place", store.root, copies)
    return out


def counted(accounts: DataFrame, name: str, before: DataFrame, after: DataFrame) -> tuple[str, int, int]:
    """The table's name, its rows of ``accounts`` before, and all its rows after."""
    if not after.join(accounts, "account_id", "left_semi").isEmpty():
        raise NotErased(name)
    return name, before.join(accounts, "account_id", "left_semi").count(), after.count()


def erase_listener(spark: SparkSession, folder: str, account_ids: list[str] | None = None) -> DataFrame:
    """Build all tables from ``folder`` and erase ``account_ids`` from them and from copies
    of the landed tables; by default the listener with the most play polls. One row
    for each table with the number of rows removed and left."""
    landing, store = Landing(spark, folder), fresh_store(spark, "erasure")
    if account_ids is None:
        polls = landing.envelope("play_polls").where("account_id is not null").groupBy("account_id").count()
        account_ids = [r.account_id for r in polls.orderBy(F.desc("count"), "account_id").limit(1).collect()]
    Refresh(spark, folder, store).run()
    accounts = spark.createDataFrame([(a,) for a in set(account_ids)], "account_id string")
    report = erase(accounts, landing, store, work_folder(spark, "erased"))
    return spark.createDataFrame(report, "table_name string, n_removed long, n_left long")
