"""Built tables stored as Parquet folders, with replace, append and upsert.

Parquet has no MERGE, DELETE or key constraints, so table maintenance is
expressed as DataFrame operations:

* every write is a folder of its own, ``<root>/<table>/version=<number>-<kind>``, and counts
  once its ``_SUCCESS`` file is there. No write changes what an earlier one left, so a
  failed job leaves the table as it was. A ``whole`` version is a table's new contents, an ``added``
  one has further rows, and a ``parts`` one replaces the partitions it holds;
* tables of listeners are partitioned by a hash of the listener, the history by
  day. An update reads and writes only the partitions that its rows fall in;
* rows are dealt by partition before a write, so the number of files depends on
  the amount of data and not on the number of tasks;
* the rules of a table are measured while it is written. If the key is broken, the
  version is not published and ``KeyViolation`` is raised; nulls and long values in
  other columns are logged and stay.

One writer per table is assumed. Tables are read with their declared schema, so
an empty table still has its columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from encore import schemas as S

log = logging.getLogger(__name__)


class KeyViolation(ValueError):
    """A batch breaks the key, not-null or length rules of its table."""


DAY, BUCKET = "played_at_date_utc", "bucket"
# Tables stored by day, so that jobs reading a few days of history only scan those.
# All others that have an account_id are stored by bucket.
BY_DAY = {"listening_history", "daily_listening"}
# A partition that lies in more versions than this is written anew when tidied.
MOST_VERSIONS = 8


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in its order and types
    (types equal but for nullability are left as they are)."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def column(f):
        if have.get(f.name) == f.dataType.simpleString():
            return F.col(f.name)
        return F.col(f.name).cast(f.dataType).alias(f.name)
    return df.select(*[column(f) for f in schema.fields])


class TableStore:
    """Versioned Parquet tables under one root folder. ``buckets`` is the number of
    partitions of tables of listeners, by default that of the session's shuffles; a stored
    table keeps the number it has."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._schemas: dict = {}
        self._written: dict[str, list[str]] = {}
        # What the last write of each table found in columns outside its key.
        self.remarks: dict[str, dict[str, int]] = {}

    def register(self, name: str, schema) -> None:
        """Declare the schema of a table that is not one of the built tables."""
        self._schemas[name] = schema

    # -- versions ------------------------------------------------------------

    def _list(self, path: str) -> list[str]:
        """Names of what lies in a folder."""
        folder = self._Path(path)
        return [x.getPath().getName() for x in self._fs.listStatus(folder)] if self._fs.exists(folder) else []

    def _versions(self, name: str) -> list[str]:
        """Folder names of the published versions, oldest first."""
        folder = f"{self.root}/{name}"
        return sorted(v for v in self._list(folder)
                      if v.startswith("version=") and self._fs.exists(self._Path(f"{folder}/{v}/_SUCCESS")))

    def _partitions(self, name: str) -> dict[str, list[str]]:
        """Where the current rows of each partition lie (of all rows, in a table without)."""
        out: dict[str, list[str]] = {}
        replaced: set[str] = set()
        by = self._partitioned_by(name)
        for version in reversed(self._versions(name)):
            path = f"{self.root}/{name}/{version}"
            for part in [x for x in self._list(path) if x.startswith(f"{by}=")] if by else [""]:
                if part not in replaced:
                    out.setdefault(part, []).append(f"{path}/{part}".rstrip("/"))
                    if version.endswith("-parts"):
                        replaced.add(part)
            if version.endswith("-whole"):
                break
        return out

    def _partitioned_by(self, name: str) -> str | None:
        if name in BY_DAY:
            return DAY
        return BUCKET if "account_id" in self.schema(name).names else None

    def _partition_of(self, name: str):
        """The partition of a row, as its folder is named."""
        if name in BY_DAY:
            return F.concat(F.lit(f"{DAY}="), F.coalesce(F.col(DAY).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        return F.concat(F.lit(f"{BUCKET}="), self._bucket(name))

    def _bucket(self, name: str):
        stored = next(iter(self._partitions(name)), "")
        n = int(stored.rpartition("-of-")[2] or self.buckets)
        return F.concat(F.pmod(F.xxhash64("account_id"), F.lit(n)).cast("string"), F.lit(f"-of-{n}"))

    def names(self) -> list[str]:
        """The tables that the root folder holds."""
        return sorted(x for x in self._list(self.root) if self._versions(x))

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def schema(self, name: str):
        known = self._schemas | S.BUILT_TABLES | {"quarantine": S.QUARANTINE}
        if name not in known:
            raise KeyError(f"{name}: register the schema of this table first")
        return known[name]

    # -- reads ---------------------------------------------------------------

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """The current rows of ``name``, or of some of its partitions; an absent table
        reads as empty. Columns come back in the declared order and types."""
        schema = self.schema(name)
        paths = [p for part, where in self._partitions(name).items() if partitions is None or part in partitions for p in where]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths), schema)

    # -- writes --------------------------------------------------------------

    def ensure(self, name: str) -> None:
        """Create ``name`` empty if it is absent."""
        if not self.exists(name):
            self._write(name, self.spark.createDataFrame([], self.schema(name)), "whole")

    def _write(self, name: str, df: DataFrame, kind: str, partitions: list[str] | None = None) -> None:
        """Write and publish a version. ``partitions`` are those that it replaces, also
        the ones it has no rows for."""
        versions = self._versions(name)
        path = f"{self.root}/{name}/version={int(versions[-1][8:14]) + 1 if versions else 1:06d}-{kind}"
        rows, by = conform(df, self.schema(name)), self._partitioned_by(name)
        found = None
        if by == BUCKET:
            rows = rows.withColumn(BUCKET, self._bucket(name)).repartition(BUCKET)
            if name in S.TABLE_KEYS:
                found = Observation(name)
                rows = (rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(BUCKET, *S.TABLE_KEYS[name])))
                        .observe(found, *[F.count_if(rule).alias(what) for what, rule in rules(name).items()]).drop("_copies"))
        elif by:
            rows = rows.hint("rebalance", by)
        writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        (writer.partitionBy(by) if by else writer).parquet(path)
        self._written.setdefault(name, []).append(path)
        if found is not None:
            self._judge(name, path, {what: n for what, n in found.get.items() if n})
        if partitions is not None:
            written = {x for x in self._list(path) if x.startswith(f"{by}=")}
            if not written <= set(partitions):
                self._fs.delete(self._Path(path), True)
                raise ValueError(f"{name}: rows outside the partitions that are replaced")
            for part in set(partitions) - written:
                self._fs.create(self._Path(f"{path}/{part}/_EMPTY")).close()
        self._fs.create(self._Path(f"{path}/_SUCCESS")).close()

    def _judge(self, name: str, path: str, found: dict[str, int]) -> None:
        """Refuse the version just written to ``path`` if its key is broken."""
        broken = {what: n for what, n in found.items() if what.partition(":")[2] in (*S.TABLE_KEYS[name], ",".join(S.TABLE_KEYS[name]))}
        if broken:
            self._fs.delete(self._Path(path), True)
            raise KeyViolation(f"{name}: {broken}")
        self.remarks[name] = found
        if found:
            log.warning("%s: %s", name, found)

    def forget_superseded(self, name: str) -> None:
        """Remove what this object wrote of ``name`` and has replaced since. Nothing may
        still read it. Versions of earlier runs stay."""
        current = {path for where in self._partitions(name).values() for path in where}
        for path in self._written.get(name, []):
            parts = [f"{path}/{x}" for x in self._list(path) if "=" in x] or [path]
            if current.isdisjoint(parts):
                parts = [path]
            for old in set(parts) - current:
                self._fs.delete(self._Path(old), True)
        self._written[name] = [path for path in self._written.get(name, []) if self._fs.exists(self._Path(path))]

    def holds_superseded(self, name: str) -> bool:
        """Whether files of replaced rows still lie in the folder of ``name``."""
        current = {path for where in self._partitions(name).values() for path in where}
        folder = f"{self.root}/{name}"
        return any(path not in current for version in self._list(folder) for path in
                   [f"{folder}/{version}/{x}" for x in self._list(f"{folder}/{version}") if "=" in x] or [f"{folder}/{version}"]
                   if self._fs.getContentSummary(self._Path(path)).getLength())

    def copy(self, root: str) -> TableStore:
        """The current rows of all tables in a new store."""
        out = TableStore(self.spark, root, self.buckets)
        for name in self.names():
            out.register(name, self.schema(name))
            out.replace(name, self.read(name))
        return out

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the new contents of ``name``."""
        self._write(name, df, "whole")

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to ``name``, creating it if absent."""
        self.ensure(name)
        self._write(name, df, "added")

    def replace_accounts(self, name: str, new_rows: DataFrame, accounts: DataFrame) -> None:
        """Replace the rows of the listed accounts only: other accounts' rows
        stay, the listed accounts get exactly ``new_rows`` (possibly none). Only the
        partitions of these accounts are read and written."""
        accounts = accounts.select("account_id").distinct()
        self._merge(name, new_rows, accounts, ["account_id"], accounts)

    def upsert(self, name: str, updates: DataFrame, key: list[str]) -> None:
        """Set rows by key: updated keys take the new row, new keys are inserted. Only the
        partitions of the updates are read and written if the key names the partition."""
        self._merge(name, updates, updates.select(*key).distinct(), key, updates)

    def _merge(self, name: str, new_rows: DataFrame, replaced: DataFrame, key: list[str], touching: DataFrame) -> None:
        """Put ``new_rows`` in the place of all rows whose ``key`` is among ``replaced``."""
        self.ensure(name)
        by = self._partitioned_by(name)
        # A bounded list: no more than the buckets, or the days of an update.
        partitions = None
        if by and {DAY: DAY, BUCKET: "account_id"}[by] in touching.columns:
            partitions = [r[0] for r in touching.select(self._partition_of(name)).distinct().collect()]
            if not partitions:
                return
        old = self.read(name, partitions)
        rows = old.join(replaced, key, "left_anti").unionByName(new_rows.select(*old.columns))
        self._write(name, rows, "whole" if partitions is None else "parts", partitions)

    def tidy(self, name: str, most_versions: int = MOST_VERSIONS) -> int:
        """Write those partitions anew whose rows many appends have scattered over small
        files; returns their number. Other partitions are not read."""
        scattered = [part for part, where in self._partitions(name).items() if len(where) > most_versions]
        if scattered:
            whole = self._partitioned_by(name) is None
            self._write(name, self.read(name, scattered), "whole" if whole else "parts", None if whole else scattered)
        return len(scattered)

    def count(self, name: str) -> DataFrame:
        return self.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")


def rules(table: str) -> dict:
    """What rows of ``table`` must not do, by name; ``_copies`` is the number of rows
    with a row's key."""
    key = S.TABLE_KEYS[table]
    out = {"duplicate_key:" + ",".join(key): F.col("_copies") > 1}
    out |= {f"null_key:{c}": F.col(c).isNull() for c in dict.fromkeys(key + S.REQUIRED.get(table, []))}
    return out | {f"too_long:{c}": F.length(c) > limit for c, limit in S.LENGTH_LIMITS.get(table, {}).items()}


def validated(df: DataFrame, table: str) -> DataFrame:
    """``df`` after checking ``table``'s rules; raises ``KeyViolation`` and writes
    nothing if any row breaks them. One job: rows are grouped by key, and the
    per-key counts of rows, nulls and over-long values are summed."""
    key = S.TABLE_KEYS[table]
    duplicate, *others = rules(table).items()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"), *[F.count_if(rule).alias(what) for what, rule in others])
    totals = per_key.agg(F.count_if(duplicate[1]).alias(duplicate[0]),
                         *[F.sum(F.col(what)).alias(what) for what, _ in others]).first().asDict()
    bad = {k: v for k, v in totals.items() if v}
    if bad:
        raise KeyViolation(f"{table}: {bad}")
    return df
