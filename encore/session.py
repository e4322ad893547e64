"""Session settings and the shared work folder.

Every job computes days, hours and minutes in UTC, so ``utc`` pins the session
time zone. Jobs that write tables or keep stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); a folder in the
session's warehouse serves where it names none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "encore") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution
    with skew-join splitting and partition coalescing, and no web UI."""
    spark = (SparkSession.builder.master(master).appName(app_name)
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .getOrCreate())
    return utc(spark)


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: play dates and hours are UTC dates and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or one in its warehouse, which all
    executors share too, where the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    folder and read it back: the result's lineage starts at that table, so later
    actions neither recompute ``df`` nor depend on executors that computed it.
    One Spark job."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Stages:
    """Intermediate tables of one job or micro-batch, materialised under the
    shared checkpoint folder like ``materialize`` and removed by ``clear`` once
    nothing reads them. Only folders made through this object are removed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df: DataFrame, name: str = "stage") -> DataFrame:
        path = work_folder(self.spark, name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths.clear()
