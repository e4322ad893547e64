"""Batched JDBC write and parallel range read of a built table.

The history can be published to a relational database that dashboards query.
Rows are written in batches by every task in parallel, and read back split
into ranges of a numeric or time column so that each task fetches one range.
The database must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batch_size: int = 10_000, partitions: int | None = None,
                properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` with one connection per task and
    ``batch_size`` rows per insert batch."""
    out = df if partitions is None else df.repartition(partitions)
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).mode(mode).save())


def read_table(spark: SparkSession, url: str, table: str, column: str, partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``. The
    bounds come from one ``min``/``max`` query run by the database; rows outside
    them still land in the first or last range, so nothing is lost."""
    props = properties or {}
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .options(**props).load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", partitions).load())


def roundtrip(df: DataFrame, url: str, table: str, column: str = "played_at_utc",
              partitions: int = 8, batch_size: int = 10_000,
              properties: dict | None = None) -> DataFrame:
    """Write ``df`` to ``table`` (replacing it) and read it back in parallel
    ranges of ``column``, with the same columns and types as ``df``."""
    write_table(df, url, table, mode="overwrite", batch_size=batch_size, properties=properties)
    back = read_table(df.sparkSession, url, table, column, partitions, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
