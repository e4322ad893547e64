"""Reading tables, choosing training rows, fitting in one task, and groups of
linked rows: what several operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.session import Stages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1: the CRC-32 of its id's text,
    modulo ``folds``. A null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def sample_per_label(labelled: DataFrame, doc_id: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every value of ``label``, chosen by a hash of
    the id: the same rows in every run, at random with regard to their content.

    The lowest hashes are taken. As hashes are spread evenly, those of a label lie
    below twice the share that is wanted; only such rows are sorted, so what meets in
    one task is bounded whatever the table's size."""
    known = labelled.where(F.col(label).isNotNull())
    counts = known.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_of"))
    share = F.xxhash64(doc_id) / F.lit(2.0 ** 64) + 0.5
    order = Window.partitionBy(label).orderBy(F.xxhash64(doc_id), doc_id)
    return (known.join(counts, F.col(label) == F.col("_label"))
            .where(share * F.col("_of") <= 2 * per_label + 50).drop("_label", "_of")
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n"))


def with_texts(sample: DataFrame, docs: DataFrame, doc_id: str) -> DataFrame:
    """The rows of ``docs`` whose ids are in ``sample``, with the sample's columns.
    ``sample`` is bounded by its parameters, so it is sent to every task."""
    return docs.join(F.broadcast(sample), doc_id)


def fit_in_one_task(rows: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], object]) -> object:
    """Run ``fit`` over a bounded training sample in one executor task and bring
    back what it returns, a model of fixed size. Neither the texts nor the
    features pass through Spark's driver; a lost task is run again. Without any row there is
    no task, and ``fit`` gets no batches."""
    def run(batches):
        yield pa.record_batch([pa.array([pickle.dumps(fit(batches))], pa.binary())], names=["model"])
    found = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(iter(()))


def components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Groups of ids connected by ``edges`` (columns a, b of type long): one row
    (id, component) for every id on an edge, component being the group's smallest.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it has. Each
    round is a grouped minimum and a join, whose hot keys Spark splits, and is
    written to the shared folder, which cuts the lineage."""
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            near = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.join(low, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())

    current = stages.materialize(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64("a", "b", F.lit(k)).cast("decimal(20,0)")) for k in (1, 2)]).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = stages.materialize(star(star(current, True), False), "links")
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
