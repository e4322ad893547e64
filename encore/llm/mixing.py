"""Mixing sources to target weights that change over the course of training.

Every source has a weight schedule, a line through (time, weight) points with time
running from 0 to 1. The schedule's integral is the source's weight in the whole
mix and gives its target in words. The integral up to a time says how much of the
target has been asked for by then, so inverting it gives each document the time at
which its words are due. Sorting by that time gives the training order.

Documents of a source come in an order drawn by a hash of their ids. Where a target
exceeds its source, the source is passed through again; the last pass ends with
the target, within a document if need be.

Running word counts are built from counts of small groups of documents, so no
source, however large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.common import table
from encore.session import Stages

# What parts words is stated by code, as in the word counts of the other operators.
WORDS = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
ROWS_PER_GROUP = 1000

# Schedules given in turn to the sources in order of their names. Their integrals
# are 5, 2 and 1: the first kind gains weight towards the end, the last loses it.
CURRICULUM = [[(0.0, 2.5), (1.0, 7.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 1.5), (1.0, 0.5)]]


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def _integrated(schedule: list[tuple[float, float]]) -> list[tuple[float, float, float, float, float]]:
    """Each stretch of a schedule: its start, length, weight at the start, change of
    weight by time, and the integral before it."""
    out, done = [], 0.0
    for (t, w), (t2, w2) in zip(schedule, schedule[1:]):
        out.append((t, t2 - t, w, (w2 - w) / (t2 - t), done))
        done += (w + w2) / 2 * (t2 - t)
    return out


def _integral(schedule: list[tuple[float, float]]) -> float:
    return sum((w + w2) / 2 * (t2 - t) for (t, w), (t2, w2) in zip(schedule, schedule[1:]))


def due_time(kind: Column, share: Column, schedules: list[list[tuple[float, float]]]) -> Column:
    """The time at which ``share`` (0 to 1) of a schedule's integral is reached."""
    out = F.lit(0.0)
    for number, schedule in enumerate(schedules):
        area = share * _integral(schedule)
        time = F.lit(0.0)
        for start, length, weight, slope, before in _integrated(schedule):
            left = F.greatest(area - before, F.lit(0.0))
            # The root of slope / 2 * t**2 + weight * t = left, in the form that also holds for slope 0.
            root = F.sqrt(F.greatest(F.lit(weight * weight) + 2 * slope * left, F.lit(0.0)))
            inside = 2 * left / F.greatest(weight + root, F.lit(1e-12))
            time = F.when(area >= before, start + F.least(inside, F.lit(length))).otherwise(time)
        out = F.when(kind == number, time).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules: list[list[tuple[float, float]]],
                   most_repeats: float) -> DataFrame:
    """Each source's target: the total shared by weight, no source above
    ``most_repeats`` times its size, the excess shared again among the others.

    ``sizes`` has one row for each source (source, source_size), and so have the
    windows. Taking sources by the ratio of limit to weight, the level that the
    sources from here on would share out is largest at the first one below its
    limit; that level is the solution."""
    weights = F.array(*[F.lit(_integral(s)) for s in schedules])
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(0))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("kind", (F.row_number().over(by_name) - 1) % len(schedules))
            .withColumn("weight", F.element_at(weights, (F.col("kind") + 1).cast("int")))
            .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "kind", "source_size", F.greatest("target", F.lit(0.0)).alias("target")))


def mix_sources(docs: DataFrame, stages: Stages, schedules: list[list[tuple[float, float]]] | None = None,
                most_repeats: int = MOST_REPEATS, mix: str = "mix") -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) with the mix's
    decisions in a column ``mix`` (replacing one of that name): size, source_size and target of its source, taken
    (words the mix takes of the document, repeats counted), and position, the times
    at which its passes are due (none for a document that is not taken).

    A null text has size 0 and is not taken. Null is a source like any other and the
    last by name. Rows with one id are separate documents."""
    schedules = schedules or CURRICULUM
    n_groups = F.greatest(F.ceil(F.col("n") / ROWS_PER_GROUP), F.lit(1))
    sized = docs.withColumn("_size", word_count("text")).withColumn("_draw", F.xxhash64("doc_id", F.lit("mix")))
    sources = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = stages.materialize(sources, "sources")
    targets = source_targets(sources.drop("n"), schedules, most_repeats)
    # One row for each source; Spark broadcasts it where its measured size allows.
    plan = stages.materialize(targets.withColumnRenamed("source", "_s").join(
        sources.select(F.col("source").alias("_n"), n_groups.cast("long").alias("groups")),
        F.col("_s").eqNullSafe(F.col("_n"))).select("_s", F.struct("kind", "source_size", "target", "groups").alias("_plan")), "targets")
    grouped = (sized.join(plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
               .withColumn("_group", F.pmod(F.shiftright("_draw", 20), F.col("_plan.groups"))))
    groups = grouped.groupBy("source", "_group").agg(F.sum("_size").alias("_words"))
    in_source = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select(F.col("source").alias("_s"), F.col("_group").alias("_g"),
                           F.coalesce(F.sum("_words").over(in_source), F.lit(0)).alias("_start"))
    in_group = (Window.partitionBy("source", "_group").orderBy("_draw", "doc_id", "_size")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (grouped.withColumn("_before", F.coalesce(F.sum("_size").over(in_group), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g"))))
    words = F.round("_plan.target").cast("long")
    begins = [F.col("_start") + F.col("_before") + k * F.col("_plan.source_size") for k in range(most_repeats)]
    passes = [F.greatest(F.least(F.col("_size"), words - b), F.lit(0)) for b in begins]
    times = F.array(*[F.when(p > 0, due_time(F.col("_plan.kind"), b / F.col("_plan.target"), schedules))
                      for b, p in zip(begins, passes)])
    return placed.withColumn(mix, F.struct(
        F.col("_size").alias("size"), "_plan.source_size", "_plan.target", sum(passes[1:], passes[0]).alias("taken"),
        F.array_compact(times).alias("position"))).select(*[c for c in docs.columns if c != mix], mix)


def training_order(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """The documents of a mix in training order, each as often as it is taken, with
    whole texts: a pass that the target cuts counts if half the document or more is
    taken."""
    m = F.col(mix)
    whole = F.round(m["taken"] / F.greatest(m["size"], F.lit(1))).cast("int")
    due = F.explode(F.slice(m["position"], F.lit(1), whole))
    return (mixed.select(*[c for c in mixed.columns if c != mix], due.alias("_due"))
            .orderBy("_due").drop("_due"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``folder`` the mix takes, in the order in
    which the documents are first due; those not taken come last."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    sized = docs.select("doc_id", "source", F.col("text"))
    mixed = mix_sources(sized, Stages(spark))
    return (mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken",
                         F.try_element_at("mix.position", F.lit(1)).alias("position"))
            .orderBy(F.asc_nulls_last("position"), "doc_id"))
