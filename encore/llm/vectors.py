"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within epsilon = sqrt(2 - 2c) of each
other. Vectors are sorted by the cells of a grid with that spacing, laid over their
leading principal dimensions, and the sorted sequence is cut into intervals of equal
length. Pairs of intervals whose boxes are more than epsilon apart are dropped; the
others are compared in full.

In many dimensions few boxes are apart, so nearly all intervals meet. They are not
shuffled for that: every task reads two shares of the stored sequence and compares the
intervals of one with those of the other. What lies on disk is the sequence itself.

Equal vectors are joined once and count as often as they occur. A pair of intervals
returns sums and one group mark for each vector, never its links one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import components, table
from encore.session import Stages

COSINE = 0.9
GRID_DIMENSIONS = 6
INTERVAL = 1024


def numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls in its own precision, filled up with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def unit(x: np.ndarray, precision: type = np.float64) -> np.ndarray:
    """The rows of ``x`` at length one."""
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = np.divide(x, largest, dtype=np.result_type(x, precision)).astype(precision, copy=False)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as unit vectors in double precision."""
    return unit(numbers(vectors, width))


def principal_dimensions(distinct: DataFrame, width: int, keep: int) -> np.ndarray:
    """The leading principal dimensions of the unit vectors. Tasks return sums of
    products, whose number depends on the width alone."""
    def products(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.hstack([matrix(batch.column(0), width), np.ones((batch.num_rows, 1))])
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])
    sums = distinct.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = sums.toPandas().sort_values("cell")["value"].to_numpy().reshape(width + 1, width + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    _, axes = np.linalg.eigh(total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean))
    return axes[:, ::-1][:, :keep]


INTERVALS = "place long, ids binary, weights binary, vectors binary, low array<double>, high array<double>"


def intervals(distinct: DataFrame, axes: np.ndarray, width: int, epsilon: float, length: int) -> DataFrame:
    """The vectors in grid order, ``length`` of them in a row, with the box around
    their principal coordinates."""
    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        grid = np.floor(matrix(vectors, width) @ axes / epsilon).astype(np.int32)
        return pa.array(list(grid), pa.list_(pa.int32()))

    def pack(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= length:
                rows = pa.concat_batches(held)
                yield interval(rows.slice(0, length))
                held = [rows.slice(length)]
        if sum(b.num_rows for b in held):
            yield interval(pa.concat_batches(held))

    def interval(rows):
        x = numbers(rows.column(3), width)
        at = unit(x) @ axes
        return pa.record_batch([rows.column(0).slice(0, 1), pa.array([rows.column(1).to_numpy().tobytes()]),
                                pa.array([rows.column(2).to_numpy().tobytes()]), pa.array([x.tobytes()]),
                                pa.array([at.min(axis=0).tolist()]), pa.array([at.max(axis=0).tolist()])],
                               names=["place", "ids", "weights", "vectors", "low", "high"])
    ordered = distinct.withColumn("_cells", cells("vector")).orderBy("_cells", "id")
    return (ordered.select(F.monotonically_increasing_id().alias("place"), "id", "weight", "vector")
            .mapInArrow(pack, INTERVALS))


def close_intervals(packed: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b) of intervals, a <= b, whose boxes are within epsilon, with the vectors
    of both. Spark pairs the partitions of ``packed``, which it reads anew for each task."""
    a, b = (packed.select(F.col("place").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "weights", "vectors", "low", "high")])
            for s in "ab")
    apart = [F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0))
             for i in range(GRID_DIMENSIONS)]
    near = sum((x * x for x in apart), F.lit(0.0)) <= epsilon * epsilon + 1e-9
    return a.join(b.hint("shuffle_replicate_nl"), (F.col("a") <= F.col("b")) & near).drop("low_a", "high_a", "low_b", "high_b")


COMPARED = "id long, n_links long, mark long"


def compare(pairs: DataFrame, width: int, precision: type, cosine: float) -> DataFrame:
    """Links within each pair of intervals: for each vector that has any, how many
    vectors it links with there, and the smallest id of its group there. ``precision`` is
    that of the stored vectors. Cosines are judged in double precision; single precision
    only tells pairs of intervals that are far from any link."""
    margin = 4 * (width + 4) * float(np.finfo(np.float32).eps)

    def links(row):
        (ids_a, n_a, x_a), (ids_b, n_b, x_b) = (
            (np.frombuffer(row[f"ids_{s}"], np.int64), np.frombuffer(row[f"weights_{s}"], np.int64),
             np.frombuffer(row[f"vectors_{s}"], precision).reshape(-1, width)) for s in "ab")
        if row["a"] != row["b"] and (unit(x_a, np.float32) @ unit(x_b, np.float32).T).max() < cosine - margin:
            return None
        x_a, x_b = unit(x_a), unit(x_b)
        linked = x_a @ x_b.T >= cosine
        alone = row["a"] == row["b"]
        if alone:
            np.fill_diagonal(linked, False)
        i, j = np.nonzero(linked)
        if not len(i):
            return None
        marks_a, marks_b = ids_a.copy(), ids_b.copy()
        while True:
            low = np.minimum(marks_a[i], marks_b[j])
            if (low == marks_a[i]).all() and (low == marks_b[j]).all():
                break
            np.minimum.at(marks_a, i, low)
            np.minimum.at(marks_b, j, low)
            if alone:
                marks_a = marks_b = np.minimum(marks_a, marks_b)
        found = [(ids_a, linked @ n_b, marks_a)] + ([] if alone else [(ids_b, n_a @ linked, marks_b)])
        ids, n, marks = (np.concatenate(x) for x in zip(*found))
        some = n > 0
        return pa.record_batch([pa.array(ids[some]), pa.array(n[some].astype(np.int64)), pa.array(marks[some])],
                               names=["id", "n_links", "mark"])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                out = links(batch.slice(i, 1).to_pylist()[0])
                if out is not None:
                    yield out
    return pairs.mapInArrow(run, COMPARED)


def near_vectors(vectors: DataFrame, stages: Stages, cosine: float = COSINE, interval: int = INTERVAL) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding): n_links, the number of other
    rows with a cosine of at least ``cosine``; component_id, the smallest vec_id that
    links lead to, itself included; and kept, whether that is its own.

    Vectors that are null, zero, or hold a null or a number that is not finite link
    with nothing. A shorter vector counts as filled up with zeros."""
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("vector", lambda x: x != 0))
    distinct = stages.materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
                                  .where("id is not null"), "vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    epsilon = float(np.sqrt(2 - 2 * cosine))
    axes = principal_dimensions(distinct, width, GRID_DIMENSIONS)
    if axes.shape[1] < GRID_DIMENSIONS:
        axes = np.pad(axes, ((0, 0), (0, GRID_DIMENSIONS - axes.shape[1])))
    packed = stages.materialize(intervals(distinct, axes, width, epsilon, interval), "intervals")
    found = stages.materialize(compare(close_intervals(packed, epsilon), width, np.float32 if single else np.float64, cosine), "compared")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("mark").alias("b")), stages)
    known = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select("vector", "id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (vectors.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of ``folder``."""
    return near_vectors(table(spark, folder, "embeddings"), Stages(spark))
