"""Days on which a listener's habits changed lastingly.

A listener's days are cut into stretches within which they play about equally much. A
cut must explain more of the variation than it costs, so single busy or quiet days do not
count. Plays are counted per day in Spark; a task then sees one number for each day of a
listener, however much was played.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 7
COST_OF_CUT = 3.0
CHANGES = "array<struct<changed_on: int, plays_before: double, plays_after: double>>"


def stretches(x: np.ndarray, shortest: int = SHORTEST, cost: float = COST_OF_CUT) -> list[int]:
    """Where the best division of ``x`` into stretches of at least ``shortest`` values
    begins a new stretch. Best is the least sum of squared distances from the stretches'
    means, plus ``cost`` * ln(n) * variance for each cut; of equal divisions, that with
    the fewest and then the earliest cuts."""
    n = len(x)
    if n < 2 * shortest:
        return []
    x = x - x.mean()
    total, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    penalty, equal = cost * np.log(n) * squares[-1] / n, 1e-10 * (1 + squares[-1])
    # Best division of the values from i on: its sum, its cuts and where its first stretch ends.
    best, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    best[n], cuts[n] = -penalty, -1
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        sums = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i) + penalty + best[ends]
        least = ends[sums <= sums.min() + equal]
        end[i] = least[np.argmin(cuts[least])]
        best[i], cuts[i] = sums[end[i] - i - shortest], cuts[end[i]] + 1
    out, i = [], int(end[0])
    while i < n:
        out.append(i)
        i = int(end[i])
    return out


def changes_of(days: pa.Array, plays: pa.Array) -> pa.Array:
    """The changes in each listener's plays, given for the ascending days that have any."""
    out = []
    for day, count in zip(days, plays):
        day, count = np.array(day.as_py()), np.array(count.as_py(), float)
        daily = np.zeros(day[-1] - day[0] + 1)
        daily[day - day[0]] = count
        edges = [0, *stretches(np.log1p(daily)), len(daily)]
        means = [float(daily[a:b].mean()) for a, b in zip(edges, edges[1:])]
        out.append([{"changed_on": int(day[0]) + at, "plays_before": before, "plays_after": after}
                    for at, before, after in zip(edges[1:-1], means, means[1:])])
    return pa.array(out, pa.list_(pa.struct([("changed_on", pa.int32()), ("plays_before", pa.float64()), ("plays_after", pa.float64())])))


def listening_changes(history: DataFrame) -> DataFrame:
    """One row for each lasting change: account_id, changed_on (the first day of the new
    habit) and the mean plays per day of the stretches before and after it. Days without
    plays between a listener's first and last count as zero. Listeners with under two
    weeks of days, or with steady habits, have no row."""
    daily = history.groupBy("account_id", "played_at_date_utc").agg(F.count(F.lit(1)).alias("plays"))
    series = daily.groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct(
        F.unix_date("played_at_date_utc").alias("day"), "plays"))).alias("days"))
    return (series.where(F.col("days")[F.size("days") - 1]["day"] - F.col("days")[0]["day"] >= 2 * SHORTEST - 1)
            .select("account_id", F.inline(F.arrow_udf(changes_of, CHANGES)("days.day", "days.plays")))
            .withColumn("changed_on", F.date_from_unix_date("changed_on")))
