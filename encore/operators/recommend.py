"""Artists that a listener has not heard yet, from listeners with similar taste.

Listeners are clustered by the artists they heard into some dozen taste groups, where a rarely
heard artist says more than one everybody knows. Each listener then belongs to every
group by how near its centre is, and each artist by who listens to it. An artist is
recommended by how well both agree.

Scoring every artist for every listener would be a cross join. Instead each listener
looks at the best artists of a few groups and of everybody, just as many as are sure to
hold enough unheard ones: their number of heard artists and the number to recommend.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import Stages

GROUPS, NEAR_GROUPS, FEATURES = 64, 4, 1 << 16
# How much more the nearest groups count than the others.
SHARPNESS = 4


def summed(rows: DataFrame, key: str, values: Column) -> DataFrame:
    """Arrays of equal length added up by ``key``, as column ``v``."""
    return (rows.select(key, array_to_vector(values).alias("v")).groupBy(key)
            .agg(Summarizer.sum(F.col("v")).alias("v")).select(key, vector_to_array("v").alias("v")))


def taste_groups(pairs: DataFrame, groups: int, seed: int) -> DataFrame:
    """The group (0 to ``groups`` - 1) whose centre is nearest to each listener."""
    heard = pairs.groupBy("account_id").agg(F.collect_set(F.pmod(F.xxhash64("artist_id"), F.lit(FEATURES)).cast("string")).alias("heard"))
    model = Pipeline(stages=[
        HashingTF(inputCol="heard", outputCol="counts", numFeatures=FEATURES, binary=True), IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=groups, distanceMeasure="cosine", maxIter=15, seed=seed, predictionCol="taste")]).fit(heard)
    return model.transform(heard).select("account_id", "taste")


def recommended_artists(listening: DataFrame, stages: Stages, n: int = 10, groups: int = GROUPS, seed: int = 11) -> DataFrame:
    """``n`` artists for each listener of ``listening`` (account_id, artist_id) that they have
    not heard, best first: account_id, rank, artist_id. Fewer only if there are fewer.
    Rows without one of the ids are left out; how often a pair occurs does not matter."""
    pairs = stages.materialize(listening.select("account_id", "artist_id").dropna().distinct(), "listening")
    if pairs.isEmpty():
        return pairs.select("account_id", F.lit(0).alias("rank"), "artist_id")
    heard = stages.materialize(pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_heard")), "heard")
    artists = pairs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    weight = F.log(F.lit(heard.count() + 1.0) / F.col("listeners"))
    # Each listener's artists as a vector of length one.
    weighted = pairs.join(artists, "artist_id").withColumn("w", weight)
    norms = weighted.groupBy("account_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    weighted = stages.materialize(weighted.join(norms, "account_id").select("account_id", "artist_id", (F.col("w") / F.col("norm")).alias("w")), "weighted")

    def one_group(value: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.when(g == F.col("taste"), value).otherwise(0.0))
    centres = stages.materialize(summed(weighted.join(taste_groups(pairs, groups, seed), "account_id"), "artist_id", one_group(F.col("w"))), "centres")
    # One row with the squared length of every centre, or 1 for a group without listeners.
    lengths = centres.select(array_to_vector(F.transform("v", lambda x: x * x)).alias("v")).agg(vector_to_array(Summarizer.sum(F.col("v")))).first()[0]
    lengths = F.array(*[F.lit(x ** 0.5 or 1.0) for x in lengths])
    nearness = summed(weighted.join(centres, "artist_id"), "account_id", F.transform("v", lambda x: x * F.col("w")))
    powers = F.transform(F.zip_with("v", lengths, lambda x, size: F.greatest(x / size, F.lit(0.0))), lambda x: F.pow(x, F.lit(SHARPNESS)))
    total = F.aggregate("m", F.lit(1e-12), lambda a, x: a + x)
    listeners = stages.materialize(nearness.select("account_id", powers.alias("m")).select(
        "account_id", F.transform("m", lambda x: x / total).alias("m")), "listeners")
    profiles = stages.materialize(summed(pairs.join(listeners, "account_id"), "artist_id", F.col("m")), "profiles")
    sizes = profiles.select(array_to_vector("v").alias("v")).agg(vector_to_array(Summarizer.sum(F.col("v")))).first()[0]
    profiles = profiles.select("artist_id", F.zip_with("v", F.array(*[F.lit(x or 1.0) for x in sizes]), lambda x, size: x / size).alias("v"))

    # Lists of artists, best first: one for each group, and number -1 for everybody.
    everybody = artists.select(F.lit(-1).alias("taste"), "artist_id", F.col("listeners").cast("double").alias("value"))
    listed = profiles.select("artist_id", F.posexplode("v").alias("taste", "value")).where("value > 0").select("taste", "artist_id", "value")
    best = Window.partitionBy("taste").orderBy(F.desc("value"), "artist_id")
    lists = listed.union(everybody).select("taste", "artist_id", F.row_number().over(best).alias("place"))
    nearest = F.slice(F.reverse(F.array_sort(F.transform("m", lambda x, g: F.struct(x.alias("m"), g.alias("taste"))))), 1, min(NEAR_GROUPS, groups))
    wanted = (listeners.join(heard, "account_id")
              .select("account_id", "n_heard", F.explode(F.concat(F.transform(nearest, lambda x: x["taste"]), F.array(F.lit(-1)))).alias("taste"))
              .select("account_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("n_heard") + n).cast("int"))).alias("place")))
    unheard = (wanted.join(lists, ["taste", "place"]).select("account_id", "artist_id").distinct()
               .join(pairs, ["account_id", "artist_id"], "left_anti"))
    score = F.aggregate(F.zip_with("m", "v", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    order = Window.partitionBy("account_id").orderBy(F.desc("score"), "artist_id")
    return (unheard.join(listeners, "account_id").join(profiles, "artist_id").select("account_id", "artist_id", score.alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("account_id", "rank", "artist_id"))
