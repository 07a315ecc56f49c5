"""Groups of users who behave alike, learnt from what their profiles count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("session_count", "click_count", "order_count", "payment_count", "ad_click_count")
SEGMENTS = 5


def user_segments(profiles: DataFrame, segments: int = SEGMENTS, starts: int = 8) -> DataFrame:
    """(user_id, segment): each user's segment, a number from 1 to ``segments``.

    Counts are compared as standardised logarithms, so a monitoring account doesn't outweigh everybody else.
    K-means learns from the distinct combinations of counts, weighted by their users, and keeps the best of
    ``starts`` random starts.  Where there are no more combinations than segments, each is its own.
    ``profiles`` is read several times and should be stored.
    """
    logs = {name: F.log1p(name) for name in COUNTS}
    combinations = profiles.groupBy(*COUNTS).agg(F.count(F.lit(1)).cast("double").alias("users"))
    few = combinations.select(*COUNTS).orderBy(*COUNTS).take(segments + 1)
    if len(few) <= segments:
        schema = ", ".join(f"{name} long" for name in COUNTS) + ", segment int"
        numbered = profiles.sparkSession.createDataFrame([(*row, k) for k, row in enumerate(few, 1)], schema)
        return profiles.join(F.broadcast(numbered), list(COUNTS)).select("user_id", "segment")
    of = profiles.agg(*[f(column).alias(f"{f.__name__}_{name}") for name, column in logs.items() for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    scaled = {
        f"scaled_{name}": (column - of[f"avg_{name}"]) / of[f"stddev_pop_{name}"] if of[f"min_{name}"] < of[f"max_{name}"] else F.lit(0.0)
        for name, column in logs.items()
    }
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    # K-means passes over its points hundreds of times, so small tables are few tasks.
    tasks = 1 + combinations.count() // 50_000
    points = assembler.transform(combinations.withColumns(scaled)).select("features", "users").coalesce(tasks).persist()
    try:
        models = [KMeans(k=segments, seed=seed, maxIter=50, weightCol="users").fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(assembler.transform(profiles.withColumns(scaled))).select("user_id", (F.col("prediction") + 1).alias("segment"))
