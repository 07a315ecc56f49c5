"""Connected components of a graph of long ids, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """The frame written to the checkpoint folder, so that lost executors don't take it along.

    The folder is `spark.checkpoint.dir`; a session without one uses a folder of its warehouse.
    """
    spark: SparkSession = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
    return frame.checkpoint()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For every linked id (`node`) the smallest id that links lead to (`component`).

    Each step points every neighbour of a node to the smallest one around it, first for the larger
    neighbours, then for the smaller; the graph ends as stars around the smallest ids. Steps grow
    with the logarithm of the longest chain.
    """
    edges = saved(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct()
    )
    # A few ten thousand links to a task: small graphs would else spend their time on empty files.
    tasks = 1 + edges.count() // 50_000
    state = None
    while True:
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks)
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(
            large.join(small, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
