"""Page-flow conversion of a cohort's actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_transitions(actions: DataFrame) -> DataFrame:
    """(session_id, page_id, next_page): each action and the page its session showed next.

    Actions are ordered by time within the session, ties by page_id; a session
    holds a bounded number of actions, so the window partitions stay small.
    """
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    return actions.select("session_id", "page_id", F.lead("page_id").over(w).alias("next_page"))


def page_flow_conversion(actions: DataFrame, flow: list[int]) -> DataFrame:
    """One row per adjacent pair (a, b) of ``flow``: how often a visit of a went straight to b.

    pair_count counts the a-then-b transitions within sessions, base_count the
    visits of page a, and conversion_rate is their ratio (0 when a has no visits).
    """
    schema = ("step int, from_page bigint, to_page bigint, pair_count bigint, "
              "base_count bigint, conversion_rate double")
    spark = actions.sparkSession
    if len(flow) < 2:
        return spark.createDataFrame([], schema)
    pairs = spark.createDataFrame([(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))],
                                  "step int, from_page bigint, to_page bigint")
    moves = page_transitions(actions)
    pair_counts = (moves.join(F.broadcast(pairs), (moves.page_id == pairs.from_page)
                              & (moves.next_page == pairs.to_page))
                   .groupBy("step").agg(F.count(F.lit(1)).alias("pair_count")))
    visits = (actions.where(F.col("page_id").isin([int(p) for p in flow[:-1]]))
              .groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("base_count")))
    counted = (pairs.join(pair_counts, "step", "left").join(visits, "from_page", "left")
               .select("step", "from_page", "to_page",
                       F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint").alias("pair_count"),
                       F.coalesce(F.col("base_count"), F.lit(0)).cast("bigint").alias("base_count")))
    rate = F.when(F.col("base_count") > 0,
                  F.round(F.col("pair_count") / F.col("base_count"), 4)).otherwise(F.lit(0.0))
    return counted.select("step", "from_page", "to_page", "pair_count", "base_count",
                          rate.alias("conversion_rate"))
