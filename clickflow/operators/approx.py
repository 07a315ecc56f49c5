"""Approximate distinct counts and percentiles with mergeable sketches.

HyperLogLog and quantile summaries aggregate partially on every task and
merge after the shuffle, so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the buckets of a distinct-count sketch: a standard error below 1%.
DISTINCT_BUCKETS = 14
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list, column: str, out: str, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Distinct ``column`` values per group, from one sketch per group in one pass.

    The sketch lists the values of a small group and turns to hashed buckets as it grows.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, buckets))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(out))


def approx_daily_ad_reach(clicks: DataFrame) -> DataFrame:
    """Estimated distinct users per (date, ad)."""
    return distinct_estimate(clicks, ["date", "ad_id"], "user_id", "reach_estimate")


def approx_hourly_active_users(actions: DataFrame) -> DataFrame:
    """Estimated distinct users per (date, hour) of action time."""
    hours = actions.select(F.to_date("action_time").alias("date"), F.hour("action_time").alias("hour"),
                           "user_id")
    return distinct_estimate(hours, ["date", "hour"], "user_id", "users_estimate")


def approx_visit_length_percentiles(sessions: DataFrame, percentiles=PERCENTILES,
                                    accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Visit-length percentiles; the rank error is at most n / accuracy."""
    estimate = sessions.agg(F.percentile_approx("visit_length", list(percentiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in percentiles]).alias("percentile"),
                         F.col("v").alias("visit_length"))
    return estimate.select(F.inline(pairs)).select(
        F.col("percentile").cast("double"), F.col("visit_length").cast("bigint"))
