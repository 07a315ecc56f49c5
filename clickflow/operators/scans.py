"""Exclusive prefix aggregates over an ordered key, without a single-task window.

A window ordered over a whole table runs in one task.  Here the key is cut into
blocks: the prefix inside a block is a window partitioned by block, and the
prefix over blocks is a window over one row per block, a table far smaller
than the input.  Used for per-batch running maxima and counts of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
         "max": (F.max, lambda a, b: F.greatest(a, b))}


def exclusive_prefix(df: DataFrame, key: str, value: str, how: str, out: str,
                     block_size: int) -> DataFrame:
    """Add ``out`` = aggregate of ``value`` over rows with a smaller ``key``.

    ``df`` holds one row per key.  ``how`` is ``"sum"`` (0 when nothing precedes)
    or ``"max"`` (null when nothing precedes).
    """
    agg, combine = _AGGS[how]
    before = Window.unboundedPreceding
    blocked = df.withColumn("_block", F.floor(F.col(key) / F.lit(block_size)))
    in_block = Window.partitionBy("_block").orderBy(key).rowsBetween(before, -1)
    within = blocked.withColumn("_within", agg(value).over(in_block))
    totals = blocked.groupBy("_block").agg(agg(value).alias("_total"))
    over_blocks = Window.orderBy("_block").rowsBetween(before, -1)
    block_prefix = totals.select("_block", agg("_total").over(over_blocks).alias("_earlier"))
    joined = within.join(block_prefix, "_block")
    result = combine(F.col("_earlier"), F.col("_within"))
    return joined.withColumn(out, result).drop("_block", "_within", "_earlier")
