"""Session-length statistics of a cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.buckets import STEP_BUCKETS, VISIT_BUCKETS, bucket_flags, half_up_share

VISIT_SHARE_COLUMNS = ["visit_" + b[0] for b in VISIT_BUCKETS]
STEP_SHARE_COLUMNS = ["step_" + b[0] for b in STEP_BUCKETS]
AGGR_STAT_COLUMNS = ["task_id", "session_count"] + VISIT_SHARE_COLUMNS + STEP_SHARE_COLUMNS


def _histogram(cohort: DataFrame, column: str, buckets) -> DataFrame:
    counts = cohort.agg(*bucket_flags(F.col(column), buckets, ""))
    return counts.unpivot([], [b[0] for b in buckets], "bucket", "session_count")


def visit_length_histogram(cohort: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket; all nine buckets, 0 where empty."""
    return _histogram(cohort, "visit_length", VISIT_BUCKETS)


def step_length_histogram(cohort: DataFrame) -> DataFrame:
    """Sessions per step-length bucket; all six buckets, 0 where empty."""
    return _histogram(cohort, "step_length", STEP_BUCKETS)


def bucket_counts() -> list[Column]:
    """Aggregates: the number of sessions, in all and in each bucket."""
    return [F.count(F.lit(1)).alias("session_count"),
            *bucket_flags(F.col("visit_length"), VISIT_BUCKETS, "visit_"),
            *bucket_flags(F.col("step_length"), STEP_BUCKETS, "step_")]


def share_columns() -> list[Column]:
    """The half-up rounded share of every bucket, from the columns of ``bucket_counts``."""
    return [half_up_share(f"`{c}`", "session_count").alias(c) for c in VISIT_SHARE_COLUMNS + STEP_SHARE_COLUMNS]


def session_aggr_stat(cohort: DataFrame, task_id: int) -> DataFrame:
    """One row: cohort size and the half-up rounded share of every bucket.

    A single global aggregation with partial aggregation per task; an empty
    cohort gives a row of zeros.
    """
    return cohort.agg(*bucket_counts()).select(F.lit(task_id).cast("bigint").alias("task_id"), "session_count", *share_columns())
