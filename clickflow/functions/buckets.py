"""Visit-length and step-length buckets of the session statistics.

Bounds are inclusive.  The labels are the established report names; two read
oddly: ``1s_3s`` also holds 0 seconds, and 30 seconds falls in ``10s_30s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit-length buckets in seconds: (label, lowest, highest); None means no upper bound.
VISIT_BUCKETS = [
    ("1s_3s", 0, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step-length buckets in actions per session: (label, lowest, highest).
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    cond = value >= low
    return cond if high is None else cond & (value <= high)


def bucket_flags(value: Column, buckets, prefix: str) -> list[Column]:
    """One ``count_if`` per bucket, named ``prefix + label``."""
    return [F.count_if(in_bucket(value, lo, hi)).alias(prefix + label) for label, lo, hi in buckets]


def half_up_share(count_col: str, total_col: str) -> Column:
    """count / total rounded half up to two places, in exact integer arithmetic.

    ``floor(100 c / n + 1/2) = (200 c + n) div (2 n)``, with n at least 1 so that
    an empty cohort gives 0.0.
    """
    n = f"greatest({total_col}, 1)"
    return F.expr(f"((200 * {count_col} + {n}) div (2 * {n})) / 100D")
