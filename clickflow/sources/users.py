"""The user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame


def scan_users(raw: DataFrame) -> DataFrame:
    """One row per user_id.  Rows sharing a user_id are identical load copies."""
    return raw.dropDuplicates(["user_id"])
