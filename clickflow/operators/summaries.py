"""Daily summaries of sessions and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.buckets import half_up_share

TOP_KEYWORDS = 10


def daily_session_summary(sessions: DataFrame) -> DataFrame:
    """Per start date: sessions, distinct users, mean visit and step length, bounce share.

    Means and the bounce share (sessions of one action) are rounded half up to two
    places in integer arithmetic, so they are exact.
    """
    daily = sessions.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.sum("visit_length").alias("visit_seconds"),
        F.sum("step_length").alias("steps"),
        F.count_if(F.col("step_length") == 1).alias("bounces"))
    return daily.select(
        "date", "session_count", "user_count",
        (F.expr("((200 * visit_seconds + session_count) div (2 * session_count)) / 100D"))
        .alias("avg_visit_length"),
        (F.expr("((200 * steps + session_count) div (2 * session_count)) / 100D")).alias("avg_step_length"),
        half_up_share("bounces", "session_count").alias("bounce_rate"))


def top_search_keywords(actions: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """The n most searched keywords per log date, ties by keyword (code point order)."""
    counts = (actions.where(F.col("search_keyword").isNotNull())
              .groupBy("date", F.col("search_keyword").alias("keyword"))
              .agg(F.count(F.lit(1)).alias("search_count")))
    w = Window.partitionBy("date").orderBy(F.desc("search_count"), F.asc("keyword"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
