"""Hour-stratified session sampling with exact quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUDGET = 100
DEFAULT_SEED = "clickflow"


def sessions_per_hour(cohort: DataFrame) -> DataFrame:
    """Cohort sessions per (date, hour) of their start time."""
    return (cohort.groupBy(F.to_date("start_time").alias("date"),
                           F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("session_count")))


def hourly_sample_quotas(per_hour: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Split ``budget`` evenly over days, then over hours by their share of the day.

    quota = min(hour_count, floor(hour_count / day_count * per_day)) in double
    precision, remainders not redistributed.  ``per_hour`` holds at most 24 rows
    per calendar day, so the day totals are windows over a calendar-bounded table.
    """
    all_rows = Window.partitionBy()
    day = Window.partitionBy("date")
    days = F.size(F.collect_set("date").over(all_rows))
    per_day = F.floor(F.lit(budget) / days)
    day_count = F.sum("session_count").over(day)
    hour_count = F.col("session_count")
    raw_quota = F.floor((hour_count.cast("double") / day_count) * per_day)
    return per_hour.select(
        "date", "hour", hour_count.alias("hour_count"),
        F.least(hour_count, raw_quota).cast("bigint").alias("quota"))


def draw_key(seed: str):
    """A seeded pseudo-random order of sessions: md5 of ``seed:session_id``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def stratified_session_sample(cohort: DataFrame, quotas: DataFrame, task_id: int,
                              budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> DataFrame:
    """Exactly ``quota`` sessions per start hour, uniformly without replacement.

    Sessions are ranked within their hour by a seeded hash, so every quota-sized
    subset is equally likely and a seed always gives the same sample.  No quota
    exceeds the budget, so ``rank <= budget`` is applied first; Spark turns it into
    a partial WindowGroupLimit that keeps a skewed hour from reaching one task
    whole.  The quota table is bounded by calendar hours and is broadcast.
    """
    hour_window = Window.partitionBy("date", "hour").orderBy("draw", "session_id")
    ranked = (cohort.select("session_id", "start_time", "search_keywords", "click_category_ids",
                            F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"),
                            draw_key(seed).alias("draw"))
              .withColumn("pick", F.row_number().over(hour_window))
              .where(F.col("pick") <= budget))
    picked = ranked.join(F.broadcast(quotas.select("date", "hour", "quota")), ["date", "hour"])
    return picked.where(F.col("pick") <= F.col("quota")).select(
        F.lit(task_id).cast("bigint").alias("task_id"), "session_id", "start_time",
        "search_keywords", "click_category_ids")
