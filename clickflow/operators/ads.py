"""Ad-click operators on click tables: the ban loop, running totals, rankings, trends.

The ban loop is defined batch by batch: a click is kept unless its user was
banned in an earlier micro-batch, and after each batch a user whose kept clicks
on one ad in one day exceed the threshold is banned.  Before a ban none of a
user's clicks is dropped, so the ban batch is the first batch in which some
cumulative (date, ad) count of all the user's valid clicks exceeds the
threshold.  That closed form runs as one job over any span of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.scans import exclusive_prefix
from clickflow.sources.ad_clicks import BATCH_SECONDS

BAN_THRESHOLD = 100
TOP_ADS = 3
TREND_WATERMARK_MINUTES = 60
# Micro-batches per block of the prefix scans: one day of 5-second batches.
BATCHES_PER_BLOCK = 86400 // BATCH_SECONDS


def batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per user, day, ad and 5-second batch."""
    return clicks.groupBy("date", "user_id", "ad_id", "batch_id").agg(F.count(F.lit(1)).alias("click_count"))


def first_batch_over(counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """(user_id, ban_batch): the first batch in which a running (date, ad) count exceeds ``threshold``.

    ``counts`` holds clicks per batch as ``batch_counts`` gives them; several rows may count for one batch.
    """
    running = Window.partitionBy("user_id", "date", "ad_id").orderBy("batch_id") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("running", F.sum("click_count").over(running)).where(F.col("running") > threshold)
            .groupBy("user_id").agg(F.min("batch_id").alias("ban_batch")))


def over_threshold_counts(counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """(date, user_id, ad_id) whose clicks exceed ``threshold``, from clicks per batch."""
    return (counts.groupBy("date", "user_id", "ad_id").agg(F.sum("click_count").alias("clicks"))
            .where(F.col("clicks") > threshold).drop("clicks"))


def ban_batches(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """(user_id, ban_batch) over all ``clicks``.

    Clicks are first counted per batch, so the running-sum window sees at most one row
    per batch of a user's day on an ad, however hot the user.
    """
    return first_batch_over(batch_counts(clicks), threshold)


def kept_clicks(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks of users never banned, and of banned users up to their ban batch."""
    joined = clicks.join(bans.select("user_id", "ban_batch"), "user_id", "left")
    return (joined.where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch")))
            .select(*clicks.columns))


def drop_blacklisted(clicks: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Clicks of users absent from ``ban_list``, whatever the batch."""
    return clicks.join(ban_list.select("user_id"), "user_id", "left_anti").select(*clicks.columns)


def daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def over_threshold_users(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """(date, user, ad) whose clicks exceed ``threshold``, over all clicks."""
    return daily_user_ad_clicks(clicks).where(F.col("click_count") > threshold)


def running_ad_stats(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy("date", "province", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def province_ad_clicks(ad_stats: DataFrame) -> DataFrame:
    """Per (date, province, ad) sums of the per-city totals."""
    return (ad_stats.groupBy("date", "province", "ad_id")
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def province_top_ads(province_clicks: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """The n most clicked ads per (date, province), ties by smaller ad_id."""
    w = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (province_clicks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("date", "province", "ad_id", "click_count", "rank"))


def changed_top_ads(totals: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """The top ads of every (date, province) in which some total is marked as ``changed``.

    A group without clicks keeps one row with a zero count, which replaces what was stored for it.
    """
    group = Window.partitionBy("date", "province")
    per_ad = totals.groupBy("date", "province", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"),
                                                             F.bool_or("changed").alias("changed"))
    rank = F.row_number().over(group.orderBy(F.desc("click_count"), F.asc("ad_id")))
    return (per_ad.withColumns({"rank": rank, "changed": F.bool_or("changed").over(group)})
            .where(F.col("changed") & (F.col("rank") <= n) & ((F.col("click_count") > 0) | (F.col("rank") == 1)))
            .drop("changed"))


def minute_parts(minute: Column) -> list[Column]:
    """date, two-digit hour and two-digit minute of a minute timestamp (session zone UTC)."""
    return [F.to_date(minute).alias("date"), F.date_format(minute, "HH").alias("hour"),
            F.date_format(minute, "mm").alias("minute")]


def minute_ad_counts(clicks: DataFrame) -> DataFrame:
    """(minute, ad_id, click_count) with the minute as a timestamp."""
    return clicks.groupBy("minute", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def trend_rows(counts: DataFrame) -> DataFrame:
    return counts.select(*minute_parts(F.col("minute")), "ad_id", "click_count")


def ad_click_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per event minute and ad, all valid clicks (banned users included)."""
    return trend_rows(minute_ad_counts(clicks))


def latest_clicks(clicks: DataFrame) -> DataFrame:
    """(batch_id, latest_us): the latest click time of each batch in microseconds."""
    return clicks.groupBy("batch_id").agg(F.max(F.unix_micros("click_time")).alias("latest_us"))


def batch_watermarks(latest_per_batch: DataFrame, delay_minutes: int = TREND_WATERMARK_MINUTES) -> DataFrame:
    """(batch_id, watermark): latest click time of all earlier batches minus the delay.

    Takes one row per batch, as ``latest_clicks`` gives; the first batch of all has no watermark.
    """
    scanned = exclusive_prefix(latest_per_batch, "batch_id", "latest_us", "max", "earlier_us", BATCHES_PER_BLOCK)
    latest = F.timestamp_micros("earlier_us")
    return scanned.select(
        "batch_id", (latest - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("watermark"))


def on_time_clicks(clicks: DataFrame, marks: DataFrame) -> DataFrame:
    """Clicks whose minute ends after the watermark of their batch.

    ``marks`` has one row per batch; over a long backfill that is millions of
    rows, so the join strategy is left to AQE.
    """
    minute_end = F.col("minute") + F.expr("INTERVAL 1 MINUTE")
    return (clicks.join(marks, "batch_id")
            .where(F.col("watermark").isNull() | (minute_end > F.col("watermark")))
            .select(*clicks.columns))


def watermarked_clicks(clicks: DataFrame, delay_minutes: int = TREND_WATERMARK_MINUTES) -> DataFrame:
    """Clicks not behind the watermark of their batch (the first batch has none)."""
    return on_time_clicks(clicks, batch_watermarks(latest_clicks(clicks), delay_minutes))


def ad_click_trend_watermarked(clicks: DataFrame,
                               delay_minutes: int = TREND_WATERMARK_MINUTES) -> DataFrame:
    return ad_click_trend(watermarked_clicks(clicks, delay_minutes))


def last_hour_clicks(clicks: DataFrame, as_of, window_minutes: int = 60) -> DataFrame:
    """Clicks whose minute lies in the ``window_minutes`` before ``as_of`` and that arrived by then."""
    as_of_col = F.lit(as_of).cast("timestamp")
    start = as_of_col - F.expr(f"INTERVAL {window_minutes} MINUTES")
    return clicks.where((F.col("arrival_time") < as_of_col) & (F.col("minute") >= start)
                        & (F.col("minute") < as_of_col))


def banned_before_batch(batches: DataFrame, bans: DataFrame) -> DataFrame:
    """(batch_id, banned_users): users whose ban_batch is smaller than each batch_id."""
    events = (batches.select("batch_id").distinct().withColumn("new_bans", F.lit(0))
              .unionByName(bans.groupBy(F.col("ban_batch").alias("batch_id"))
                           .agg(F.count(F.lit(1)).alias("new_bans")))
              .groupBy("batch_id").agg(F.sum("new_bans").alias("new_bans")))
    scanned = exclusive_prefix(events, "batch_id", "new_bans", "sum", "banned_users", BATCHES_PER_BLOCK)
    return (scanned.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
            .select("batch_id", F.col("banned_users").cast("bigint").alias("banned_users")))
