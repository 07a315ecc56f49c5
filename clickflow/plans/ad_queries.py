"""Ad-click queries on the click log under ``base_dir``, in closed batch form.

Each function takes ``(spark, base_dir)`` plus keyword parameters and returns a
lazy DataFrame equal to what the streaming job leaves after consuming the whole
log, batch by batch (see ``clickflow.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import use_utc
from clickflow.operators import ads
from clickflow.operators import approx
from clickflow.schemas import CLICK_IDENTITY
from clickflow.sources import ad_clicks as source
from clickflow.sources.tables import read_table

BAN_THRESHOLD = ads.BAN_THRESHOLD
# The moment, in UTC, that the last-hour trend looks back from unless told otherwise.
TREND_MOMENT = "2026-03-16 20:00:00"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "ad_click_log")


def parse_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return source.parse_ad_clicks(_records(spark, base_dir))


def ad_click_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return source.ad_click_rejects(_records(spark, base_dir))


def dynamic_blacklist(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.ban_batches(parse_ad_clicks(spark, base_dir), threshold)


def kept_ad_clicks(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    clicks = parse_ad_clicks(spark, base_dir)
    return ads.kept_clicks(clicks, ads.ban_batches(clicks, threshold))


def drop_blacklisted(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    clicks = parse_ad_clicks(spark, base_dir)
    return ads.drop_blacklisted(clicks, ads.ban_batches(clicks, threshold))


def daily_user_ad_clicks(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.daily_user_ad_clicks(kept_ad_clicks(spark, base_dir, threshold))


def over_threshold_users(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.over_threshold_users(parse_ad_clicks(spark, base_dir), threshold)


def running_ad_stats(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.running_ad_stats(kept_ad_clicks(spark, base_dir, threshold))


def province_ad_clicks(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.province_ad_clicks(running_ad_stats(spark, base_dir, threshold))


def province_top_ads(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return ads.province_top_ads(province_ad_clicks(spark, base_dir, threshold))


def ad_click_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.ad_click_trend(parse_ad_clicks(spark, base_dir))


def ad_click_trend_watermarked(spark: SparkSession, base_dir: str,
                               delay_minutes: int = ads.TREND_WATERMARK_MINUTES) -> DataFrame:
    return ads.ad_click_trend_watermarked(parse_ad_clicks(spark, base_dir), delay_minutes)


def last_hour_trend(spark: SparkSession, base_dir: str, as_of=TREND_MOMENT) -> DataFrame:
    """The trend of the hour before ``as_of`` (UTC), from the clicks that had arrived by then.

    Only records of that hour are compared for repeated deliveries.
    """
    arrived = _records(spark, base_dir).where(F.col("arrival_time") < F.lit(as_of).cast("timestamp"))
    recent = ads.last_hour_clicks(source.parse_ad_click_records(arrived), as_of)
    return ads.ad_click_trend(recent.dropDuplicates(CLICK_IDENTITY))


def blacklist_snapshot(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    clicks = parse_ad_clicks(spark, base_dir)
    return ads.banned_before_batch(clicks, ads.ban_batches(clicks, threshold))


def approx_daily_ad_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_ad_reach(parse_ad_clicks(spark, base_dir))
