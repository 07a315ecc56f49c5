"""Queries answered by running the ad-click job over the click log under ``base_dir``.

The streaming queries consume the log as a file stream with a checkpoint and
return a sink table once everything landed so far is consumed.  The sink
queries apply the log as a few consecutive epochs, so that later ones merge into
what earlier ones stored; the job processes each exactly as the sequence of its
5-second batches.  Every query keeps only the tables it returns.  Job state goes to
a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.config import new_run_dir
from clickflow.operators.ads import BAN_THRESHOLD
from clickflow.sources.tables import read_table, table_path
from clickflow.streaming.ad_click_job import OUTPUTS, AdClickJob
from clickflow.streaming.fixed_bans import run_fixed_ban_totals
from clickflow.streaming.last_hour import LastHourTrendJob
from clickflow.streaming.sources import arrival_parts

BACKFILL_EPOCHS = 3


def streamed_job(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD,
                 outputs: tuple[str, ...] = OUTPUTS) -> AdClickJob:
    """Run the streaming job over the landed click log until it is consumed."""
    run = new_run_dir(spark, "ad-click-stream")
    job = AdClickJob(spark, f"{run}/tables", threshold, outputs)
    job.run_files(table_path(base_dir, "ad_click_log"), f"{run}/checkpoint")
    return job


def backfilled_job(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD,
                   outputs: tuple[str, ...] = OUTPUTS, epochs: int = BACKFILL_EPOCHS) -> AdClickJob:
    """Apply the click log as a few epochs of the job, each a span of arrival time."""
    job = AdClickJob(spark, f"{new_run_dir(spark, 'ad-click-backfill')}/tables", threshold, outputs)
    for epoch, part in enumerate(arrival_parts(read_table(spark, base_dir, "ad_click_log"), epochs)):
        job.process_batch(part, epoch)
    return job


def ad_click_analysis(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """The whole job with all of its tables."""
    return streamed_job(spark, base_dir, threshold).ad_stat()


def running_ad_stats(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return streamed_job(spark, base_dir, threshold, ("ad_stat",)).ad_stat()


def running_province_top_ads(spark: SparkSession, base_dir: str,
                             threshold: int = BAN_THRESHOLD) -> DataFrame:
    return streamed_job(spark, base_dir, threshold, ("ad_province_top3",)).ad_province_top3()


def ad_click_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return streamed_job(spark, base_dir, outputs=("ad_click_trend",)).ad_click_trend()


def ad_click_trend_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    return streamed_job(spark, base_dir, outputs=("ad_click_trend_watermarked",)).ad_click_trend_watermarked()


def last_hour_trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-hour trend at every 10-second refresh from the first arrival to the last."""
    run = new_run_dir(spark, "last-hour-trend")
    job = LastHourTrendJob(spark, f"{run}/tables")
    job.run_files(table_path(base_dir, "ad_click_log"), f"{run}/checkpoint")
    return job.series()


def ingest_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return streamed_job(spark, base_dir, outputs=()).clicks()


def ad_click_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return streamed_job(spark, base_dir, outputs=("batch_records",)).batch_records()


def dynamic_blacklist(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_blacklist",)).ad_blacklist()


def daily_user_ad_clicks(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_user_click_count",)).ad_user_click_count()


def upsert_replace(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_stat",)).ad_stat()


def upsert_add(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_user_click_count",)).ad_user_click_count()


def replace_groups(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_province_top3",)).ad_province_top3().drop("rank")


def append_blacklist(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return backfilled_job(spark, base_dir, threshold, ("ad_blacklist",)).ad_blacklist()


def fixed_ban_ad_stats(spark: SparkSession, base_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Running totals with the ban list fixed up front: the final list of the ban loop."""
    bans = dynamic_blacklist(spark, base_dir, threshold)
    run = new_run_dir(spark, "ad-click-fixed-bans")
    return run_fixed_ban_totals(spark, table_path(base_dir, "ad_click_log"), bans, f"{run}/tables", f"{run}/checkpoint")
