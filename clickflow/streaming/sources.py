"""Streaming readers of the ad-click topics.

On a cluster the topics are read with the Kafka source; the file source below
reads the same records landed as Parquet files, one micro-batch per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import AD_CLICK_LOG
from clickflow.sources.ad_clicks import BATCH_SECONDS, batch_of


def read_click_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Click records landed as Parquet files in ``folder`` (or as one file), with the declared schema.

    A stream takes a single file only if a pattern names it, so the path's last letter
    is written as a pattern that fits just itself.
    """
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(AD_CLICK_LOG).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")


def batches_between(records: DataFrame, first: int, end: int) -> DataFrame:
    """The records of the 5-second batches from ``first`` up to but not including ``end``.

    Arrival times are compared as they are stored, so that files can skip records outside unread.
    """
    low, high = (F.timestamp_seconds(F.lit(batch * BATCH_SECONDS)) for batch in (first, end))
    return records.where((F.col("arrival_time") >= low) & (F.col("arrival_time") < high))


def arrival_parts(records: DataFrame, parts: int) -> list[DataFrame]:
    """The records cut into ``parts`` contiguous spans of arrival time, each of whole 5-second batches."""
    batch = batch_of(F.col("arrival_time"))
    first, last = records.agg(F.min(batch), F.max(batch)).first()
    if first is None:
        return [records]
    cuts = [first + (last + 1 - first) * k // parts for k in range(parts + 1)]
    return [batches_between(records, low, high) for low, high in zip(cuts, cuts[1:])]


def read_click_topics(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Click records from Kafka, shaped like the landed files (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("arrival_time"),
                      F.col("value").cast("string").alias("line"))
