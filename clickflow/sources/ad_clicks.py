"""Ad-click records: line parsing, rejects with reasons, record identity and micro-batch.

A record is one message of an ad-click topic, identified by (topic,
kafka_partition, kafka_offset); repeated deliveries of one identity are copies
and count once.  Its line is ``timestamp,province,city,user_id,ad_id`` with the
click time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.parsing import INTEGER_SHAPE
from clickflow.schemas import CLICK_IDENTITY

# Seconds of arrival time per micro-batch of the click stream.
BATCH_SECONDS = 5

RAW_CLICK_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrival_time", "line"]
CLICK_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrival_time", "batch_id",
                 "click_time", "date", "minute", "province", "city", "user_id", "ad_id"]


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _is_long(text: Column) -> Column:
    return text.rlike(INTEGER_SHAPE) & text.try_cast("bigint").isNotNull()


def click_reject_reason() -> Column:
    """First failing check of a record's line: null, fields, number, text; null when valid.

    Expects the split line as column ``_fields`` (see ``click_stage``).
    """
    return (F.when(F.col("line").isNull(), F.lit("null"))
            .when(F.size(F.col("_fields")) != 5, F.lit("fields"))
            .when(~(_is_long(_field(0)) & _is_long(_field(3)) & _is_long(_field(4))), F.lit("number"))
            .when((_field(1) == "") | (_field(2) == ""), F.lit("text")))


def click_stage(records: DataFrame) -> DataFrame:
    """Records with the line split once (``_fields``) and their ``reason``.

    The one-element ``inline`` keeps a later filter on ``reason`` from being
    pushed below it, which would split the line again for every check.
    """
    split = records.select(*RAW_CLICK_COLUMNS, F.split(F.col("line"), ",", -1).alias("_fields"))
    fields = [F.col(c) for c in split.columns] + [click_reject_reason().alias("reason")]
    return split.select(F.inline(F.array(F.struct(*fields))))


def batch_of(arrival: Column, seconds: int = BATCH_SECONDS) -> Column:
    """The micro-batch of an arrival time: floor(epoch seconds / seconds), in integer math."""
    width = seconds * 1_000_000
    micros = F.unix_micros(arrival)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


def read_lines(staged: DataFrame) -> DataFrame:
    """Records of ``click_stage`` with the typed fields of their line in its place; rejects keep the line instead."""
    valid = F.col("reason").isNull()
    fields = {
        "click_time": F.timestamp_micros(F.try_multiply(_field(0).cast("bigint"), F.lit(1000))),
        "province": _field(1),
        "city": _field(2),
        "user_id": _field(3).cast("bigint"),
        "ad_id": _field(4).cast("bigint"),
    }
    return staged.select("topic", "kafka_partition", "kafka_offset", "arrival_time", "reason",
                         F.when(~valid, F.col("line")).alias("line"),
                         *[F.when(valid, field).alias(name) for name, field in fields.items()])


def valid_clicks(read: DataFrame) -> DataFrame:
    """Typed clicks of the valid rows of ``read_lines`` output."""
    periods = {"batch_id": batch_of(F.col("arrival_time")), "date": F.to_date("click_time"),
               "minute": F.date_trunc("minute", "click_time")}
    return read.where(F.col("reason").isNull()).withColumns(periods).select(*CLICK_COLUMNS)


def typed_clicks(staged: DataFrame) -> DataFrame:
    """Typed clicks of the valid rows of ``click_stage`` output."""
    return valid_clicks(read_lines(staged))


def parse_ad_click_records(records: DataFrame) -> DataFrame:
    """Typed clicks of the valid records, without removing repeated deliveries."""
    return typed_clicks(click_stage(records))


def parse_ad_clicks(records: DataFrame) -> DataFrame:
    """One typed click per record identity whose line is valid.

    Copies of one identity are identical, so validity is filtered before the
    de-duplication shuffle, which then moves only valid records.
    """
    return parse_ad_click_records(records).dropDuplicates(CLICK_IDENTITY)


def ad_click_rejects(records: DataFrame) -> DataFrame:
    """One row per record identity whose line is invalid, with the failing check as ``reason``."""
    return (click_stage(records).where(F.col("reason").isNotNull())
            .select(*RAW_CLICK_COLUMNS, "reason").dropDuplicates(CLICK_IDENTITY))
