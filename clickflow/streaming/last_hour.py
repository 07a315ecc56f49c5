"""The last-hour ad trend kept current: a full set of rows at every 10-second refresh.

At a refresh moment the trend counts, per minute and ad, the clicks of the sixty minutes before that had
arrived by then.  So a click enters at the first moment after both its arrival and the start of its minute, and
leaves once its minute is an hour old.  A micro-batch stores how many clicks enter when, and writes

* the new moments up to its latest arrival, for every minute still within its hour;
* again the moments from which a lagging partition's clicks should have counted.

A row that stays the same over consecutive moments is stored once, with the first and the last of them, and
repeated when the series is read.  Only entries of minutes within an hour of the moments written are read; older
ones are never needed again.
The rows depend on the records received, not on their order, on how they are cut, or on restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.config import use_utc
from clickflow.operators import ads
from clickflow.schemas import CLICK_IDENTITY
from clickflow.sinks import stream_tables as st
from clickflow.sources.ad_clicks import parse_ad_click_records
from clickflow.streaming.sources import read_click_files

REFRESH_SECONDS = 10
WINDOW_SECONDS = 3600
_KEYS = ["minute", "ad_id"]


def valid_spans(log: DataFrame) -> DataFrame:
    """Spans of refreshes as later epochs left them: these replace a minute and ad's rows from their first moment on."""
    later = Window.partitionBy(*_KEYS).orderBy(-F.col(st.EPOCH)).rangeBetween(Window.unboundedPreceding, -1)
    last = F.least("last", F.min("first").over(later) - REFRESH_SECONDS)
    return log.withColumn("last", last).where(F.col("first") <= F.col("last")).drop(st.EPOCH)


TABLES = {
    # Identities of the clicks that ever enter the trend, by day of arrival.
    "counted": st.StreamTable("topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp", st.kept, "arrival_time"),
    # Clicks by minute, ad and the refresh moment (epoch seconds) at which they enter.
    "entries": st.StreamTable("minute timestamp, ad_id bigint, enters bigint, click_count bigint", st.summed(*_KEYS, "enters"), "minute"),
    # Rows of the trend with the first and the last refresh moment at which they hold.
    "last_hour_trend": st.StreamTable("first bigint, last bigint, minute timestamp, ad_id bigint, click_count bigint",
                                      valid_spans, "minute"),
}


def next_refresh(moment: Column) -> Column:
    """The first refresh moment after a timestamp, in epoch seconds."""
    seconds = F.unix_seconds(moment)
    return seconds - F.pmod(seconds, F.lit(REFRESH_SECONDS)) + REFRESH_SECONDS


def trend_entries(clicks: DataFrame) -> DataFrame:
    """The clicks that some refresh counts, with the moment at which they enter."""
    enters = F.greatest(next_refresh(F.col("arrival_time")), next_refresh(F.col("minute")))
    return clicks.withColumn("enters", enters).where(F.col("enters") <= F.unix_seconds("minute") + WINDOW_SECONDS)


def refreshed_spans(entries: DataFrame, upto: int) -> DataFrame:
    """(first, last, minute, ad_id, click_count) for all moments up to ``upto`` at which a minute has clicks.

    ``entries`` also says from which moment on (``since``) the rows of each minute and ad are wanted.
    """
    order = Window.partitionBy(*_KEYS).orderBy("enters")
    steps = entries.withColumns({"click_count": F.sum("click_count").over(order), "next": F.lead("enters").over(order)})
    last = F.least(F.unix_seconds("minute") + WINDOW_SECONDS, F.lit(upto), F.col("next") - REFRESH_SECONDS)
    return (steps.withColumns({"first": F.greatest("enters", "since"), "last": last}).where(F.col("first") <= F.col("last"))
            .select("first", "last", *_KEYS, "click_count"))


class LastHourTrendJob:
    """Tables under ``root`` and the per-epoch function that keeps the trend of every refresh."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.tables = st.StreamTables(spark, root, TABLES)

    def series(self) -> DataFrame:
        """All rows written so far: the trend at every refresh moment."""
        minute = ads.minute_parts(F.col("minute"))
        moments = F.explode(F.sequence("first", "last", F.lit(REFRESH_SECONDS).cast("bigint"))).alias("refresh")
        rows = self.tables.read("last_hour_trend").select(moments, *_KEYS, "click_count")
        return rows.select(F.timestamp_seconds("refresh").alias("refresh_time"), *minute, "ad_id", "click_count")

    def process_batch(self, records: DataFrame, epoch: int) -> None:
        """Apply one micro-batch of raw records; re-applying the same epoch changes nothing."""
        self.tables.begin(int(epoch))
        records = records.persist()
        try:
            # Any record moves the clock, also one whose line can't be read.
            latest = records.agg(F.max(next_refresh(F.col("arrival_time")))).first()[0]
            if latest is not None:
                self._refresh(records, self.tables.notes.get("upto"), latest)
        finally:
            records.unpersist()

    def _refresh(self, records: DataFrame, before: int | None, latest: int) -> None:
        upto = latest if before is None else max(before, latest)
        found = trend_entries(parse_ad_click_records(records).dropDuplicates(CLICK_IDENTITY))
        seen = self.tables.read("counted", st.day_folders(records, "arrival_time"))
        fresh = found.join(seen, CLICK_IDENTITY, "left_anti").persist()
        try:
            self.tables.write(fresh, "counted")
            new = fresh.groupBy(*_KEYS, "enters").agg(F.count(F.lit(1)).alias("click_count"))
            self.tables.write(new, "entries")
            self.tables.write(refreshed_spans(self._wanted(new, before), upto), "last_hour_trend")
        finally:
            fresh.unpersist()
        self.tables.commit(upto=upto)

    def _wanted(self, new: DataFrame, before: int | None) -> DataFrame:
        """New and stored entries of all minutes that get rows, with the first moment to write."""
        if before is None:
            return new.withColumn("since", F.lit(0).cast("bigint"))
        # Minutes still within their hour go on after the last refresh; a late click's minute starts over from it.
        oldest = new.agg(F.least(F.min(F.unix_seconds("minute")), F.lit(before - WINDOW_SECONDS))).first()[0]
        days = sorted({str(day % st.DAY_FOLDERS) for day in range(oldest // 86400, before // 86400 + 2)})
        stored = self.tables.read("entries", days).where(F.unix_seconds("minute") >= oldest)
        both = stored.withColumn("late", F.lit(None).cast("bigint")).unionByName(new.withColumn("late", F.col("enters")))
        since = F.least(F.lit(before + REFRESH_SECONDS), F.min("late").over(Window.partitionBy(*_KEYS)))
        both = both.withColumn("since", since).where(F.unix_seconds("minute") + WINDOW_SECONDS >= F.col("since"))
        return both.groupBy(*_KEYS, "enters", "since").agg(F.sum("click_count").alias("click_count"))

    def run_files(self, folder: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file landed in ``folder`` now, then stop (resumable from ``checkpoint``)."""
        stream = read_click_files(self.spark, folder, max_files_per_trigger=max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
