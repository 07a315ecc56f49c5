"""The ad-click job: ban loop, running totals, province ranking and minute trend.

Every micro-batch is processed by one ``foreachBatch`` function, in this order:

1. records whose identity an earlier epoch already stored are dropped
   (repeated deliveries), the rest are stored as valid clicks or rejects;
   stored clicks are compared only if some arrived as late as the new ones;
2. the ban loop runs in closed form over the click counts per 5-second batch of
   all users in the micro-batch, stored ones included, and bans users whose count
   on one ad in one day exceeds the threshold;
3. clicks up to their user's ban batch are kept and update ad_user_click_count
   (add), ad_stat (replace totals) and ad_province_top3 (replace touched groups);
   all valid clicks update ad_click_trend.

A lagging partition may deliver clicks of an earlier 5-second batch late.  Counts
only grow, so this can only ban a user earlier than before; clicks that were kept
after the new ban batch are then taken back from the totals.  So the tables depend on
the records received, not on their order or on how they are cut into micro-batches.

All state is read from the version that the epoch before left
(``clickflow.sinks.stream_tables``), so retries and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.config import use_utc
from clickflow.operators import ads
from clickflow.schemas import CLICK_IDENTITY
from clickflow.sinks import stream_tables as st
from clickflow.sources.ad_clicks import (BATCH_SECONDS, CLICK_COLUMNS, RAW_CLICK_COLUMNS, batch_of, click_stage,
                                         read_lines, valid_clicks)
from clickflow.streaming.sources import read_click_files

STAT_KEYS = ["date", "province", "city", "ad_id"]
USER_KEYS = ["date", "user_id", "ad_id"]
TREND_KEYS = ["minute", "ad_id"]

_IDENTITY = "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp"
_TREND = st.StreamTable("minute timestamp, ad_id bigint, click_count bigint", st.summed(*TREND_KEYS), "minute")
TABLES = {
    "clicks": st.StreamTable(f"{_IDENTITY}, batch_id bigint, click_time timestamp, date date, minute timestamp, "
                             "province string, city string, user_id bigint, ad_id bigint", st.kept, "arrival_time"),
    "quarantine": st.StreamTable(f"{_IDENTITY}, line string, reason string, batch_id bigint", st.kept, "arrival_time"),
    "batch_records": st.StreamTable("batch_id bigint, record_count bigint, valid_count bigint", st.kept),
    "user_batch_clicks": st.StreamTable("date date, user_id bigint, ad_id bigint, batch_id bigint, click_count bigint",
                                        st.summed(*USER_KEYS, "batch_id"), "date"),
    "ad_blacklist": st.StreamTable("user_id bigint, ban_batch bigint", st.least("user_id", value="ban_batch")),
    "ad_user_click_count": st.StreamTable("date date, user_id bigint, ad_id bigint, click_count bigint",
                                          st.summed(*USER_KEYS), "date"),
    "ad_stat": st.StreamTable("date date, province string, city string, ad_id bigint, click_count bigint",
                              st.latest(*STAT_KEYS), "date"),
    "ad_province_top3": st.StreamTable("date date, province string, ad_id bigint, click_count bigint, rank int",
                                       st.groups("date", "province"), "date"),
    "ad_click_trend": _TREND,
    "ad_click_trend_watermarked": _TREND,
    "stream_progress": st.StreamTable("batch_id bigint, latest_us bigint",
                                      lambda log: log.groupBy("batch_id").agg(F.max("latest_us").alias("latest_us"))),
}
# Tables that the job can be asked for, beside the clicks and rejects it always stores.
OUTPUTS = ("batch_records", "ad_blacklist", "ad_user_click_count", "ad_stat", "ad_province_top3", "ad_click_trend",
           "ad_click_trend_watermarked")
_BANNED_OUTPUTS = {"ad_blacklist", "ad_user_click_count", "ad_stat", "ad_province_top3"}


@contextmanager
def _sized(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows computed once and kept meanwhile, so that Spark knows their size when it chooses how to join them."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class AdClickJob:
    """Sink tables under ``root`` and the per-epoch function that maintains them.

    ``outputs`` names the tables to keep; a run asked for fewer does less.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int = ads.BAN_THRESHOLD,
                 outputs: Iterable[str] = OUTPUTS, fold_after: int = st.FOLD_AFTER):
        use_utc(spark)
        self.spark = spark
        self.threshold = threshold
        self.outputs = set(outputs)
        self.tables = st.StreamTables(spark, root, TABLES, fold_after)

    # ---- stored tables ------------------------------------------------------------
    def clicks(self) -> DataFrame:
        """The ingested clicks: one row per valid record identity."""
        return self.tables.read("clicks").select(*CLICK_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine").select(*RAW_CLICK_COLUMNS, "reason")

    def batch_records(self) -> DataFrame:
        """Record identities and valid ones per 5-second batch, summed over epochs."""
        return (self.tables.read("batch_records").groupBy("batch_id")
                .agg(F.sum("record_count").cast("bigint").alias("record_count"),
                     F.sum("valid_count").cast("bigint").alias("valid_count")))

    def ad_blacklist(self) -> DataFrame:
        return self.tables.read("ad_blacklist")

    def _counts(self, table: str) -> DataFrame:
        """Totals that are left; those taken back in full are stored as zeros."""
        return self.tables.read(table).where(F.col("click_count") > 0)

    def ad_user_click_count(self) -> DataFrame:
        return self._counts("ad_user_click_count")

    def ad_stat(self) -> DataFrame:
        return self._counts("ad_stat")

    def ad_province_top3(self) -> DataFrame:
        return self._counts("ad_province_top3")

    def ad_click_trend(self) -> DataFrame:
        return ads.trend_rows(self._counts("ad_click_trend"))

    def ad_click_trend_watermarked(self) -> DataFrame:
        """The minute trend without the clicks that arrived behind the watermark."""
        return ads.trend_rows(self._counts("ad_click_trend_watermarked"))

    # ---- one epoch ----------------------------------------------------------------
    def process_batch(self, records: DataFrame, epoch: int) -> None:
        """Apply one micro-batch of raw records; re-applying the same epoch changes nothing."""
        self.tables.begin(int(epoch))
        batch = batch_of(F.col("arrival_time"))
        span = records.agg(F.min(batch).alias("first"), F.max(batch).alias("last"),
                           F.collect_set(st.day_folder(F.col("arrival_time"))).alias("days")).first()
        if span["first"] is None:
            self.tables.commit()
            return
        self._store_records(records, span)
        # From here on clicks are read from their table, just the columns that each step needs.
        self._update_tables(self.tables.written("clicks"), span)
        self.tables.commit(last_batch=max(span["last"], self.tables.notes.get("last_batch", span["last"])))

    def _store_records(self, records: DataFrame, span) -> None:
        """Write the clicks and rejects among the records that no earlier epoch stored."""
        fresh = read_lines(click_stage(records)).dropDuplicates(CLICK_IDENTITY)
        if span["first"] <= self.tables.notes.get("last_batch", span["first"] - 1):
            # Copies of a record share its arrival time: only those days are read, and files by their batch range.
            seen = [self.tables.log(table, span["days"]).where(F.col("batch_id").between(span["first"], span["last"]))
                    .select(*CLICK_IDENTITY) for table in ("clicks", "quarantine")]
            fresh = fresh.join(seen[0].unionByName(seen[1]), CLICK_IDENTITY, "left_anti")
        fresh = fresh.persist()
        try:
            with_batch = fresh.withColumn("batch_id", batch_of(F.col("arrival_time")))
            self.tables.write(with_batch.where(F.col("reason").isNotNull()), "quarantine")
            self.tables.write(valid_clicks(fresh), "clicks")
            if "batch_records" in self.outputs:
                counts = F.count(F.lit(1)).alias("record_count"), F.count_if(F.col("reason").isNull()).alias("valid_count")
                self.tables.write(with_batch.groupBy("batch_id").agg(*counts), "batch_records")
        finally:
            fresh.unpersist()

    def _update_tables(self, clicks: DataFrame, span) -> None:
        if self.outputs & _BANNED_OUTPUTS:
            self._update_kept_totals(clicks)
        if "ad_click_trend" in self.outputs:
            self.tables.write(ads.minute_ad_counts(clicks), "ad_click_trend")
        if "ad_click_trend_watermarked" in self.outputs:
            self._update_watermarked_trend(clicks, span["first"])

    def _moved_bans(self, clicks: DataFrame, bans: DataFrame) -> DataFrame:
        """(user_id, ban_batch, earlier_ban): users whom this epoch's clicks ban, or ban earlier than known.

        Only the few (day, user, ad) whose clicks exceed the threshold are followed batch by batch.
        """
        self.tables.write(ads.batch_counts(clicks), "user_batch_clicks")
        new = self.tables.written("user_batch_clicks")
        counts = self.tables.log("user_batch_clicks", st.day_folders(new, "date")).unionByName(new)
        with _sized(ads.over_threshold_counts(counts, self.threshold)) as over:
            hot = counts.join(over, [counts[key].eqNullSafe(over[key]) for key in USER_KEYS], "left_semi")
            found = ads.first_batch_over(hot, self.threshold)
            moved = (found.join(bans.withColumnRenamed("ban_batch", "earlier_ban"), "user_id", "left")
                     .where(F.col("earlier_ban").isNull() | (F.col("ban_batch") < F.col("earlier_ban"))))
            self.tables.write(moved, "ad_blacklist")
        return self.tables.written("ad_blacklist").join(bans.withColumnRenamed("ban_batch", "earlier_ban"), "user_id", "left")

    def _taken_back(self, moved: DataFrame, first_ban: int | None) -> DataFrame | None:
        """Stored clicks that were kept and lie behind the new ban batch of their user."""
        last = self.tables.notes.get("last_batch")
        if first_ban is None or last is None or last <= first_ban:
            return None
        first_day, last_day = (batch * BATCH_SECONDS // 86400 for batch in (first_ban, last))
        days = {str(day % st.DAY_FOLDERS) for day in range(first_day, min(last_day, first_day + st.DAY_FOLDERS) + 1)}
        return (self.tables.read("clicks", sorted(days)).where(F.col("batch_id") > first_ban).join(moved, "user_id")
                .where((F.col("batch_id") > F.col("ban_batch"))
                       & (F.col("earlier_ban").isNull() | (F.col("batch_id") <= F.col("earlier_ban")))))

    def _update_kept_totals(self, clicks: DataFrame) -> None:
        bans = self.tables.read("ad_blacklist")
        with _sized(self._moved_bans(clicks, bans)) as moved:
            now = bans.join(moved, "user_id", "left_anti").unionByName(moved.select("user_id", "ban_batch"))
            with _sized(now) as now:
                columns = [*STAT_KEYS, "user_id"]
                changes = ads.kept_clicks(clicks, now).select(*columns, F.lit(1).alias("click_count"))
                taken = self._taken_back(moved, moved.agg(F.min("ban_batch")).first()[0])
                if taken is not None:
                    changes = changes.unionByName(taken.select(*columns, F.lit(-1).alias("click_count")))
                if "ad_user_click_count" in self.outputs:
                    self.tables.write(st.summed(*USER_KEYS)(changes), "ad_user_click_count")
                if self.outputs & {"ad_stat", "ad_province_top3"}:
                    with _sized(st.summed(*STAT_KEYS)(changes)) as totals:
                        self._update_ad_totals(totals)

    def _update_ad_totals(self, changes: DataFrame) -> None:
        """New totals of the changed keys, and the top ads of every (date, province) with a change."""
        stored = self.tables.read("ad_stat", st.day_folders(changes, "date"))
        both = (stored.withColumn("changed", F.lit(False))
                .unionByName(changes.select(*STAT_KEYS, "click_count", F.lit(True).alias("changed"))))
        totals = both.groupBy(*STAT_KEYS).agg(F.sum("click_count").cast("bigint").alias("click_count"),
                                              F.bool_or("changed").alias("changed")).persist()
        try:
            self.tables.write(totals.where("changed"), "ad_stat")
            if "ad_province_top3" in self.outputs:
                self.tables.write(ads.changed_top_ads(totals), "ad_province_top3")
        finally:
            totals.unpersist()

    def _update_watermarked_trend(self, clicks: DataFrame, first_batch: int) -> None:
        """Trend of the clicks not behind the watermark of their 5-second batch.

        The watermark of a batch is the latest click time of all earlier batches
        minus the delay: earlier epochs contribute the latest click stored for each
        batch, so a batch that is spread over epochs has one watermark.  Counts are
        added to the stored ones, so no minute behind the watermark is read again.
        """
        self.tables.write(ads.latest_clicks(clicks), "stream_progress")
        # One row stands for all batches before this epoch's first.
        latest = (self.tables.read("stream_progress").unionByName(self.tables.written("stream_progress"))
                  .groupBy(F.greatest("batch_id", F.lit(first_batch - 1)).alias("batch_id"))
                  .agg(F.max("latest_us").alias("latest_us")))
        marks = ads.batch_watermarks(latest, ads.TREND_WATERMARK_MINUTES).where(F.col("batch_id") >= first_batch)
        with _sized(marks) as marks:
            self.tables.write(ads.minute_ad_counts(ads.on_time_clicks(clicks, marks)), "ad_click_trend_watermarked")

    # ---- running it ---------------------------------------------------------------
    def start(self, records: DataFrame, checkpoint: str, trigger_seconds: int | None = 5,
              available_now: bool = False) -> StreamingQuery:
        """Start the streaming query over a streaming DataFrame of raw records."""
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()

    def run_files(self, folder: str, checkpoint: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> None:
        """Consume every file landed in ``folder`` now, then stop (resumable from ``checkpoint``)."""
        stream = read_click_files(self.spark, folder, glob, max_files_per_trigger)
        query = self.start(stream, checkpoint, available_now=True)
        query.awaitTermination()
