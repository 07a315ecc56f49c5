"""Running ad totals against a fixed ban list, kept in Spark's state store.

When the ban list is given (not grown by the stream itself), the totals are a
plain streaming aggregation: a stream-static anti join drops the banned users'
clicks, ``groupBy(...).count()`` keeps one state row per (date, province, city,
ad) in the checkpointed state store, and update mode emits the changed totals
of each micro-batch, which replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import use_utc
from clickflow.schemas import CLICK_IDENTITY
from clickflow.sinks import stream_tables as st
from clickflow.sources.ad_clicks import parse_ad_click_records
from clickflow.streaming.sources import read_click_files

STAT_KEYS = ["date", "province", "city", "ad_id"]
_TABLES = {"ad_stat": st.StreamTable("date date, province string, city string, ad_id bigint, click_count bigint",
                                     st.latest(*STAT_KEYS), "date")}


def running_totals(records: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Streaming totals per (date, province, city, ad) of clicks of users not on ``ban_list``.

    Repeated deliveries are dropped by record identity.  A lagging partition or a
    late file may bring records of any age, so identities are kept for good; the
    state store holds one small row per record.
    """
    clicks = (parse_ad_click_records(records).dropDuplicates(CLICK_IDENTITY))
    allowed = clicks.join(ban_list.select("user_id"), "user_id", "left_anti")
    return allowed.groupBy(*STAT_KEYS).agg(F.count(F.lit(1)).alias("click_count"))


def run_fixed_ban_totals(spark: SparkSession, folder: str, ban_list: DataFrame, root: str,
                         checkpoint: str, glob: str = "*.parquet") -> DataFrame:
    """Consume the landed records now and return the stored totals (latest per key)."""
    use_utc(spark)
    tables = st.StreamTables(spark, root, _TABLES)

    def store(batch: DataFrame, epoch: int) -> None:
        tables.begin(int(epoch))
        tables.write(batch, "ad_stat")
        tables.commit()

    totals = running_totals(read_click_files(spark, folder, glob), ban_list)
    query = (totals.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("ad_stat")
