"""How shoppers come back and buy: retention, the purchase funnel and the ads behind orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first active day, the share of its users who are active again a number of days later.

    Days are those of ``action_time``.  A user has one row per active day before the
    window runs, so a very busy account is as cheap as any other.
    """
    days = actions.select("user_id", F.to_date("action_time").alias("day")).distinct()
    since_first = days.withColumn("first_date", F.min("day").over(Window.partitionBy("user_id")))
    active = (since_first.groupBy("first_date", F.date_diff("day", "first_date").alias("days_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    new_users = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("first_date"))
    return (active.withColumn("new_users", new_users)
            .select("first_date", "days_since", "new_users", "active_users",
                    (F.col("active_users") / F.col("new_users")).alias("retention")))


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Sessions per category that clicked it, then ordered it, then paid for it.

    Each stage starts at the first time of the one before; equal times count as later.
    Rows are first merged per session, category and second, which bounds what a window
    over one session and category holds.
    """
    def stage(ids, name):
        return F.transform(ids, lambda c: F.struct(c.alias("category_id"), F.lit(name).alias("stage")))

    events = F.concat(stage(F.array_compact(F.array("click_category_id")), "click"),
                      stage(F.coalesce("order_category_ids", F.array().cast("array<bigint>")), "order"),
                      stage(F.coalesce("pay_category_ids", F.array().cast("array<bigint>")), "pay"))
    moments = (actions.select("session_id", "action_time", F.inline(events))
               .groupBy("session_id", "category_id", "action_time")
               .agg(*[F.max(F.col("stage") == s).alias(s) for s in ("click", "order", "pay")]))
    visit = Window.partitionBy("session_id", "category_id")
    clicked = F.min(F.when(F.col("click"), F.col("action_time"))).over(visit)
    ordered = F.min(F.when(F.col("order") & (F.col("action_time") >= F.col("clicked")), F.col("action_time"))).over(visit)
    paid = F.col("pay") & (F.col("action_time") >= F.col("ordered"))
    return (moments.withColumn("clicked", clicked).where(F.col("clicked").isNotNull())
            .withColumn("ordered", ordered)
            .groupBy("session_id", "category_id")
            .agg(F.max(F.col("ordered").isNotNull()).alias("ordered"), F.max(F.coalesce(paid, F.lit(False))).alias("paid"))
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("clicked_sessions"), F.count_if("ordered").alias("ordered_sessions"),
                 F.count_if("paid").alias("paid_sessions")))


def ad_order_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per ad its clicks, the orders credited to it and their distinct buyers.

    An order belongs to the user's latest click of the 24 hours up to it, ties to the
    smallest ad.  Users are cut into days: a click is looked for in its own day and the
    next, and orders of one second are counted first, so no user's history is one group.
    """
    has_order = (F.size("order_category_ids") > 0) | (F.size("order_product_ids") > 0)
    day = F.floor(F.col("at") / (SECONDS_PER_DAY * 1_000_000))
    orders = (actions.where(has_order).groupBy("user_id", F.unix_micros("action_time").alias("at"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select("user_id", "at", day.alias("day"), "orders", F.lit(None).cast("bigint").alias("ad_id")))
    seen = (clicks.groupBy("user_id", F.unix_micros("click_time").alias("at")).agg(F.min("ad_id").alias("ad_id"))
            .select("user_id", "at", F.explode(F.array(day, day + 1)).alias("day"), F.lit(0).cast("bigint").alias("orders"), "ad_id"))
    so_far = (Window.partitionBy("user_id", "day").orderBy("at", "orders")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    click = F.when(F.col("ad_id").isNotNull(), F.struct("at", "ad_id"))
    credited = (seen.unionByName(orders).withColumn("click", F.last(click, ignorenulls=True).over(so_far))
                .where((F.col("orders") > 0) & (F.col("at") - F.col("click.at") <= SECONDS_PER_DAY * 1_000_000))
                .groupBy(F.col("click.ad_id").alias("ad_id"), "user_id").agg(F.sum("orders").alias("orders"))
                .groupBy("ad_id").agg(F.sum("orders").alias("order_count"), F.count(F.lit(1)).alias("buyer_count")))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count")).join(credited, "ad_id", "left")
            .select("ad_id", "click_count", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("order_count", "buyer_count")]))
