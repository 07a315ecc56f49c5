"""What shoppers look for, order together and leave unpaid, and one profile per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SESSIONS = 2


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per search keyword, how many searches led to a click or an order, and the product clicked after most.

    Keywords are compared without case and outer spaces.  What a session does from a search
    on, up to its next later search, is the outcome of that search, or of all searches of the
    same second.
    """
    keyword = F.nullif(F.lower(F.trim("search_keyword")), F.lit(""))
    rows = actions.select("session_id", "action_time", keyword.alias("keyword"), "click_product_id",
                          (F.size("order_product_ids") > 0).alias("orders"))
    # Nothing later can change which search an action follows, so the running maximum names it.
    so_far = Window.partitionBy("session_id").orderBy("action_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    searched_at = F.max(F.when(F.col("keyword").isNotNull(), F.col("action_time"))).over(so_far)
    after = rows.withColumn("searched_at", searched_at).where(F.col("searched_at").isNotNull())
    outcomes = after.groupBy("session_id", "searched_at").agg(
        F.collect_set("keyword").alias("keywords"), F.collect_set("click_product_id").alias("products"),
        F.coalesce(F.bool_or("orders"), F.lit(False)).alias("ordered"))
    searches = outcomes.select(F.explode("keywords").alias("keyword"), "products", "ordered")
    counts = searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("search_count"), F.count_if(F.size("products") > 0).alias("clicked_count"),
        F.count_if("ordered").alias("ordered_count"))
    products = searches.select("keyword", F.explode("products").alias("product_id")).groupBy("keyword", "product_id").agg(F.count(F.lit(1)).alias("n"))
    top = products.groupBy("keyword").agg(F.max_by("product_id", F.struct("n", -F.col("product_id"))).alias("top_product_id"))
    return counts.join(top, "keyword", "left")


def unpaid_orders(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Registered users with products that they ordered and have not paid for since.

    A payment settles all orders of its product up to its own time.
    """
    def moments(ids: str, name: str) -> Column:
        return F.transform(F.coalesce(F.col(ids), F.array().cast("array<bigint>")),
                           lambda p: F.struct(p.alias("product_id"), F.lit(name).alias("kind")))

    def last(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("action_time")))
    events = actions.select("user_id", "action_time", F.inline(F.concat(moments("order_product_ids", "order"), moments("pay_product_ids", "pay"))))
    unpaid = (events.groupBy("user_id", "product_id").agg(last("order").alias("ordered"), last("pay").alias("paid"))
              .where(F.col("ordered").isNotNull() & (F.col("paid").isNull() | (F.col("paid") < F.col("ordered")))))
    per_user = unpaid.groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("unpaid_product_ids"),
                                             F.max("ordered").alias("last_order_time"))
    return per_user.join(users, "user_id").select("user_id", "username", "unpaid_product_ids", "last_order_time")


def products_bought_together(actions: DataFrame, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Pairs of products ordered in the same visits, with how much more often than by chance (lift).

    Products in fewer than ``min_sessions`` baskets can't be in a pair that counts, so they
    are left out before pairs are formed; what remains of a basket is what one visit ordered.
    """
    baskets = actions.select("session_id", F.explode("order_product_ids").alias("product_id")).distinct()
    total = baskets.select("session_id").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_count")).where(F.col("product_count") >= min_sessions)
    common = baskets.join(counts, "product_id")
    other = common.select("session_id", F.col("product_id").alias("other_product_id"), F.col("product_count").alias("other_count"))
    pairs = (common.join(other, "session_id").where(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id", "product_count", "other_count").agg(F.count(F.lit(1)).alias("together_count"))
             .where(F.col("together_count") >= min_sessions))
    lift = F.col("together_count") * F.col("baskets") / (F.col("product_count").cast("double") * F.col("other_count"))
    return pairs.join(F.broadcast(total)).select("product_id", "other_product_id", "together_count", "product_count", "other_count", lift.alias("lift"))


def user_profiles(users: DataFrame, actions: DataFrame, ad_clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """One row per registered user: visits, clicks, orders, payments, favourite category and ad clicks.

    Actions are merged per user, visit and category first, so a very busy account is a few rows by the
    time its user's row is built.
    """
    def filled(*lists: str) -> Column:
        return F.coalesce(F.greatest(*[F.size(name) for name in lists]) > 0, F.lit(False))
    merged = actions.groupBy("user_id", "session_id", "click_category_id").agg(
        F.max("action_time").alias("last_time"), F.count("click_category_id").alias("clicks"),
        F.count_if(filled("order_category_ids", "order_product_ids")).alias("orders"),
        F.count_if(filled("pay_category_ids", "pay_product_ids")).alias("payments"))
    visits = merged.groupBy("user_id", "session_id").agg(F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")])
    done = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"), F.max("last_time").alias("last_action_time"),
        *[F.sum(c).alias(name) for c, name in (("clicks", "click_count"), ("orders", "order_count"), ("payments", "payment_count"))])
    favourite = (merged.where(F.col("click_category_id").isNotNull()).groupBy("user_id", "click_category_id").agg(F.sum("clicks").alias("n"))
                 .groupBy("user_id").agg(F.max_by("click_category_id", F.struct("n", -F.col("click_category_id"))).alias("top_category_id")))
    ads = ad_clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_click_count"))
    counts = ["session_count", "click_count", "order_count", "payment_count", "ad_click_count"]
    joined = (users.select("user_id").join(done, "user_id", "left").join(favourite, "user_id", "left").join(ads, "user_id", "left")
              .join(bans.select("user_id", F.lit(True).alias("banned")), "user_id", "left").fillna(0, counts).fillna(False, ["banned"]))
    return joined.select("user_id", "session_count", "last_action_time", "click_count", "order_count", "payment_count", "top_category_id", "ad_click_count", "banned")
