"""New products for every user, learnt from what others clicked in the categories that the user likes.

A product's chance with a user is the sum of two parts: how much of the user's interest goes to the
product's category times the product's share of that category, and a small part of its share of all
clicks.  Products of similar chance take turns among users, so that many with the same taste don't all see
the same ten.  Repeated clicks of one user on one product count once, so busy accounts can't push a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECOMMENDED = 10
# How much the whole shop's taste counts beside the user's own.
COMMON_TASTE = 0.05


def _ranked(products: DataFrame, *group: str) -> DataFrame:
    """Products by popularity within a group; the catalogue is fixed, so one task can order it whole."""
    order = Window.partitionBy(*group).orderBy(F.desc("popularity"), "product_id")
    return products.withColumn("place", F.row_number().over(order))


def recommended_products(clicks: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """(user_id, rank, product_id): the n best products that a user hasn't clicked but others have.

    ``clicks`` holds user_id, category_id and product_id.  A user who knows k products of a list finds n new
    ones among its first k + n.  So each user gets as many candidates as they have clicks and a few
    more, and gets fewer than n products only if no more exist.
    """
    seen = clicks.select("user_id", "product_id").distinct()
    category = clicks.groupBy("product_id", "category_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("product_id").agg(F.max_by("category_id", F.struct("n", -F.col("category_id"))).alias("category_id"))
    popular = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity")).join(category, "product_id")
    share = F.col("popularity") / F.sum("popularity").over(Window.partitionBy("category_id"))
    in_category = _ranked(popular.withColumn("share", share), "category_id")
    in_shop = _ranked(popular.withColumn("share", F.col("popularity") / F.sum("popularity").over(Window.partitionBy())))

    tastes = seen.join(category, "product_id").groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("known"))
    interest = F.col("known") / F.sum("known").over(Window.partitionBy("user_id"))
    everything = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("known"))
    places = F.explode(F.sequence(F.lit(1), (F.col("known") + n).cast("int"))).alias("place")
    own = (tastes.withColumn("interest", interest).select("user_id", "category_id", "interest", places)
           .join(in_category, ["category_id", "place"]).select("user_id", "product_id", (F.col("interest") * F.col("share")).alias("chance")))
    common = (everything.select("user_id", places).join(in_shop, "place")
              .select("user_id", "product_id", (COMMON_TASTE * F.col("share")).alias("chance")))
    chances = own.unionByName(common).groupBy("user_id", "product_id").agg(F.sum("chance").alias("chance"))
    turn = 0.5 + F.pmod(F.xxhash64("user_id", "product_id"), F.lit(1000)) / 1000
    best = Window.partitionBy("user_id").orderBy(F.desc(F.col("chance") * turn), "product_id")
    return (chances.join(seen, ["user_id", "product_id"], "left_anti").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= n).select("user_id", "rank", "product_id"))
