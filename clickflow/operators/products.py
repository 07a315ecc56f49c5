"""Popular products per area, with the product's status from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_PRODUCTS = 3
UNKNOWN_AREA = "unknown"

_JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def product_catalogue(products: DataFrame) -> DataFrame:
    """(product_id, product_name, product_status); status is 'self' (0), 'third_party' (1) or null."""
    status = F.from_json("extend_info", "product_status string", _JSON_OPTIONS)["product_status"]
    code = status.try_cast("int")
    return products.select(
        "product_id", "product_name",
        F.when(code == 0, F.lit("self")).when(code == 1, F.lit("third_party")).alias("product_status"))


def area_top_products(actions: DataFrame, cities: DataFrame, catalogue: DataFrame, task_id: int,
                      n: int = TOP_PRODUCTS) -> DataFrame:
    """The n most clicked products per sales area of the city a click came from, ties by product_id.

    Clicks from no city, an unlisted one or one without an area form the area ``unknown``.  Products
    missing from the catalogue keep a null name and status.
    """
    per_city = (actions.where(F.col("click_product_id").isNotNull())
                .groupBy("city_id", F.col("click_product_id").alias("product_id"))
                .agg(F.count(F.lit(1)).alias("city_clicks")))
    clicks = (per_city.join(cities.select("city_id", "area"), "city_id", "left")
              .groupBy(F.coalesce("area", F.lit(UNKNOWN_AREA)).alias("area"), "product_id")
              .agg(F.sum("city_clicks").alias("click_count")))
    w = Window.partitionBy("area").orderBy(F.desc("click_count"), F.asc("product_id"))
    top = clicks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return (top.join(catalogue, "product_id", "left")
            .select(F.lit(task_id).cast("bigint").alias("task_id"), "area", "product_id",
                    "product_name", "product_status", "click_count", "rank"))
