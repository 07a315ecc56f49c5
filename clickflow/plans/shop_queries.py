"""Searches, baskets, unpaid orders, user profiles, segments and recommendations over the raw tables.

The constants below the queries state in SQL for DuckDB, over the same tables as views, what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import new_run_dir
from clickflow.operators import ads, recommendations, segments, shopping
from clickflow.plans.ad_queries import parse_ad_clicks
from clickflow.plans.ad_sql import KEPT_CLICKS_CTE
from clickflow.plans.session_queries import normalize_actions, scan_users
from clickflow.plans.session_sql import TYPED_ACTIONS_CTE
from clickflow.sources.tables import read_table

# Recommendations learn from the log dates before this one.
SPLIT_DATE = "2026-03-23"


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping.search_outcomes(normalize_actions(spark, base_dir))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping.unpaid_orders(normalize_actions(spark, base_dir), scan_users(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str, min_sessions: int = shopping.MIN_SESSIONS) -> DataFrame:
    return shopping.products_bought_together(normalize_actions(spark, base_dir), min_sessions)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = parse_ad_clicks(spark, base_dir)
    return shopping.user_profiles(scan_users(spark, base_dir), normalize_actions(spark, base_dir), clicks, ads.ban_batches(clicks))


def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, segment) of every registered user, from profiles stored for the run."""
    stored = new_run_dir(spark, "user_profiles")
    user_profiles(spark, base_dir).select("user_id", *segments.COUNTS).write.parquet(stored)
    return segments.user_segments(spark.read.parquet(stored))


def catalogue_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(date, user_id, category_id, product_id) of every click on a product of the catalogue."""
    clicks = normalize_actions(spark, base_dir).where(F.col("click_product_id").isNotNull())
    return (clicks.select("date", "user_id", F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id"))
            .join(read_table(spark, base_dir, "product_info").select("product_id"), "product_id", "left_semi"))


def product_recommendations(spark: SparkSession, base_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    clicks = catalogue_clicks(spark, base_dir).where(F.col("date") < F.lit(split_date).cast("date"))
    return recommendations.recommended_products(clicks)


SEARCH_OUTCOMES_SQL = "WITH" + TYPED_ACTIONS_CTE + """,
acts AS (SELECT *, nullif(lower(trim(search_keyword, ' ')), '') AS keyword FROM typed_actions),
searches AS (SELECT DISTINCT session_id, action_time, keyword FROM acts WHERE keyword IS NOT NULL),
moments AS (SELECT *, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS next_time
            FROM (SELECT DISTINCT session_id, action_time FROM searches)),
outcome AS (
  SELECT s.keyword, s.session_id, s.action_time, a.click_product_id, len(a.order_product_ids) > 0 AS orders
  FROM searches s JOIN moments m USING (session_id, action_time)
  JOIN acts a ON a.session_id = s.session_id AND a.action_time >= s.action_time
             AND (m.next_time IS NULL OR a.action_time < m.next_time)
),
per_search AS (SELECT keyword, session_id, action_time, count(click_product_id) > 0 AS clicked,
                      coalesce(bool_or(orders), false) AS ordered FROM outcome GROUP BY ALL),
per_product AS (SELECT keyword, click_product_id, count(DISTINCT (session_id, action_time)) AS n
                FROM outcome WHERE click_product_id IS NOT NULL GROUP BY ALL),
tops AS (SELECT keyword, click_product_id AS top_product_id FROM per_product
         QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY n DESC, click_product_id) = 1)
SELECT keyword, count(*) AS search_count, count(*) FILTER (clicked) AS clicked_count,
       count(*) FILTER (ordered) AS ordered_count, any_value(top_product_id) AS top_product_id
FROM per_search LEFT JOIN tops USING (keyword) GROUP BY keyword"""

UNPAID_ORDERS_SQL = "WITH" + TYPED_ACTIONS_CTE + """,
orders AS (SELECT user_id, product_id, max(action_time) AS ordered
           FROM (SELECT user_id, action_time, unnest(order_product_ids) AS product_id FROM typed_actions) GROUP BY ALL),
pays AS (SELECT user_id, product_id, max(action_time) AS paid
         FROM (SELECT user_id, action_time, unnest(pay_product_ids) AS product_id FROM typed_actions) GROUP BY ALL),
unpaid AS (SELECT orders.* FROM orders LEFT JOIN pays USING (user_id, product_id) WHERE paid IS NULL OR paid < ordered)
SELECT user_id, any_value(username) AS username, list_sort(list(product_id)) AS unpaid_product_ids, max(ordered) AS last_order_time
FROM unpaid JOIN (SELECT DISTINCT user_id, username FROM user_info) USING (user_id) GROUP BY user_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + TYPED_ACTIONS_CTE + f""",
baskets AS (SELECT DISTINCT session_id, unnest(order_product_ids) AS product_id FROM typed_actions),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together_count
          FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= {shopping.MIN_SESSIONS})
SELECT pairs.*, one.n AS product_count, other.n AS other_count,
       together_count * (SELECT count(DISTINCT session_id) FROM baskets) / (CAST(one.n AS DOUBLE) * other.n) AS lift
FROM pairs JOIN counts one USING (product_id) JOIN counts other ON other.product_id = other_product_id"""

USER_PROFILES_SQL = "WITH" + TYPED_ACTIONS_CTE + "," + KEPT_CLICKS_CTE + """,
done AS (
  SELECT user_id, count(DISTINCT session_id) AS session_count, max(action_time) AS last_action_time, count(click_category_id) AS click_count,
         count(*) FILTER (len(order_category_ids) > 0 OR len(order_product_ids) > 0) AS order_count,
         count(*) FILTER (len(pay_category_ids) > 0 OR len(pay_product_ids) > 0) AS payment_count
  FROM typed_actions GROUP BY user_id
),
favourites AS (SELECT user_id, click_category_id AS top_category_id FROM typed_actions WHERE click_category_id IS NOT NULL
               GROUP BY user_id, click_category_id QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1),
ad_clicks AS (SELECT user_id, count(*) AS ad_click_count FROM clicks GROUP BY user_id)
SELECT user_id, coalesce(session_count, 0) AS session_count, last_action_time, coalesce(click_count, 0) AS click_count,
       coalesce(order_count, 0) AS order_count, coalesce(payment_count, 0) AS payment_count, top_category_id,
       coalesce(ad_click_count, 0) AS ad_click_count, user_id IN (SELECT user_id FROM bans) AS banned
FROM (SELECT DISTINCT user_id FROM user_info) LEFT JOIN done USING (user_id) LEFT JOIN favourites USING (user_id) LEFT JOIN ad_clicks USING (user_id)"""
