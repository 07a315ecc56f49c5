"""Retention and the purchase funnel from the stored typed table; orders credited to ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import behaviour
from clickflow.plans.ad_queries import kept_ad_clicks
from clickflow.plans.ad_sql import KEPT_CLICKS_CTE
from clickflow.plans.ingest import ingest_visit_actions, read_typed_actions
from clickflow.plans.session_queries import normalize_actions
from clickflow.plans.session_sql import TYPED_ACTIONS_CTE


def _stored_actions(spark: SparkSession, base_dir: str, typed_root: str | None) -> DataFrame:
    """The typed table under ``typed_root``; without one, the raw log is ingested first."""
    return read_typed_actions(spark, typed_root) if typed_root else ingest_visit_actions(spark, base_dir)


def user_retention(spark: SparkSession, base_dir: str, typed_root: str | None = None) -> DataFrame:
    return behaviour.user_retention(_stored_actions(spark, base_dir, typed_root))


def category_purchase_funnel(spark: SparkSession, base_dir: str, start_date=None, end_date=None,
                             typed_root: str | None = None) -> DataFrame:
    """The funnel over log dates in the inclusive range; a bound of None is open."""
    actions = _stored_actions(spark, base_dir, typed_root)
    if start_date is not None:
        actions = actions.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        actions = actions.where(F.col("date") <= F.lit(end_date).cast("date"))
    return behaviour.category_purchase_funnel(actions)


def ad_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.ad_order_attribution(kept_ad_clicks(spark, base_dir), normalize_actions(spark, base_dir))


# Reference SQL for DuckDB over the raw tables as views.
USER_RETENTION_SQL = "WITH" + TYPED_ACTIONS_CTE + """,
days AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM typed_actions),
firsts AS (SELECT user_id, min(day) AS first_date FROM days GROUP BY user_id),
sizes AS (SELECT first_date, count(*) AS new_users FROM firsts GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_since, any_value(new_users) AS new_users,
       count(*) AS active_users, count(*) / any_value(new_users) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_date) GROUP BY 1, 2"""

CATEGORY_PURCHASE_FUNNEL_SQL = "WITH" + TYPED_ACTIONS_CTE + """,
clicked AS (
  SELECT session_id, click_category_id AS category_id, min(action_time) AS since
  FROM typed_actions WHERE click_category_id IS NOT NULL GROUP BY ALL
),
orders AS (SELECT session_id, action_time, unnest(order_category_ids) AS category_id FROM typed_actions),
ordered AS (
  SELECT session_id, category_id, min(action_time) AS since
  FROM orders JOIN clicked USING (session_id, category_id) WHERE action_time >= since GROUP BY ALL
),
pays AS (SELECT session_id, action_time, unnest(pay_category_ids) AS category_id FROM typed_actions),
paid AS (
  SELECT DISTINCT session_id, category_id
  FROM pays JOIN ordered USING (session_id, category_id) WHERE action_time >= since
)
SELECT c.category_id, count(*) AS clicked_sessions, count(o.session_id) AS ordered_sessions, count(p.session_id) AS paid_sessions
FROM clicked c LEFT JOIN ordered o USING (session_id, category_id) LEFT JOIN paid p USING (session_id, category_id)
GROUP BY c.category_id"""

AD_ORDER_ATTRIBUTION_SQL = "WITH" + KEPT_CLICKS_CTE + "," + TYPED_ACTIONS_CTE + """,
orders AS (
  SELECT row_number() OVER () AS order_id, user_id, action_time
  FROM typed_actions WHERE len(order_category_ids) > 0 OR len(order_product_ids) > 0
),
credited AS (
  SELECT order_id, user_id, ad_id
  FROM orders JOIN kept USING (user_id)
  WHERE click_time <= action_time AND click_time >= action_time - INTERVAL 24 HOURS
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY click_time DESC, ad_id) = 1
),
totals AS (SELECT ad_id, count(*) AS click_count FROM kept GROUP BY ad_id),
sold AS (SELECT ad_id, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count FROM credited GROUP BY ad_id)
SELECT ad_id, click_count, coalesce(order_count, 0) AS order_count, coalesce(buyer_count, 0) AS buyer_count
FROM totals LEFT JOIN sold USING (ad_id)"""
