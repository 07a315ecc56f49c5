"""Reference SQL of the session queries, for DuckDB over the raw tables as views.

Each constant states, independently of the Spark plans, what one query returns
with its default parameters; the test suite compares the two.  The shared
common table expressions below type the raw rows by the same rules as the
Spark sources (shapes, calendar checks, id lists, lenient task JSON).
"""

from __future__ import annotations

from clickflow.functions.buckets import STEP_BUCKETS, VISIT_BUCKETS
from clickflow.plans import session_queries as q

TYPED_ACTIONS_CTE = r"""
action_checks AS (
  SELECT *,
    regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AS date_ok,
    regexp_full_match(coalesce(action_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS time_ok,
    [list_filter(list_transform(string_split(l, ','), lambda p: trim(p)), lambda p: p <> '')
       FOR l IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]] AS parts
  FROM user_visit_action
),
action_flags AS (
  SELECT *,
    CASE WHEN NOT date_ok THEN 'date'
         WHEN NOT time_ok THEN 'action_time'
         WHEN user_id IS NULL THEN 'user_id'
         WHEN session_id IS NULL THEN 'session_id'
         WHEN len(list_filter(flatten(list_transform(parts, lambda x: coalesce(x, []))),
                  lambda p: NOT (regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))) > 0
           THEN 'list'
    END AS reason
  FROM action_checks
),
typed_actions AS (
  SELECT CAST(date AS DATE) AS date, user_id, session_id, page_id,
         CAST(strptime(action_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS action_time,
         nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
         list_transform(parts[1], lambda p: CAST(p AS BIGINT)) AS order_category_ids,
         list_transform(parts[2], lambda p: CAST(p AS BIGINT)) AS order_product_ids,
         list_transform(parts[3], lambda p: CAST(p AS BIGINT)) AS pay_category_ids,
         list_transform(parts[4], lambda p: CAST(p AS BIGINT)) AS pay_product_ids,
         city_id
  FROM action_flags WHERE reason IS NULL
)"""

USERS_CTE = r"""
users AS (SELECT DISTINCT * FROM user_info)"""

TASK_SPECS_CTE = r"""
task_json AS (
  SELECT task_id, task_type, task_status, task_param,
         regexp_replace(replace(task_param, '''', '"'),
                        '([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g') AS j
  FROM analysis_task
),
task_fields AS (
  SELECT task_id, task_type, task_status,
         task_param IS NOT NULL AND coalesce(json_valid(j), false) AS readable,
         json_extract_string(j, '$.startDate[0]') AS sd, json_extract_string(j, '$.endDate[0]') AS ed,
         json_extract_string(j, '$.startAge[0]') AS sa, json_extract_string(j, '$.endAge[0]') AS ea,
         json_extract_string(j, '$.professionals[0]') AS pr, json_extract_string(j, '$.cities[0]') AS ci,
         json_extract_string(j, '$.sex[0]') AS sx, json_extract_string(j, '$.keywords[0]') AS kw,
         json_extract_string(j, '$.categoryIds[0]') AS cat, json_extract_string(j, '$.targetPageFlow[0]') AS pf
  FROM task_json
),
task_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS sd_v,
    CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ed, '%Y-%m-%d') AS DATE) END AS ed_v,
    TRY_CAST(sa AS INTEGER) AS sa_v, TRY_CAST(ea AS INTEGER) AS ea_v
  FROM task_fields
),
task_specs AS (
  SELECT task_id, task_type, task_status, ok AS valid,
    CASE WHEN ok THEN sd_v END AS start_date, CASE WHEN ok THEN ed_v END AS end_date,
    CASE WHEN ok THEN sa_v END AS start_age, CASE WHEN ok THEN ea_v END AS end_age,
    CASE WHEN ok THEN list_filter(string_split(pr, ','), lambda p: p <> '') END AS professionals,
    CASE WHEN ok THEN list_filter(string_split(ci, ','), lambda p: p <> '') END AS cities,
    CASE WHEN ok THEN sx END AS sex,
    CASE WHEN ok THEN list_filter(string_split(kw, ','), lambda p: p <> '') END AS keywords,
    CASE WHEN ok THEN list_filter(list_transform(list_filter(string_split(cat, ','), lambda p: p <> ''),
                                                 lambda p: TRY_CAST(trim(p) AS BIGINT)), lambda x: x IS NOT NULL) END AS category_ids,
    CASE WHEN ok THEN list_filter(list_transform(list_filter(string_split(pf, ','), lambda p: p <> ''),
                                                 lambda p: TRY_CAST(trim(p) AS BIGINT)), lambda x: x IS NOT NULL) END AS target_page_flow
  FROM (SELECT *, readable AND (sd IS NULL OR sd_v IS NOT NULL) AND (ed IS NULL OR ed_v IS NOT NULL)
                  AND (sa IS NULL OR sa_v IS NOT NULL) AND (ea IS NULL OR ea_v IS NOT NULL) AS ok
        FROM task_typed)
)"""


def _sessions_cte(range_filter: str) -> str:
    return rf"""
range_actions AS (SELECT * FROM typed_actions {range_filter}),
sessions AS (
  SELECT session_id, min(user_id) AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []) AS click_category_ids,
    min(action_time) AS start_time,
    CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length
  FROM range_actions GROUP BY session_id
),
enriched AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex FROM sessions s JOIN users u USING (user_id)
)"""


def _chosen(task_id: int) -> str:
    return f"coalesce((SELECT task_id FROM spec), CAST({task_id} AS BIGINT))"


def _task_prelude(task_id: int) -> str:
    spec = (f"spec AS (SELECT * FROM task_specs WHERE task_id = {task_id} AND valid\n"
            f"UNION ALL (SELECT * FROM task_specs WHERE NOT EXISTS (SELECT 1 FROM task_specs WHERE task_id = {task_id}) "
            f"AND valid AND task_type = 'session' AND {q.STAND_INS[task_id]} "
            "ORDER BY start_date NULLS FIRST, end_date DESC NULLS FIRST, task_id LIMIT 1))")
    range_filter = ("WHERE EXISTS (SELECT 1 FROM spec) AND "
                    "date >= coalesce((SELECT start_date FROM spec), DATE '0001-01-01') AND "
                    "date <= coalesce((SELECT end_date FROM spec), DATE '9999-12-31')")
    return ("WITH" + TYPED_ACTIONS_CTE + "," + USERS_CTE + "," + TASK_SPECS_CTE + ",\n" + spec + ","
            + _sessions_cte(range_filter))


_RULE_SQL = {
    "age": "((SELECT start_age FROM spec) IS NULL OR (SELECT end_age FROM spec) IS NULL "
           "OR coalesce(age BETWEEN (SELECT start_age FROM spec) AND (SELECT end_age FROM spec), false))",
    "professionals": "((SELECT professionals FROM spec) IS NULL "
                     "OR coalesce(list_contains((SELECT professionals FROM spec), professional), false))",
    "cities": "((SELECT cities FROM spec) IS NULL OR coalesce(list_contains((SELECT cities FROM spec), city), false))",
    "sex": "((SELECT sex FROM spec) IS NULL OR coalesce(sex = (SELECT sex FROM spec), false))",
    "keywords": "((SELECT keywords FROM spec) IS NULL "
                "OR coalesce(list_has_any(search_keywords, (SELECT keywords FROM spec)), false))",
    "categories": "((SELECT category_ids FROM spec) IS NULL "
                  "OR coalesce(list_has_any(click_category_ids, (SELECT category_ids FROM spec)), false))",
}


def _cohort_cte(rules=tuple(_RULE_SQL)) -> str:
    cond = " AND ".join(_RULE_SQL[r] for r in rules)
    return f""",
cohort AS (SELECT * FROM enriched WHERE EXISTS (SELECT 1 FROM spec) AND {cond})"""


def _chain(task_id: int) -> str:
    return _task_prelude(task_id) + _cohort_cte() + rf""",
cohort_actions AS (SELECT * FROM range_actions WHERE session_id IN (SELECT session_id FROM cohort)),
category_events AS (
  SELECT session_id, action_time, 'click' AS kind, click_category_id AS category_id
    FROM cohort_actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT session_id, action_time, 'order', unnest(order_category_ids) FROM cohort_actions
  UNION ALL
  SELECT session_id, action_time, 'pay', unnest(pay_category_ids) FROM cohort_actions
),
category_metrics AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM category_events GROUP BY category_id
),
top_categories AS (
  SELECT {_chosen(task_id)} AS task_id, category_id, click_count, order_count, pay_count,
         CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
  FROM category_metrics QUALIFY rank <= 10
),
session_category_clicks AS (
  SELECT category_id, session_id, count(*) AS click_count FROM category_events
  WHERE kind = 'click' GROUP BY category_id, session_id
),
top_category_session_clicks AS (
  SELECT * FROM session_category_clicks WHERE category_id IN (SELECT category_id FROM top_categories)
),
top_sessions AS (
  SELECT {_chosen(task_id)} AS task_id, category_id, session_id, click_count,
         CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank
  FROM top_category_session_clicks QUALIFY rank <= 10
),
session_detail AS (
  SELECT {_chosen(task_id)} AS task_id, user_id, session_id, page_id, action_time, search_keyword,
         click_category_id, click_product_id,
         array_to_string(list_transform(order_category_ids, lambda x: CAST(x AS VARCHAR)), ',') AS order_category_ids,
         array_to_string(list_transform(order_product_ids, lambda x: CAST(x AS VARCHAR)), ',') AS order_product_ids,
         array_to_string(list_transform(pay_category_ids, lambda x: CAST(x AS VARCHAR)), ',') AS pay_category_ids,
         array_to_string(list_transform(pay_product_ids, lambda x: CAST(x AS VARCHAR)), ',') AS pay_product_ids
  FROM cohort_actions
)"""


def _sampling(task_id: int, budget: int, seed: str) -> str:
    return _chain(task_id) + rf""",
sessions_per_hour AS (
  SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
  FROM cohort GROUP BY 1, 2
),
quotas AS (
  SELECT date, hour, session_count AS hour_count,
         CAST(least(session_count, floor(CAST(session_count AS DOUBLE) / sum(session_count) OVER (PARTITION BY date)
              * floor({budget} / (SELECT count(DISTINCT date) FROM sessions_per_hour)))) AS BIGINT) AS quota
  FROM sessions_per_hour
),
sample AS (
  SELECT {_chosen(task_id)} AS task_id, c.session_id, c.start_time, c.search_keywords, c.click_category_ids
  FROM (SELECT *, row_number() OVER (PARTITION BY CAST(start_time AS DATE), hour(start_time)
                                     ORDER BY md5('{seed}:' || session_id), session_id) AS pick
        FROM cohort) c
  JOIN quotas q ON q.date = CAST(c.start_time AS DATE) AND q.hour = hour(c.start_time)
  WHERE c.pick <= q.quota
)"""


def _bucket_rows(column: str, buckets) -> str:
    parts = []
    for label, lo, hi in buckets:
        cond = f"{column} >= {lo}" + ("" if hi is None else f" AND {column} <= {hi}")
        parts.append(f"SELECT '{label}' AS bucket, count(*) FILTER (WHERE {cond}) AS session_count FROM cohort")
    return "\nUNION ALL\n".join(parts)


def _aggr_stat_select(task_id: int) -> str:
    cols = []
    for prefix, column, buckets in (("visit_", "visit_length", VISIT_BUCKETS),
                                    ("step_", "step_length", STEP_BUCKETS)):
        for label, lo, hi in buckets:
            cond = f"{column} >= {lo}" + ("" if hi is None else f" AND {column} <= {hi}")
            cnt = f"count(*) FILTER (WHERE {cond})"
            cols.append(f"CAST((200 * {cnt} + greatest(count(*), 1)) // (2 * greatest(count(*), 1)) AS DOUBLE) / 100"
                        f" AS {prefix}{label}")
    return f"SELECT {_chosen(task_id)} AS task_id, count(*) AS session_count, " + ", ".join(cols) + " FROM cohort"


def _prelude_plain() -> str:
    return "WITH" + TYPED_ACTIONS_CTE + "," + USERS_CTE


NORMALIZE_ACTIONS_SQL = _prelude_plain() + "\nSELECT * FROM typed_actions"

VISIT_ACTION_REJECTS_SQL = _prelude_plain() + """
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, reason
FROM action_flags WHERE reason IS NOT NULL"""

SCAN_ACTIONS_SQL = NORMALIZE_ACTIONS_SQL

SCAN_USERS_SQL = _prelude_plain() + "\nSELECT * FROM users"

TASK_SPECS_SQL = "WITH" + TASK_SPECS_CTE + "\nSELECT * FROM task_specs"

SESSION_ROLLUP_SQL = _prelude_plain() + "," + _sessions_cte("") + "\nSELECT * FROM sessions"

ENRICH_SESSIONS_SQL = _prelude_plain() + "," + _sessions_cte("") + "\nSELECT * FROM enriched"


def _single_rule(task_id: int, rule: str) -> str:
    return _task_prelude(task_id) + _cohort_cte((rule,)) + "\nSELECT * FROM cohort"


FILTER_AGE_SQL = _single_rule(q.AGE_TASK_ID, "age")
FILTER_PROFESSIONALS_SQL = _single_rule(q.PROFESSIONALS_TASK_ID, "professionals")
FILTER_CITIES_SQL = _single_rule(q.CITIES_TASK_ID, "cities")
FILTER_SEX_SQL = _single_rule(q.SEX_TASK_ID, "sex")
FILTER_KEYWORDS_SQL = _single_rule(q.KEYWORDS_TASK_ID, "keywords")
FILTER_CATEGORIES_SQL = _single_rule(q.CATEGORIES_TASK_ID, "categories")
FILTER_SESSIONS_SQL = _task_prelude(q.COHORT_TASK_ID) + _cohort_cte() + "\nSELECT * FROM cohort"

_T = q.DEFAULT_TASK_ID
COHORT_ACTIONS_SQL = _chain(_T) + "\nSELECT * FROM cohort_actions"
CATEGORY_EVENTS_SQL = _chain(_T) + "\nSELECT * FROM category_events"
TOUCHED_CATEGORIES_SQL = _chain(_T) + "\nSELECT DISTINCT category_id FROM category_events"
CATEGORY_CLICK_COUNTS_SQL = _chain(_T) + """
SELECT category_id, count(*) AS click_count FROM category_events WHERE kind = 'click' GROUP BY 1"""
CATEGORY_ORDER_COUNTS_SQL = _chain(_T) + """
SELECT category_id, count(*) AS order_count FROM category_events WHERE kind = 'order' GROUP BY 1"""
CATEGORY_PAY_COUNTS_SQL = _chain(_T) + """
SELECT category_id, count(*) AS pay_count FROM category_events WHERE kind = 'pay' GROUP BY 1"""
CATEGORY_METRICS_SQL = _chain(_T) + "\nSELECT * FROM category_metrics"
TOP_CATEGORIES_SQL = _chain(_T) + "\nSELECT * FROM top_categories"
SESSION_CATEGORY_CLICKS_SQL = _chain(_T) + "\nSELECT * FROM session_category_clicks"
TOP_CATEGORY_SESSION_CLICKS_SQL = _chain(_T) + "\nSELECT * FROM top_category_session_clicks"
TOP_SESSIONS_PER_CATEGORY_SQL = _chain(_T) + "\nSELECT * FROM top_sessions"
SESSION_DETAIL_SQL = _chain(_T) + "\nSELECT * FROM session_detail"
TOP_SESSION_DETAILS_SQL = _chain(_T) + """
SELECT * FROM session_detail WHERE session_id IN (SELECT session_id FROM top_sessions)"""
VISIT_LENGTH_HISTOGRAM_SQL = _chain(_T) + "\n" + _bucket_rows("visit_length", VISIT_BUCKETS)
STEP_LENGTH_HISTOGRAM_SQL = _chain(_T) + "\n" + _bucket_rows("step_length", STEP_BUCKETS)
SESSION_AGGR_STAT_SQL = _chain(_T) + "\n" + _aggr_stat_select(_T)

_S = q.SAMPLE_TASK_ID
SESSIONS_PER_HOUR_SQL = _sampling(_T, q.DEFAULT_BUDGET, q.DEFAULT_SEED) + "\nSELECT * FROM sessions_per_hour"
HOURLY_SAMPLE_QUOTAS_SQL = _sampling(_S, q.DEFAULT_BUDGET, q.DEFAULT_SEED) + "\nSELECT * FROM quotas"
STRATIFIED_SESSION_SAMPLE_SQL = _sampling(_S, q.DEFAULT_BUDGET, q.DEFAULT_SEED) + "\nSELECT * FROM sample"
SAMPLED_SESSION_DETAILS_SQL = _sampling(_S, q.DEFAULT_BUDGET, q.DEFAULT_SEED) + """
SELECT * FROM session_detail WHERE session_id IN (SELECT session_id FROM sample)"""

SESSION_ANALYSIS_SQL = SESSION_AGGR_STAT_SQL

DAILY_SESSION_SUMMARY_SQL = _prelude_plain() + "," + _sessions_cte("") + """
SELECT CAST(start_time AS DATE) AS date, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
       CAST((200 * sum(visit_length) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_visit_length,
       CAST((200 * sum(step_length) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_step_length,
       CAST((200 * count(*) FILTER (WHERE step_length = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS bounce_rate
FROM sessions GROUP BY 1"""

TOP_SEARCH_KEYWORDS_SQL = _prelude_plain() + """
SELECT date, search_keyword AS keyword, count(*) AS search_count,
       CAST(row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, search_keyword) AS INTEGER) AS rank
FROM typed_actions WHERE search_keyword IS NOT NULL GROUP BY 1, 2 QUALIFY rank <= 10"""
