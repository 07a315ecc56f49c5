"""Reference SQL of the ad-click queries, for DuckDB over the raw tables as views.

Each constant states what one query returns with its default parameters.
"""

from __future__ import annotations

from clickflow.plans import ad_queries as q

_NUMBER = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"

CLICKS_CTE = rf"""
records AS (SELECT DISTINCT * FROM ad_click_log),
record_fields AS (SELECT *, string_split(line, ',') AS f FROM records),
record_flags AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null'
         WHEN len(f) <> 5 THEN 'fields'
         WHEN NOT ({_NUMBER.format(f='f[1]')} AND {_NUMBER.format(f='f[4]')} AND {_NUMBER.format(f='f[5]')}) THEN 'number'
         WHEN f[2] = '' OR f[3] = '' THEN 'text'
    END AS reason
  FROM record_fields
),
clicks AS (
  SELECT topic, kafka_partition, kafka_offset, CAST(arrival_time AS TIMESTAMP) AS arrival_time,
         CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) AS batch_id,
         make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS click_time,
         CAST(make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS DATE) AS date,
         date_trunc('minute', make_timestamp(CAST(f[1] AS BIGINT) * 1000)) AS minute,
         f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
  FROM record_flags WHERE reason IS NULL
)"""


def _ban_loop(threshold: int) -> str:
    return CLICKS_CTE + rf""",
per_batch AS (SELECT user_id, date, ad_id, batch_id, count(*) AS n FROM clicks GROUP BY ALL),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM per_batch
),
bans AS (SELECT user_id, min(batch_id) AS ban_batch FROM running WHERE total > {threshold} GROUP BY user_id),
kept AS (
  SELECT c.* FROM clicks c LEFT JOIN bans b USING (user_id)
  WHERE b.ban_batch IS NULL OR c.batch_id <= b.ban_batch
),
ad_stat AS (SELECT date, province, city, ad_id, count(*) AS click_count FROM kept GROUP BY ALL),
province_clicks AS (SELECT date, province, ad_id, count(*) AS click_count FROM kept GROUP BY ALL),
province_top AS (
  SELECT date, province, ad_id, click_count,
         CAST(row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
  FROM province_clicks QUALIFY rank <= 3
)"""


def _trend_select(source: str) -> str:
    return f"""
SELECT CAST(minute AS DATE) AS date, strftime(minute, '%H') AS hour, strftime(minute, '%M') AS minute,
       ad_id, count(*) AS click_count
FROM {source} GROUP BY ALL"""


KEPT_CLICKS_CTE = _ban_loop(q.BAN_THRESHOLD)
_LOOP = "WITH" + KEPT_CLICKS_CTE
_CLICK_COLUMNS = ("topic, kafka_partition, kafka_offset, arrival_time, batch_id, click_time, date, minute, "
                  "province, city, user_id, ad_id")

PARSE_AD_CLICKS_SQL = "WITH" + CLICKS_CTE + "\nSELECT * FROM clicks"
AD_CLICK_REJECTS_SQL = "WITH" + CLICKS_CTE + """
SELECT topic, kafka_partition, kafka_offset, CAST(arrival_time AS TIMESTAMP) AS arrival_time, line, reason
FROM record_flags WHERE reason IS NOT NULL"""
DYNAMIC_BLACKLIST_SQL = _LOOP + "\nSELECT * FROM bans"
KEPT_AD_CLICKS_SQL = _LOOP + f"\nSELECT {_CLICK_COLUMNS} FROM kept"
DROP_BLACKLISTED_SQL = _LOOP + f"""
SELECT {_CLICK_COLUMNS} FROM clicks WHERE user_id NOT IN (SELECT user_id FROM bans)"""
DAILY_USER_AD_CLICKS_SQL = _LOOP + """
SELECT date, user_id, ad_id, count(*) AS click_count FROM kept GROUP BY ALL"""
OVER_THRESHOLD_USERS_SQL = _LOOP + f"""
SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
HAVING count(*) > {q.BAN_THRESHOLD}"""
RUNNING_AD_STATS_SQL = _LOOP + "\nSELECT * FROM ad_stat"
PROVINCE_AD_CLICKS_SQL = _LOOP + "\nSELECT * FROM province_clicks"
PROVINCE_TOP_ADS_SQL = _LOOP + "\nSELECT * FROM province_top"
AD_CLICK_TREND_SQL = "WITH" + CLICKS_CTE + _trend_select("clicks")
AD_CLICK_TREND_WATERMARKED_SQL = "WITH" + CLICKS_CTE + """,
batch_latest AS (SELECT batch_id, max(click_time) AS latest FROM clicks GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 60 MINUTES AS watermark
  FROM batch_latest
),
on_time AS (
  SELECT c.* FROM clicks c JOIN marks m USING (batch_id)
  WHERE m.watermark IS NULL OR c.minute + INTERVAL 1 MINUTE > m.watermark
)""" + _trend_select("on_time")
LAST_HOUR_TREND_SQL = "WITH" + CLICKS_CTE + f""",
moment AS (
  SELECT TIMESTAMP '{q.TREND_MOMENT}' AS as_of
),
known AS (
  SELECT c.* FROM clicks c, moment m
  WHERE c.arrival_time < m.as_of AND c.minute >= m.as_of - INTERVAL 60 MINUTES AND c.minute < m.as_of
)""" + _trend_select("known")
BLACKLIST_SNAPSHOT_SQL = _LOOP + """
SELECT b.batch_id, (SELECT count(*) FROM bans WHERE ban_batch < b.batch_id) AS banned_users
FROM (SELECT DISTINCT batch_id FROM clicks) b"""
AD_CLICK_STREAM_SQL = "WITH" + CLICKS_CTE + """
SELECT CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) AS batch_id, count(*) AS record_count,
       count(*) FILTER (WHERE reason IS NULL) AS valid_count
FROM record_flags GROUP BY 1"""
FIXED_BAN_AD_STATS_SQL = _LOOP + """
SELECT date, province, city, ad_id, count(*) AS click_count FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM bans) GROUP BY ALL"""

# The ads that a province's group holds after it was last replaced.
REPLACE_GROUPS_SQL = f"SELECT date, province, ad_id, click_count FROM ({PROVINCE_TOP_ADS_SQL.strip().rstrip(';')}) AS top"
