"""Session rollup and user enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = ["session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "visit_length", "step_length"]
ENRICHED_COLUMNS = SESSION_COLUMNS + ["age", "professional", "city", "sex"]


def session_rollup(actions: DataFrame) -> DataFrame:
    """One row per session_id of typed actions.

    A session is every given row sharing session_id (no inactivity gap).  Keywords
    and clicked categories are distinct sorted sets; visit_length is latest minus
    earliest action time in seconds; step_length counts rows, repeats included.
    The aggregation is partial (map-side), so a session of very many actions
    reaches its task as a few rows.
    """
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set("search_keyword")).alias("search_keywords"),
        F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        (F.unix_seconds(F.max("action_time")) - F.unix_seconds(F.min("action_time")))
        .alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"))


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions of known users with age, profession, home city and sex.

    An inner join drops sessions of users absent from the dimension.  Rows that
    repeat a user_id are identical copies; they are joined as they are and the
    sessions made unique afterwards.  So both sides of the join come straight from
    a shuffle, and AQE can split the partition of a user with very many sessions.
    """
    profile = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.join(profile, "user_id", "inner").dropDuplicates(["session_id"]).select(*ENRICHED_COLUMNS)
