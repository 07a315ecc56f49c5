"""The session detail table: actions shaped for storage, and their selection by session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schemas import ID_LIST_COLUMNS

DETAIL_COLUMNS = ["task_id", "user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id"] + ID_LIST_COLUMNS


def _joined(name: str):
    return F.array_join(F.transform(F.col(name), lambda x: x.cast("string")), ",").alias(name)


def session_detail(actions: DataFrame, task_id: int | Column) -> DataFrame:
    """Actions as detail rows: id lists joined with commas, date and city_id left out."""
    return actions.select(
        F.lit(task_id).cast("bigint").alias("task_id"), "user_id", "session_id", "page_id",
        "action_time", "search_keyword", "click_category_id", "click_product_id",
        *[_joined(c) for c in ID_LIST_COLUMNS])


def details_of_sessions(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows of the given sessions, each as often as in the input.

    ``sessions`` may repeat a session_id; a semi join never multiplies rows.  They are few
    (top sessions or a sample of a stated size) and broadcast, so all other rows are
    dropped where they are read.
    """
    return rows.join(F.broadcast(sessions.select("session_id")), "session_id", "left_semi").select(*rows.columns)
