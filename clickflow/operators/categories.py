"""Category drill-down of a cohort: events, counts, top categories and their top sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def _empty_ids():
    return F.array().cast("array<bigint>")


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """In-range actions of the cohort's sessions; repeated rows stay repeated.

    A cohort has a row per session, so each task looks its actions up among its share of
    the session ids instead of sorting them.
    """
    ids = cohort.select("session_id").hint("shuffle_hash")
    return actions.join(ids, "session_id", "left_semi").select(*actions.columns)


def category_events(actions: DataFrame, time_column: str = "action_time") -> DataFrame:
    """One row per click, order or payment of a category.

    A click gives one row; each element of an order or payment list gives a row,
    repeats included.  All three come from one ``inline`` over an array of
    (kind, category_id) structs, so the actions are read once.  Actions without any
    category are left out first, where they are read, so that they aren't shuffled or sorted.
    """
    def tagged(kind, ids):
        return F.transform(F.coalesce(ids, _empty_ids()),
                           lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))

    click = F.filter(F.array(F.struct(F.lit("click").alias("kind"),
                                      F.col("click_category_id").alias("category_id"))),
                     lambda e: e["category_id"].isNotNull())
    kinds = F.concat(click, tagged("order", F.col("order_category_ids")),
                     tagged("pay", F.col("pay_category_ids")))
    some = (F.col("click_category_id").isNotNull() | (F.size("order_category_ids") > 0)
            | (F.size("pay_category_ids") > 0))
    return actions.where(some).select("session_id", time_column, F.inline(kinds))


def touched_categories(events: DataFrame) -> DataFrame:
    return events.select("category_id").distinct()


def _kind_counts(events: DataFrame, kind: str, name: str) -> DataFrame:
    return (events.where(F.col("kind") == kind).groupBy("category_id")
            .agg(F.count(F.lit(1)).alias(name)))


def category_click_counts(events: DataFrame) -> DataFrame:
    return _kind_counts(events, "click", "click_count")


def category_order_counts(events: DataFrame) -> DataFrame:
    return _kind_counts(events, "order", "order_count")


def category_pay_counts(events: DataFrame) -> DataFrame:
    return _kind_counts(events, "pay", "pay_count")


def category_metrics(events: DataFrame) -> DataFrame:
    """Click, order and pay counts of every touched category, 0 where absent.

    Events are counted by category alone, so a task holds a row for each category,
    however many sessions touched it.
    """
    return events.groupBy("category_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")])


def _metric_order():
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(metrics: DataFrame, task_id: int, n: int = TOP_CATEGORIES) -> DataFrame:
    """The first n categories by clicks, orders, payments (descending), then id.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    the rank is numbered over the n surviving rows only.
    """
    top = metrics.orderBy(*_metric_order()).limit(n)
    return top.select(
        F.lit(task_id).cast("bigint").alias("task_id"), "category_id", "click_count",
        "order_count", "pay_count",
        F.row_number().over(Window.orderBy(*_metric_order())).alias("rank"))


def session_category_clicks(events: DataFrame) -> DataFrame:
    return (events.where(F.col("kind") == "click").groupBy("category_id", "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_category_session_clicks(session_clicks: DataFrame, top: DataFrame) -> DataFrame:
    """Session click counts of the top categories.

    ``top`` has at most n rows, so it is broadcast, and Spark drops the clicks of other
    categories before it counts them by session.
    """
    return session_clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")


def top_sessions_per_category(top_clicks: DataFrame, task_id: int, n: int = TOP_SESSIONS) -> DataFrame:
    """The n sessions with most clicks per category, ties by session_id.

    The ``rank <= n`` filter lets Spark insert a partial WindowGroupLimit before the
    shuffle, so a category holding most sessions still sends only n rows per task.
    """
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (top_clicks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.lit(task_id).cast("bigint").alias("task_id"), "category_id", "session_id",
                    "click_count", "rank"))
