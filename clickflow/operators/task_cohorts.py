"""The session analysis of many tasks at once, keyed by task_id, from one reading of the action log.

Actions are first rolled up per session and log date.  Tasks differ in their date range and filters, but a
session has few dates, so it is merged once for every run of its dates (span) that some task's range cuts out of it.
Each span is then held against all tasks where it lies: what is shuffled and stored grows with the log, not with
the number of tasks.  The results are those that each task gives by itself.  There are some thousand tasks at
most, so they are small enough for every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.categories import TOP_CATEGORIES, TOP_SESSIONS, category_events
from clickflow.operators.sampling import draw_key
from clickflow.operators.stats import bucket_counts, share_columns

PARAMETERS = ["start_age", "end_age", "professionals", "cities", "sex", "keywords", "category_ids"]


_COUNTS = ("click_count", "order_count", "pay_count")


def daily_sessions(actions: DataFrame) -> DataFrame:
    """What each session did on each log date; the parts of any date range merge into its sessions."""
    days = actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"),
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("step_length"))
    touched = session_categories(actions).groupBy("session_id", "date").agg(
        F.collect_list(F.struct("category_id", *_COUNTS)).alias("categories"))
    return days.join(touched, ["session_id", "date"], "left")


def in_range(first: str, last: str) -> Column:
    """Whether a date range, open where it gives no bound, holds the dates from ``first`` to ``last``."""
    return ((F.col("start_date").isNull() | (F.col("start_date") <= F.col(first)))
            & (F.col("end_date").isNull() | (F.col("end_date") >= F.col(last))))


def cuts_out() -> Column:
    """Whether a date range holds a span and none of its session's other dates."""
    return (in_range("first_date", "last_date")
            & (F.col("date_before").isNull() | F.coalesce(F.col("start_date") > F.col("date_before"), F.lit(False)))
            & (F.col("date_after").isNull() | F.coalesce(F.col("end_date") < F.col("date_after"), F.lit(False))))


def _summed_categories() -> Column:
    """The categories of a span's days, each once."""
    every = F.flatten(F.filter("days.categories", lambda x: x.isNotNull()))

    def summed(own: Column, name: str) -> Column:
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda so_far, x: so_far + x[name]).alias(name)

    def total(category: Column) -> Column:
        own = F.filter(every, lambda x: x["category_id"].eqNullSafe(category))
        return F.struct(category.alias("category_id"), *[summed(own, name) for name in _COUNTS])

    several = F.transform(F.array_distinct(F.transform(every, lambda x: x["category_id"])), total)
    return F.when(F.size("days") == 1, every).otherwise(several)


def session_spans(daily: DataFrame, specs: DataFrame) -> DataFrame:
    """Sessions merged from their days, once for each run of days that some task's date range cuts out."""
    days = daily.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("date", *[c for c in daily.columns if c not in ("session_id", "date")]))).alias("all"))
    begun = days.select("session_id", "all", F.explode(F.sequence(F.lit(0), F.size("all") - 1)).alias("i"))
    spans = begun.select("*", F.explode(F.sequence("i", F.size("all") - 1)).alias("j"))

    def date(place: Column) -> Column:
        return F.get("all", place)["date"]

    i, j = F.col("i"), F.col("j")
    bounds = {"date_before": date(i - 1), "first_date": date(i), "last_date": date(j), "date_after": date(j + 1)}
    wanted = spans.withColumns(bounds).join(F.broadcast(specs.select("start_date", "end_date").distinct()), cuts_out(), "left_semi")

    def united(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(f"days.{name}"))).alias(name)

    first, last = F.array_min("days.first_time"), F.array_max("days.last_time")
    return wanted.withColumn("days", F.slice("all", i + 1, j - i + 1)).select(
        "session_id", *bounds, F.array_min("days.user_id").alias("user_id"), united("search_keywords"), united("click_category_ids"),
        first.alias("start_time"), (F.unix_seconds(last) - F.unix_seconds(first)).alias("visit_length"),
        F.aggregate("days.step_length", F.lit(0).cast("bigint"), lambda so_far, x: so_far + x).alias("step_length"),
        _summed_categories().alias("categories"))


def passes_filters() -> Column:
    """Whether a session passes its task's filters, which stand beside it in the struct ``task``."""
    def given(condition: Column, *parameters: str) -> Column:
        absent = F.lit(False)
        for name in parameters:
            absent = absent | F.col(f"task.{name}").isNull()
        return absent | F.coalesce(condition, F.lit(False))
    return (given(F.col("age").between(F.col("task.start_age"), F.col("task.end_age")), "start_age", "end_age")
            & given(F.array_contains("task.professionals", F.col("professional")), "professionals")
            & given(F.array_contains("task.cities", F.col("city")), "cities")
            & given(F.col("sex") == F.col("task.sex"), "sex")
            & given(F.arrays_overlap("search_keywords", "task.keywords"), "keywords")
            & given(F.arrays_overlap("click_category_ids", "task.category_ids"), "category_ids"))


def known_sessions(spans: DataFrame, users: DataFrame) -> DataFrame:
    """The spans of known users with their profile.

    Copies of a user are joined as they are and dropped afterwards, so that a user with very many sessions
    can be split between tasks of the join.
    """
    profiles = users.select("user_id", "age", "professional", "city", "sex")
    return spans.join(profiles, "user_id").dropDuplicates(["session_id", "first_date", "last_date"])


def task_cohorts(known: DataFrame, specs: DataFrame) -> DataFrame:
    """(task_id, session): every task's sessions of known users that pass all of its filters."""
    tasks = F.broadcast(specs.select("task_id", "start_date", "end_date", F.struct(*PARAMETERS).alias("task")))
    return known.join(tasks, cuts_out() & passes_filters()).drop("task", "start_date", "end_date")


def aggr_stats(cohorts: DataFrame, specs: DataFrame) -> DataFrame:
    """One row of bucket shares per task; zeros for an empty cohort."""
    counts = specs.select("task_id").join(cohorts.groupBy("task_id").agg(*bucket_counts()), "task_id", "left").fillna(0)
    return counts.select("task_id", "session_count", *share_columns())


def hourly_samples(cohorts: DataFrame, budget: int, seed: str) -> DataFrame:
    """For every task, the hour-stratified sample that its quotas allow.

    A task has quotas in ``budget`` hours at most, so only the sessions of these are shuffled and sorted.
    """
    timed = cohorts.withColumns({"date": F.to_date("start_time"), "hour": F.hour("start_time")})
    per_hour = timed.groupBy("task_id", "date", "hour").agg(F.count(F.lit(1)).alias("sessions"))
    days = F.size(F.collect_set("date").over(Window.partitionBy("task_id")))
    day_sessions = F.sum("sessions").over(Window.partitionBy("task_id", "date"))
    share = F.floor((F.col("sessions").cast("double") / day_sessions) * F.floor(F.lit(budget) / days))
    quotas = per_hour.select("task_id", "date", "hour", F.least("sessions", share).alias("quota")).where("quota > 0")
    order = Window.partitionBy("task_id", "date", "hour").orderBy("draw", "session_id")
    drawn = (timed.join(F.broadcast(quotas), ["task_id", "date", "hour"])
             .select("task_id", "date", "hour", "quota", "session_id", "start_time", "search_keywords", "click_category_ids", draw_key(seed).alias("draw"))
             .withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= budget))
    return drawn.where(F.col("pick") <= F.col("quota")).select("task_id", "session_id", "start_time", "search_keywords", "click_category_ids")


def session_categories(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per session, log date and category."""
    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
    events = category_events(actions, "date")
    return events.groupBy("session_id", "date", "category_id").agg(count("click"), count("order"), count("pay"))


def cohort_categories(cohorts: DataFrame) -> DataFrame:
    """Clicks, orders and payments per task, session and category, over the sessions of the task's cohort."""
    return cohorts.select("task_id", "session_id", F.inline("categories"))


def top_categories_by_task(counted: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Every task's first n categories by clicks, orders, payments, then id."""
    totals = counted.groupBy("task_id", "category_id").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    order = Window.partitionBy("task_id").orderBy(*[F.desc(c) for c in _COUNTS], "category_id")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def with_most_clicks(clicked: DataFrame, n: int) -> DataFrame:
    """Of each task and category the sessions that fewer than n others beat in clicks: all that can be among the first n."""
    counts = clicked.groupBy("task_id", "category_id", "click_count").agg(F.count(F.lit(1)).alias("sessions"))
    so_far = F.sum("sessions").over(Window.partitionBy("task_id", "category_id").orderBy(F.desc("click_count")))
    high = counts.withColumn("more_clicks", so_far - F.col("sessions")).where(F.col("more_clicks") < n)
    return clicked.join(F.broadcast(high.select("task_id", "category_id", "click_count")), ["task_id", "category_id", "click_count"], "left_semi")


def top_sessions_by_task(counted: DataFrame, top: DataFrame, n: int = TOP_SESSIONS) -> DataFrame:
    """For every top category of a task, the n sessions that clicked it most, ties by session_id."""
    order = Window.partitionBy("task_id", "category_id").orderBy(F.desc("click_count"), "session_id")
    clicked = counted.where(F.col("click_count") > 0).select("task_id", "category_id", "session_id", "click_count")
    of_top = clicked.join(F.broadcast(top.select("task_id", "category_id")), ["task_id", "category_id"], "left_semi")
    return (with_most_clicks(of_top, n).select("task_id", "category_id", "session_id", "click_count")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n))


def chosen_actions(actions: DataFrame, specs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(task_id, action): the actions in each task's range of the sessions chosen for it."""
    own = actions.join(chosen.select("task_id", "session_id").distinct(), "session_id")
    ranges = F.broadcast(specs.select("task_id", "start_date", "end_date"))
    return own.join(ranges, "task_id").where(in_range("date", "date")).drop("start_date", "end_date")
