"""Session-analysis queries over the raw tables under ``base_dir``.

Every function takes ``(spark, base_dir)`` plus keyword parameters with defaults,
reads the raw tables with their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import use_utc
from clickflow.operators import approx
from clickflow.operators import categories as cat
from clickflow.operators import stats, summaries
from clickflow.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from clickflow.operators.sessions import enrich_sessions as add_profiles
from clickflow.operators.sessions import session_rollup as rollup
from clickflow.plans.session_task import SessionTask
from clickflow.sources import actions as action_source
from clickflow.sources.tables import read_table
from clickflow.sources.tasks import task_specs as read_task_specs
from clickflow.sources.users import scan_users as dedupe_users

# Default tasks: one whose cohort spans the whole activity period, and for each
# filter a task that sets that filter's parameter.
DEFAULT_TASK_ID = 4
AGE_TASK_ID = 8
PROFESSIONALS_TASK_ID = 8
CITIES_TASK_ID = 23
SEX_TASK_ID = 23
KEYWORDS_TASK_ID = 16
CATEGORIES_TASK_ID = 20
COHORT_TASK_ID = 20
# A task whose range is short enough for the sample budget to reach every hour.
SAMPLE_TASK_ID = 20
# Task tables number their tasks differently.  Where one has no task of a default id, the session task with
# the widest date range stands in of those that the default's condition fits.
STAND_INS = {
    4: "(start_age is null or end_age is null) and professionals is null and cities is null and sex is null "
       "and keywords is null and category_ids is null",
    8: "start_age is not null and end_age is not null and professionals is not null",
    16: "keywords is not null",
    20: "category_ids is not null and end_date <= start_date + 3",
    23: "cities is not null and sex is not null",
}


def _actions(spark, base_dir):
    use_utc(spark)
    return read_table(spark, base_dir, "user_visit_action")


def normalize_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_source.normalize_actions(_actions(spark, base_dir))


def visit_action_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_source.action_rejects(_actions(spark, base_dir))


def scan_actions(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return action_source.scan_actions(_actions(spark, base_dir), start_date, end_date)


def scan_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_users(read_table(spark, base_dir, "user_info"))


def task_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_task_specs(read_table(spark, base_dir, "analysis_task"))


def session_rollup(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return rollup(scan_actions(spark, base_dir, start_date, end_date))


def enrich_sessions(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return add_profiles(session_rollup(spark, base_dir, start_date, end_date),
                           read_table(spark, base_dir, "user_info"))


def default_task_id(spark: SparkSession, base_dir: str, task_id: int) -> int:
    """The default task's id, or where the table has no such task, the id of the one that stands in for it."""
    specs = task_specs(spark, base_dir)
    fitting = f"task_id = {task_id} or (valid and task_type = 'session' and {STAND_INS[task_id]})"
    found = specs.where(fitting).orderBy(F.col("task_id") != task_id, F.col("start_date").asc_nulls_first(),
                                         F.col("end_date").desc_nulls_first(), "task_id").first()
    return found["task_id"] if found else task_id


def _task(spark, base_dir, task_id, default, **kw) -> SessionTask:
    return SessionTask(spark, base_dir, default_task_id(spark, base_dir, default) if task_id is None else task_id, **kw)


def filter_age(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, AGE_TASK_ID).filtered("age")


def filter_professionals(spark: SparkSession, base_dir: str,
                         task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, PROFESSIONALS_TASK_ID).filtered("professionals")


def filter_cities(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, CITIES_TASK_ID).filtered("cities")


def filter_sex(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, SEX_TASK_ID).filtered("sex")


def filter_keywords(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, KEYWORDS_TASK_ID).filtered("keywords")


def filter_categories(spark: SparkSession, base_dir: str,
                      task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, CATEGORIES_TASK_ID).filtered("categories")


def filter_sessions(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, COHORT_TASK_ID).cohort


def cohort_actions(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).cohort_actions


def category_events(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).events


def touched_categories(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return cat.touched_categories(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).events)


def category_click_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return cat.category_click_counts(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).events)


def category_order_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return cat.category_order_counts(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).events)


def category_pay_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return cat.category_pay_counts(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).events)


def category_metrics(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).metrics


def top_categories(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).top_categories


def session_category_clicks(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).session_clicks


def top_category_session_clicks(spark: SparkSession, base_dir: str,
                                task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).top_category_session_clicks


def top_sessions_per_category(spark: SparkSession, base_dir: str,
                              task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).top_sessions


def top_session_details(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).top_session_details


def session_detail(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).details


def visit_length_histogram(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return stats.visit_length_histogram(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).cohort)


def step_length_histogram(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return stats.step_length_histogram(_task(spark, base_dir, task_id, DEFAULT_TASK_ID).cohort)


def session_aggr_stat(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).aggr_stat


def sessions_per_hour(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    return _task(spark, base_dir, task_id, DEFAULT_TASK_ID).per_hour


def hourly_sample_quotas(spark: SparkSession, base_dir: str, task_id: int | None = None,
                         budget: int = DEFAULT_BUDGET) -> DataFrame:
    return _task(spark, base_dir, task_id, SAMPLE_TASK_ID, budget=budget).quotas


def stratified_session_sample(spark: SparkSession, base_dir: str, task_id: int | None = None,
                              budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> DataFrame:
    return _task(spark, base_dir, task_id, SAMPLE_TASK_ID, budget=budget, seed=seed).sample


def sampled_session_details(spark: SparkSession, base_dir: str, task_id: int | None = None,
                            budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> DataFrame:
    return _task(spark, base_dir, task_id, SAMPLE_TASK_ID, budget=budget, seed=seed).sampled_details


def approx_hourly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_hourly_active_users(normalize_actions(spark, base_dir))


def approx_visit_length_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_visit_length_percentiles(session_rollup(spark, base_dir))


def daily_session_summary(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return summaries.daily_session_summary(session_rollup(spark, base_dir, start_date, end_date))


def top_search_keywords(spark: SparkSession, base_dir: str, n: int = summaries.TOP_KEYWORDS) -> DataFrame:
    return summaries.top_search_keywords(normalize_actions(spark, base_dir), n)
