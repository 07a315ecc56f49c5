"""Session queries drop rows where they are read, and tasks hold little of what they join and count."""

import re

import pytest

from clickflow.operators import categories
from clickflow.plans import session_queries
from clickflow.plans.session_task import SessionTask


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_details_of_chosen_sessions_are_not_shuffled(spark, sf001, large_tables):
    chosen = spark.createDataFrame([("a",)], "session_id string")
    assert "Exchange hashpartitioning" not in _plan(SessionTask(spark, sf001, 4).details_of(chosen))


def test_cohort_actions_are_not_sorted(spark, large_tables):
    actions = spark.createDataFrame([("a", 1)], "session_id string, page_id long")
    plan = _plan(categories.cohort_actions(actions, actions.select("session_id").distinct()))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortMerge", "Sort")


def test_category_totals_are_counted_without_sessions(spark, sf001):
    assert not re.search(r"keys=\[category_id#\d+L?, session_id", _plan(session_queries.category_metrics(spark, sf001)))


def test_actions_without_categories_are_dropped_before_the_shuffle(spark, sf001, large_tables):
    plan = _plan(session_queries.session_category_clicks(spark, sf001))
    shuffled = plan[plan.index("Exchange hashpartitioning(session_id"):]
    assert re.search(r"Filter .*isnotnull\(click_category_id#\d+L\) OR", shuffled)
