"""Invariants over the real tables, and the reference SQL on the table copy with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans import ad_queries, ad_sql, session_queries, session_sql
from clickflow.plans.session_task import SessionTask
from tests.compare import assert_same
from tests.conftest import data_root


def test_histograms_sum_to_cohort_size(spark, sf001):
    task = SessionTask(spark, sf001, session_queries.DEFAULT_TASK_ID)
    size = task.cohort.count()
    from clickflow.operators import stats
    assert stats.visit_length_histogram(task.cohort).agg(F.sum("session_count")).first()[0] == size
    assert stats.step_length_histogram(task.cohort).agg(F.sum("session_count")).first()[0] == size


def test_sample_meets_every_quota(spark, sf001):
    task = SessionTask(spark, sf001, session_queries.SAMPLE_TASK_ID)
    quotas = {(r.date, r.hour): r.quota for r in task.quotas.collect()}
    drawn = {}
    for r in task.sample.select(F.to_date("start_time").alias("d"), F.hour("start_time").alias("h")).collect():
        drawn[(r.d, r.h)] = drawn.get((r.d, r.h), 0) + 1
    assert {k: v for k, v in quotas.items() if v > 0} == drawn
    assert sum(quotas.values()) <= 100


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return (sorted(session_queries.top_sessions_per_category(spark, sf001).collect()),
                    sorted(session_queries.stratified_session_sample(spark, sf001).collect()),
                    sorted(ad_queries.dynamic_blacklist(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert run(3) == run(11)


ODD_CASES = [
    (session_queries, session_sql, "normalize_actions"),
    (session_queries, session_sql, "visit_action_rejects"),
    (session_queries, session_sql, "task_specs"),
    (session_queries, session_sql, "scan_users"),
    (session_queries, session_sql, "session_rollup"),
    (session_queries, session_sql, "filter_sessions"),
    (session_queries, session_sql, "top_categories"),
    (session_queries, session_sql, "stratified_session_sample"),
    (ad_queries, ad_sql, "ad_click_rejects"),
    (ad_queries, ad_sql, "kept_ad_clicks"),
    (ad_queries, ad_sql, "province_top_ads"),
]


@pytest.mark.parametrize("module,sql,name", ODD_CASES, ids=[c[2] for c in ODD_CASES])
def test_odd_rows(spark, module, sql, name):
    odd = os.path.join(data_root(), "odd")
    assert_same(getattr(module, name)(spark, odd), odd, getattr(sql, name.upper() + "_SQL"))
