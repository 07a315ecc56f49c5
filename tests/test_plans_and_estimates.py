"""Physical plans keep the scan filters and stay JVM-side; estimates meet their error bounds."""

from pyspark.sql import functions as F

from clickflow.plans import ad_queries, session_analysis, session_queries
from clickflow.plans.session_sql import SESSION_AGGR_STAT_SQL
from tests.compare import assert_same, duckdb_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(session_queries.top_categories(spark, sf001))
    assert "GreaterThanOrEqual(date,2026-03-02)" in plan and "LessThanOrEqual(date,2026-03-29)" in plan


def test_no_python_evaluation(spark, sf001):
    for df in [session_queries.top_sessions_per_category(spark, sf001),
               session_queries.stratified_session_sample(spark, sf001),
               ad_queries.province_top_ads(spark, sf001),
               ad_queries.ad_click_trend_watermarked(spark, sf001)]:
        plan = _plan(df)
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = session_queries.top_sessions_per_category(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in _plan(df)


def test_daily_reach_within_five_percent(spark, sf001):
    est = {(r.date, r.ad_id): r.reach_estimate for r in ad_queries.approx_daily_ad_reach(spark, sf001).collect()}
    exact = {(r.date, r.ad_id): r.n for r in ad_queries.parse_ad_clicks(spark, sf001)
             .groupBy("date", "ad_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
        if n == 1:
            assert est[key] == 1


def test_hourly_users_within_five_percent(spark, sf001):
    est = {(r.date, r.hour): r.users_estimate
           for r in session_queries.approx_hourly_active_users(spark, sf001).collect()}
    exact = {(r.date, r.hour): r.n for r in session_queries.normalize_actions(spark, sf001)
             .groupBy(F.to_date("action_time").alias("date"), F.hour("action_time").alias("hour"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_visit_length_percentiles_rank_error(spark, sf001):
    rows = session_queries.approx_visit_length_percentiles(spark, sf001).orderBy("percentile").collect()
    lengths = sorted(r.visit_length for r in session_queries.session_rollup(spark, sf001).collect())
    n = len(lengths)
    assert [r.percentile for r in rows] == [0.5, 0.9, 0.99]
    assert [r.visit_length for r in rows] == sorted(r.visit_length for r in rows)
    for r in rows:
        assert r.visit_length in lengths
        lo = lengths.index(r.visit_length)
        hi = n - 1 - lengths[::-1].index(r.visit_length)
        target = r.percentile * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_all_tasks_and_rerun(spark, sf0001, tmp_path):
    root = str(tmp_path / "results")
    stats = {r.task_id: r for r in session_analysis.session_analysis_all_tasks(spark, sf0001, root).collect()}
    valid, invalid = session_analysis.session_tasks(spark, sf0001)
    assert set(stats) == {s.task_id for s in valid}
    for task_id in stats:
        sql = SESSION_AGGR_STAT_SQL.replace("task_id = 4 AND valid", f"task_id = {task_id} AND valid") \
            .replace("CAST(4 AS BIGINT)", f"CAST({task_id} AS BIGINT)")
        _, rows = duckdb_rows(sf0001, sql)
        assert tuple(stats[task_id]) == rows[0]
    before = sorted(session_analysis.stored_row_counts(spark, root).collect())
    session_analysis.run_task(spark, sf0001, root, min(stats))
    assert sorted(session_analysis.stored_row_counts(spark, root).collect()) == before


def test_unknown_task_fails_and_writes_nothing(spark, sf0001, tmp_path):
    import pytest
    root = str(tmp_path / "results")
    with pytest.raises(session_analysis.TaskFailed):
        session_analysis.run_task(spark, sf0001, root, 999999)
    assert not (tmp_path / "results").exists()


def test_ingest_rewrite_keeps_other_dates(spark, sf0001, tmp_path):
    from clickflow.plans import ingest
    from clickflow.sources.tables import table_path
    root = str(tmp_path / "typed")
    ingest.ingest_actions(spark, table_path(sf0001, "user_visit_action"), root)
    first = ingest.read_typed_actions(spark, root).count()
    ingest.ingest_actions(spark, table_path(sf0001, "user_visit_action"), root)
    assert ingest.read_typed_actions(spark, root).count() == first
    assert_same(ingest.read_typed_actions(spark, root), sf0001,
                "WITH" + __import__("clickflow.plans.session_sql", fromlist=["x"]).TYPED_ACTIONS_CTE
                + " SELECT * FROM typed_actions")


def test_category_drill_down_reuses_its_shared_aggregate(spark, sf001):
    df = session_queries.top_sessions_per_category(spark, sf001)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
