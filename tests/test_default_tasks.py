"""Default tasks on tables that number their tasks differently. All rows are made up for the test."""

import pytest

from clickflow.plans import session_queries, session_sql
from clickflow.plans.session_analysis import TaskFailed, session_analysis
from clickflow.schemas import AD_CLICK_LOG, ANALYSIS_TASK, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION
from tests.compare import assert_same

TASKS = {
    5: "{startDate:['2026-03-03'],endDate:['2026-03-03'],sex:['female'],cities:['Brika']}",
    6: "{startDate:['2026-03-02']}",
    7: "{startDate:['2026-03-02'],endDate:['2026-03-03'],categoryIds:['11'],keywords:['tea']}",
    9: "{startDate:['2026-03-03'],startAge:['20'],endAge:['40'],professionals:['cook']}",
}


@pytest.fixture(scope="module")
def renumbered(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("renumbered"))
    actions = [(f"2026-03-0{2 + n % 2}", n % 3, f"s{n % 5}", 1, f"2026-03-0{2 + n % 2} 10:00:{10 + n}", "tea", 11 + n % 2, 5, "12", "5", None, None, 7)
               for n in range(30)]
    users = [(n, f"u{n}", f"n{n}", 25 + n, "cook", "Brika", "female") for n in range(3)]
    tasks = [(n, "t", "2026-04-01 00:00:00", None, None, "session", "created", text) for n, text in TASKS.items()]
    for name, rows, schema in (("user_visit_action", actions, USER_VISIT_ACTION), ("user_info", users, USER_INFO), ("analysis_task", tasks, ANALYSIS_TASK),
                               ("product_info", [], PRODUCT_INFO), ("ad_click_log", [], AD_CLICK_LOG)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_session_analysis_runs_without_the_default_id(spark, renumbered):
    row = session_analysis(spark, renumbered).first()
    assert (row["task_id"], row["session_count"]) == (6, 5)
    with pytest.raises(TaskFailed):
        session_analysis(spark, renumbered, task_id=4)


@pytest.mark.parametrize("name", ["top_categories", "filter_age", "filter_sex", "filter_keywords", "filter_sessions", "session_aggr_stat"])
def test_default_tasks_have_stand_ins(spark, renumbered, name):
    found = getattr(session_queries, name)(spark, renumbered)
    assert assert_same(found, renumbered, getattr(session_sql, f"{name.upper()}_SQL")) > 0
