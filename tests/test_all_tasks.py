"""All session tasks together give what each gives by itself."""

import datetime as dt

import pytest

from clickflow.config import new_run_dir
from clickflow.operators.task_cohorts import session_spans, with_most_clicks
from clickflow.plans.session_analysis import run_all_tasks, run_task, session_analysis_all_tasks, write_task_results
from clickflow.sinks.task_tables import RESULT_TABLES, read_task_table, write_rows_of_tasks


def _rows(spark, root, table, task_id):
    rows = read_task_table(spark, root, table).where(f"task_id = {task_id}")
    return sorted(map(str, rows.select(*sorted(rows.columns)).collect()))


@pytest.fixture(scope="module")
def together(spark, sf001):
    root = new_run_dir(spark, "together")
    return root, run_all_tasks(spark, sf001, root)


def test_tables_equal_single_runs(spark, sf001, together):
    root, ids = together
    alone = new_run_dir(spark, "alone")
    for task_id in [ids[0], ids[len(ids) // 2], ids[-1]]:
        run_task(spark, sf001, alone, task_id, quarantine=False)
        for table in RESULT_TABLES:
            assert _rows(spark, root, table, task_id) == _rows(spark, alone, table, task_id), (table, task_id)


def test_a_rerun_changes_no_table(spark, sf001, together):
    root, ids = together
    before = {table: [_rows(spark, root, table, task_id) for task_id in ids[:3]] for table in RESULT_TABLES}
    run_task(spark, sf001, root, ids[0], quarantine=False)
    assert before == {table: [_rows(spark, root, table, task_id) for task_id in ids[:3]] for table in RESULT_TABLES}


def test_every_valid_task_has_its_row(spark, sf0001):
    rows = session_analysis_all_tasks(spark, sf0001).collect()
    counts = {(r.table_name, r.task_id): r.row_count for r in write_task_results(spark, sf0001).collect()}
    assert {r.task_id for r in rows} == {task for table, task in counts if table == "session_aggr_stat"}
    assert all(counts["session_aggr_stat", r.task_id] == 1 for r in rows)
    assert all(("session_detail", r.task_id) in counts for r in rows if r.session_count)


def test_sessions_are_merged_once_for_many_tasks(spark):
    # Made-up sessions: "a" lasts two days, "b" one.
    day, next_day = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    daily = spark.createDataFrame(
        [("a", day, 1, ["x"], [7], dt.datetime(2026, 3, 2, 23), dt.datetime(2026, 3, 2, 23, 30), 2, [(7, 2, 0, 0)]),
         ("a", next_day, 1, ["y"], [7, 8], dt.datetime(2026, 3, 3, 0), dt.datetime(2026, 3, 3, 1), 3, [(7, 1, 0, 1), (8, 1, 0, 0)]),
         ("b", next_day, 2, [], [], dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 3, 5), 1, None)],
        "session_id string, date date, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>, first_time timestamp,"
        "last_time timestamp, step_length bigint, categories array<struct<category_id: bigint, click_count: bigint, order_count: bigint, pay_count: bigint>>")
    ranges = [(None, None), (day, next_day), (day, day)] * 50
    specs = spark.createDataFrame([(k, *r) for k, r in enumerate(ranges)], "task_id bigint, start_date date, end_date date")
    found = {(r.session_id, r.first_date, r.last_date): r for r in session_spans(daily, specs).collect()}
    assert session_spans(daily, specs).count() == len(found) == 3
    whole = found["a", day, next_day]
    assert (whole.visit_length, whole.step_length, whole.search_keywords) == (7200, 5, ["x", "y"])
    assert sorted(map(tuple, whole.categories)) == [(7, 3, 0, 1), (8, 1, 0, 0)]
    assert found["a", day, day].step_length == 2


def test_only_sessions_that_can_be_first_are_ranked(spark):
    # Made-up clicks: a few sessions with many, most with one.
    rows = [(task, 1, f"s{k}", max(1, 6 - k)) for task in (1, 2) for k in range(500)] + [(1, 2, "s1", 1)]
    clicked = spark.createDataFrame(rows, "task_id long, category_id long, session_id string, click_count long")
    found = sorted((r.task_id, r.category_id, r.click_count) for r in with_most_clicks(clicked, 4).collect())
    assert found == [(1, 1, n) for n in (3, 4, 5, 6)] + [(1, 2, 1)] + [(2, 1, n) for n in (3, 4, 5, 6)]


def test_rows_of_many_tasks_are_computed_once(spark, tmp_path):
    root, computed = str(tmp_path), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(20).selectExpr("id % 2 + 1 as task_id", "id").mapInArrow(counted, "task_id long, id long")
    write_rows_of_tasks(spark.createDataFrame([(3, 7)], "task_id long, id long"), root, "t", [3])
    write_rows_of_tasks(rows, root, "t", [1, 2, 3])
    assert computed.value == 20
    assert sorted(r.id for r in read_task_table(spark, root, "t").collect()) == list(range(20))
