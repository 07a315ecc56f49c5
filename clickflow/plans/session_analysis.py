"""The session-analysis job: one task's cohort to its five stored result tables.

For a task, the cohort of sessions is selected once and persisted, then feeds
the statistics row, the hourly sample, the top categories, their top sessions
and the detail rows of the sampled and top sessions.  Every table is
kept in a folder per task_id, so a rerun replaces only that task's rows.  Raw rows that cannot be typed go to a
quarantine table with their reason; it does not depend on the task and is
written once per run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import new_run_dir, use_utc
from clickflow.operators import task_cohorts as many
from clickflow.operators.details import session_detail
from clickflow.operators.filters import TaskSpec
from clickflow.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from clickflow.plans.session_queries import DEFAULT_TASK_ID, default_task_id
from clickflow.plans.session_task import SessionTask
from clickflow.sinks.task_tables import RESULT_TABLES, read_task_table, write_rows_of_tasks, write_task_rows
from clickflow.sources.actions import action_rejects, normalize_actions
from clickflow.sources.tables import read_table
from clickflow.sources.tasks import SPEC_COLUMNS, task_specs

QUARANTINE_TABLE = "action_quarantine"
INVALID_TASKS_TABLE = "invalid_tasks"


class TaskFailed(ValueError):
    """The task is unknown or its parameters cannot be read; nothing was written."""


def write_quarantine(spark: SparkSession, base_dir: str, output_root: str) -> None:
    """Store the raw action rows that cannot be typed, with the first failing check."""
    rejects = action_rejects(read_table(spark, base_dir, "user_visit_action"))
    rejects.write.mode("overwrite").parquet(f"{output_root}/{QUARANTINE_TABLE}")


def run_task(spark: SparkSession, base_dir: str, output_root: str, task_id: int,
             budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED,
             spec: TaskSpec | None = None, quarantine: bool = True) -> None:
    """Compute and store the five result tables of one task (and the quarantine, if asked)."""
    task = SessionTask(spark, base_dir, task_id, budget=budget, seed=seed, spec=spec)
    if task.spec is None:
        raise TaskFailed(f"unknown task {task_id}")
    if not task.spec.valid:
        raise TaskFailed(f"task {task_id} has unreadable parameters")
    if quarantine:
        write_quarantine(spark, base_dir, output_root)

    cohort = task.cohort.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_task_rows(task.aggr_stat, output_root, "session_aggr_stat", task_id)
        sample = task.sample.persist(StorageLevel.MEMORY_AND_DISK)
        top_sessions = task.top_sessions.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_task_rows(sample, output_root, "session_random_extract", task_id)
            write_task_rows(task.top_categories, output_root, "top10_category", task_id)
            write_task_rows(top_sessions, output_root, "top10_category_session", task_id)
            chosen = sample.select("session_id").unionByName(top_sessions.select("session_id")).distinct()
            details = task.details_of(chosen)
            write_task_rows(details, output_root, "session_detail", task_id)
        finally:
            sample.unpersist()
            top_sessions.unpersist()
    finally:
        cohort.unpersist()


def stored_stat(spark: SparkSession, output_root: str, task_ids) -> DataFrame:
    from clickflow.operators.stats import AGGR_STAT_COLUMNS
    ids = [int(t) for t in task_ids]
    table = read_task_table(spark, output_root, "session_aggr_stat")
    return table.where(F.col("task_id").isin(ids) if ids else F.lit(False)).select(*AGGR_STAT_COLUMNS)


def session_analysis(spark: SparkSession, base_dir: str, task_id: int | None = None,
                     output_root: str | None = None, budget: int = DEFAULT_BUDGET,
                     seed: str = DEFAULT_SEED) -> DataFrame:
    """Run one task, by default one over the whole activity period, and return its stored statistics row."""
    use_utc(spark)
    if task_id is None:
        task_id = default_task_id(spark, base_dir, DEFAULT_TASK_ID)
    root = output_root or new_run_dir(spark, "session-analysis")
    run_task(spark, base_dir, root, task_id, budget, seed)
    return stored_stat(spark, root, [task_id])


def session_tasks(spark: SparkSession, base_dir: str):
    """(valid session tasks, invalid session tasks) as lists of TaskSpec; a few hundred at most."""
    specs = task_specs(read_table(spark, base_dir, "analysis_task")).where(F.col("task_type") == "session")
    rows = specs.select(*SPEC_COLUMNS).orderBy("task_id").collect()
    all_specs = [TaskSpec.from_row(r) for r in rows]
    return [s for s in all_specs if s.valid], [s for s in all_specs if not s.valid]


def run_all_tasks(spark: SparkSession, base_dir: str, output_root: str,
                  budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> list[int]:
    """Compute and store the results of every valid session task together; report the invalid ones.

    The typed actions are stored once and feed all tasks, however many there are.  Each
    task's rows are those that ``run_task`` writes.  Returns the task ids.
    """
    valid, invalid = session_tasks(spark, base_dir)
    report = spark.createDataFrame([(s.task_id, "unreadable parameters") for s in invalid],
                                   "task_id bigint, reason string")
    report.write.mode("overwrite").parquet(f"{output_root}/{INVALID_TASKS_TABLE}")
    write_quarantine(spark, base_dir, output_root)
    ids = [s.task_id for s in valid]
    if not ids:
        return ids
    specs = task_specs(read_table(spark, base_dir, "analysis_task")).where((F.col("task_type") == "session") & F.col("valid"))
    stored = new_run_dir(spark, "typed-actions")
    normalize_actions(read_table(spark, base_dir, "user_visit_action")).write.partitionBy("date").parquet(stored)
    actions = spark.read.parquet(stored)
    users = read_table(spark, base_dir, "user_info")
    known = many.known_sessions(many.session_spans(many.daily_sessions(actions), specs), users).persist(StorageLevel.DISK_ONLY)
    cohorts = many.task_cohorts(known, specs)
    counted = many.cohort_categories(cohorts)
    try:
        top = many.top_categories_by_task(counted).persist(StorageLevel.DISK_ONLY)
        tables = {"session_aggr_stat": many.aggr_stats(cohorts, specs),
                  "session_random_extract": many.hourly_samples(cohorts, budget, seed),
                  "top10_category": top,
                  "top10_category_session": many.top_sessions_by_task(counted, top)}
        for name, rows in tables.items():
            write_rows_of_tasks(rows, output_root, name, ids)
        chosen = [read_task_table(spark, output_root, name).where(F.col("task_id").isin(ids)).select("task_id", "session_id")
                  for name in ("session_random_extract", "top10_category_session")]
        details = session_detail(many.chosen_actions(actions, specs, chosen[0].unionByName(chosen[1])), F.col("task_id"))
        write_rows_of_tasks(details, output_root, "session_detail", ids)
        top.unpersist()
    finally:
        known.unpersist()
    return ids


def session_analysis_all_tasks(spark: SparkSession, base_dir: str, output_root: str | None = None,
                               budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> DataFrame:
    use_utc(spark)
    root = output_root or new_run_dir(spark, "session-analysis-all")
    ran = run_all_tasks(spark, base_dir, root, budget, seed)
    return stored_stat(spark, root, ran)


def stored_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """(table_name, task_id, row_count) for every stored result table."""
    counts = None
    for name in RESULT_TABLES:
        part = (read_task_table(spark, output_root, name).groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), F.col("task_id").cast("bigint"), "row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def write_task_results(spark: SparkSession, base_dir: str, output_root: str | None = None,
                       budget: int = DEFAULT_BUDGET, seed: str = DEFAULT_SEED) -> DataFrame:
    """Run all session tasks, rerun the first one, and count the stored rows per table and task."""
    use_utc(spark)
    root = output_root or new_run_dir(spark, "task-results")
    ran = run_all_tasks(spark, base_dir, root, budget, seed)
    if ran:
        run_task(spark, base_dir, root, min(ran), budget, seed, quarantine=False)
    return stored_row_counts(spark, root)
