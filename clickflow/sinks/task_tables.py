"""Result tables of the session analysis, partitioned by task_id.

Writing a task's rows replaces exactly that task's folder, even by no rows at
all, so rerunning a task leaves other tasks' rows untouched and running it twice
equals running it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RESULT_TABLES = ["session_aggr_stat", "session_random_extract", "session_detail",
                 "top10_category", "top10_category_session"]


def write_task_rows(df: DataFrame, root: str, table: str, task_id: int) -> None:
    """Replace the task's rows in ``root/table`` by those of ``df``; other tasks are kept."""
    df.drop("task_id").write.mode("overwrite").parquet(f"{root}/{table}/task_id={int(task_id)}")


def write_rows_of_tasks(df: DataFrame, root: str, table: str, task_ids: list[int]) -> None:
    """Replace the rows of all given tasks, a few hundred at most; those without new rows are emptied.

    The rows are computed once: which tasks have some is noted while they are written.
    """
    written = Observation()
    noted = df.observe(written, F.collect_set("task_id").alias("task_ids"))
    (noted.hint("rebalance", "task_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task_id").parquet(f"{root}/{table}"))
    for task_id in set(task_ids) - set(written.get["task_ids"]):
        write_task_rows(df.limit(0), root, table, task_id)


def read_task_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}").withColumn("task_id", F.col("task_id").cast("bigint"))
