"""Page-flow and product queries of page and product analysis tasks, from both task tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import pages
from clickflow.operators import products as product_ops
from clickflow.operators.filters import load_task_spec
from clickflow.plans.session_task import SessionTask
from clickflow.sources.tables import read_table
from clickflow.sources.tasks import task_specs

PAGE_TASK_TYPE = "page"
PRODUCT_TASK_TYPE = "product"


def _requested_task(spark: SparkSession, base_dir: str, task_id: int | None, wanted) -> SessionTask:
    """The task of that id; without one, the first valid task that fits ``wanted``, or a task without actions."""
    specs = task_specs(read_table(spark, base_dir, "analysis_task").unionByName(read_table(spark, base_dir, "report_task")))
    if task_id is None:
        task_id = specs.where(wanted & F.col("valid")).agg(F.min("task_id")).first()[0]
    task_id = -1 if task_id is None else task_id
    return SessionTask(spark, base_dir, task_id, spec=load_task_spec(specs, task_id))


def page_flow_conversion(spark: SparkSession, base_dir: str, task_id: int | None = None,
                         whole_site: bool = False) -> DataFrame:
    """Conversion along the target page flow of a page task (default: the first with a flow).

    The visits are those of the task's cohort; with ``whole_site``, all visits of its date range.
    """
    has_flow = (F.col("task_type") == PAGE_TASK_TYPE) & (F.size("target_page_flow") > 1)
    task = _requested_task(spark, base_dir, task_id, has_flow)
    flow = list(task.spec.target_page_flow or []) if task.usable else []
    actions = task.actions if whole_site else task.cohort_actions
    return pages.page_flow_conversion(actions, flow).select(
        F.lit(task.task_id).cast("bigint").alias("task_id"), "*")


def area_top_products(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Top clicked products per sales area for a product task (default: the first valid one)."""
    task = _requested_task(spark, base_dir, task_id, F.col("task_type") == PRODUCT_TASK_TYPE)
    catalogue = product_ops.product_catalogue(read_table(spark, base_dir, "product_info"))
    return product_ops.area_top_products(task.cohort_actions, read_table(spark, base_dir, "city_info"), catalogue, task.task_id)
