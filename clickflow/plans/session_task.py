"""The lazily built plan of one analysis task, shared by all session queries.

Each property is a DataFrame; nothing runs until an action.  Only the task's
parameters are brought to the Spark driver, as literals for the predicates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import use_utc
from clickflow.operators import categories as cat
from clickflow.operators import sampling, stats
from clickflow.operators.details import details_of_sessions, session_detail
from clickflow.operators.filters import TaskSpec, apply_rules, load_task_spec
from clickflow.operators.sessions import enrich_sessions, session_rollup
from clickflow.sources.actions import scan_actions
from clickflow.sources.tables import read_table
from clickflow.sources.tasks import task_specs


class SessionTask:
    """Inputs and intermediate results of the session analysis of one task."""

    def __init__(self, spark: SparkSession, base_dir: str, task_id: int,
                 budget: int = sampling.DEFAULT_BUDGET, seed: str = sampling.DEFAULT_SEED,
                 spec: TaskSpec | None = None):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.task_id = task_id
        self.budget = budget
        self.seed = seed
        self.raw_actions = read_table(spark, base_dir, "user_visit_action")
        self.users = read_table(spark, base_dir, "user_info")
        self.specs = task_specs(read_table(spark, base_dir, "analysis_task"))
        self.spec = spec if spec is not None else load_task_spec(self.specs, task_id)

    @property
    def usable(self) -> bool:
        return self.spec is not None and self.spec.valid

    def _in_range(self, raw_actions: DataFrame) -> DataFrame:
        """Typed actions of the task's date range (none for an unknown or invalid task)."""
        if not self.usable:
            return scan_actions(raw_actions).where(F.lit(False))
        return scan_actions(raw_actions, self.spec.start_date, self.spec.end_date)

    @cached_property
    def actions(self) -> DataFrame:
        return self._in_range(self.raw_actions)

    @cached_property
    def sessions(self) -> DataFrame:
        return enrich_sessions(session_rollup(self.actions), self.users)

    def filtered(self, *rules: str) -> DataFrame:
        return apply_rules(self.sessions, self.spec, rules)

    @cached_property
    def cohort(self) -> DataFrame:
        return apply_rules(self.sessions, self.spec)

    @cached_property
    def cohort_actions(self) -> DataFrame:
        return cat.cohort_actions(self.actions, self.cohort)

    @cached_property
    def events(self) -> DataFrame:
        return cat.category_events(self.cohort_actions)

    @cached_property
    def metrics(self) -> DataFrame:
        return cat.category_metrics(self.events)

    @cached_property
    def top_categories(self) -> DataFrame:
        return cat.top_categories(self.metrics, self.task_id)

    @cached_property
    def session_clicks(self) -> DataFrame:
        return cat.session_category_clicks(self.events)

    @cached_property
    def top_category_session_clicks(self) -> DataFrame:
        return cat.top_category_session_clicks(self.session_clicks, self.top_categories)

    @cached_property
    def top_sessions(self) -> DataFrame:
        return cat.top_sessions_per_category(self.top_category_session_clicks, self.task_id)

    @cached_property
    def details(self) -> DataFrame:
        return session_detail(self.cohort_actions, self.task_id)

    def details_of(self, chosen: DataFrame) -> DataFrame:
        """Detail rows of sessions chosen from the cohort; only their actions are typed."""
        return session_detail(self._in_range(details_of_sessions(self.raw_actions, chosen)), self.task_id)

    @cached_property
    def top_session_details(self) -> DataFrame:
        return self.details_of(self.top_sessions)

    @cached_property
    def per_hour(self) -> DataFrame:
        return sampling.sessions_per_hour(self.cohort)

    @cached_property
    def quotas(self) -> DataFrame:
        return sampling.hourly_sample_quotas(self.per_hour, self.budget)

    @cached_property
    def sample(self) -> DataFrame:
        return sampling.stratified_session_sample(self.cohort, self.quotas, self.task_id,
                                                  self.budget, self.seed)

    @cached_property
    def sampled_details(self) -> DataFrame:
        return self.details_of(self.sample)

    @cached_property
    def aggr_stat(self) -> DataFrame:
        return stats.session_aggr_stat(self.cohort, self.task_id)
