"""Cohort selection: the six session filters of an analysis task.

A rule whose parameter the task does not give passes every session.  With the
parameter given, a missing value in the session fails.  Comparisons are exact
(case, accents and spaces matter).  Parameters arrive as literals, so Catalyst
folds them into one predicate per task.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.sources.tasks import SPEC_COLUMNS


@dataclass(frozen=True)
class TaskSpec:
    """The typed parameters of one analysis task (a row of ``task_specs``)."""

    task_id: int
    task_type: str | None = None
    task_status: str | None = None
    valid: bool = True
    start_date: object = None
    end_date: object = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple | None = None
    cities: tuple | None = None
    sex: str | None = None
    keywords: tuple | None = None
    category_ids: tuple | None = None
    target_page_flow: tuple | None = None

    @classmethod
    def from_row(cls, row) -> "TaskSpec":
        values = row.asDict()
        kwargs = {}
        for f in fields(cls):
            v = values.get(f.name)
            kwargs[f.name] = tuple(v) if isinstance(v, list) else v
        return cls(**kwargs)


def load_task_spec(specs: DataFrame, task_id: int) -> TaskSpec | None:
    """Bring one task's parameters to the Spark driver; None for an unknown task_id."""
    rows = specs.where(F.col("task_id") == F.lit(task_id)).select(*SPEC_COLUMNS).limit(1).collect()
    return TaskSpec.from_row(rows[0]) if rows else None


def _overlaps(values: Column, choices: tuple, element_type: str) -> Column:
    if not choices:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(values, F.array(*[F.lit(c).cast(element_type) for c in choices])),
                      F.lit(False))


def age_rule(spec: TaskSpec) -> Column:
    if spec.start_age is None or spec.end_age is None:
        return F.lit(True)
    return F.coalesce(F.col("age").between(spec.start_age, spec.end_age), F.lit(False))


def professionals_rule(spec: TaskSpec) -> Column:
    if spec.professionals is None:
        return F.lit(True)
    return F.coalesce(F.col("professional").isin(list(spec.professionals)), F.lit(False))


def cities_rule(spec: TaskSpec) -> Column:
    if spec.cities is None:
        return F.lit(True)
    return F.coalesce(F.col("city").isin(list(spec.cities)), F.lit(False))


def sex_rule(spec: TaskSpec) -> Column:
    if spec.sex is None:
        return F.lit(True)
    return F.coalesce(F.col("sex") == F.lit(spec.sex), F.lit(False))


def keywords_rule(spec: TaskSpec) -> Column:
    if spec.keywords is None:
        return F.lit(True)
    return _overlaps(F.col("search_keywords"), spec.keywords, "string")


def categories_rule(spec: TaskSpec) -> Column:
    if spec.category_ids is None:
        return F.lit(True)
    return _overlaps(F.col("click_category_ids"), spec.category_ids, "bigint")


RULES = {
    "age": age_rule,
    "professionals": professionals_rule,
    "cities": cities_rule,
    "sex": sex_rule,
    "keywords": keywords_rule,
    "categories": categories_rule,
}


def apply_rules(sessions: DataFrame, spec: TaskSpec | None, names=tuple(RULES)) -> DataFrame:
    """Sessions passing the named rules together; an unknown or invalid task passes none."""
    if spec is None or not spec.valid:
        return sessions.where(F.lit(False))
    cond = F.lit(True)
    for name in names:
        cond = cond & RULES[name](spec)
    return sessions.where(cond)


def filter_sessions(sessions: DataFrame, spec: TaskSpec | None) -> DataFrame:
    """The task's cohort: enriched sessions passing all six rules."""
    return apply_rules(sessions, spec)
