"""Analysis tasks: JSON parameters read into typed filter fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.parsing import parse_log_date, split_choices

# Parameter keys of a task, each a JSON array whose first element counts.
PARAM_KEYS = ["startDate", "endDate", "startAge", "endAge", "professionals", "cities", "sex",
              "keywords", "categoryIds", "targetPageFlow"]

_PARAM_SCHEMA = ", ".join(f"{k} array<string>" for k in PARAM_KEYS) + ", _unreadable string"
_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unreadable",
}

SPEC_COLUMNS = ["task_id", "task_type", "task_status", "valid", "start_date", "end_date",
                "start_age", "end_age", "professionals", "cities", "sex", "keywords",
                "category_ids", "target_page_flow"]


def _first(key: str) -> Column:
    return F.try_element_at(F.col("p." + key), F.lit(1))


def _int_parts(value: Column) -> Column:
    return F.filter(F.transform(split_choices(value), lambda x: F.trim(x).try_cast("bigint")),
                    lambda x: x.isNotNull())


def task_specs(raw: DataFrame) -> DataFrame:
    """One row per task with typed parameters and a ``valid`` flag.

    Lenient JSON (unquoted keys, single quotes) is accepted.  A null, empty or unreadable
    parameter text, or a date or age that does not parse, makes the task invalid,
    and then every parameter column is null.
    """
    parsed = raw.select("task_id", "task_type", "task_status", "task_param",
                        F.from_json("task_param", _PARAM_SCHEMA, _JSON_OPTIONS).alias("p"),
                        (F.trim("task_param") != "").alias("has_text"))
    fields = parsed.select(
        "task_id", "task_type", "task_status", "task_param", "p._unreadable", "has_text",
        _first("startDate").alias("start_text"), _first("endDate").alias("end_text"),
        _first("startAge").alias("start_age_text"), _first("endAge").alias("end_age_text"),
        parse_log_date(_first("startDate")).alias("start_date"),
        parse_log_date(_first("endDate")).alias("end_date"),
        _first("startAge").try_cast("int").alias("start_age"),
        _first("endAge").try_cast("int").alias("end_age"),
        split_choices(_first("professionals")).alias("professionals"),
        split_choices(_first("cities")).alias("cities"),
        _first("sex").alias("sex"),
        split_choices(_first("keywords")).alias("keywords"),
        _int_parts(_first("categoryIds")).alias("category_ids"),
        _int_parts(_first("targetPageFlow")).alias("target_page_flow"),
    )
    valid = (F.coalesce("has_text", F.lit(False))
             & F.col("_unreadable").isNull()
             & (F.col("start_text").isNull() | F.col("start_date").isNotNull())
             & (F.col("end_text").isNull() | F.col("end_date").isNotNull())
             & (F.col("start_age_text").isNull() | F.col("start_age").isNotNull())
             & (F.col("end_age_text").isNull() | F.col("end_age").isNotNull()))
    fields = fields.withColumn("valid", F.coalesce(valid, F.lit(False)))
    out = [F.col("task_id"), F.col("task_type"), F.col("task_status"), F.col("valid")]
    for name in SPEC_COLUMNS[4:]:
        out.append(F.when(F.col("valid"), F.col(name)).alias(name))
    return fields.select(*out)
