"""The user-action log: typing, rejects with reasons, and the date-range scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.parsing import (id_list_is_valid, parse_action_time, parse_id_list,
                                         parse_log_date)
from clickflow.schemas import ACTION_COLUMNS, ID_LIST_COLUMNS

TYPED_ACTION_COLUMNS = ACTION_COLUMNS


_PARTS = {name: f"_{name}_ids" for name in ID_LIST_COLUMNS}


def _typed_stage(raw: DataFrame) -> DataFrame:
    """Raw columns plus every parsed value and the reject reason, each computed once per row.

    The row is wrapped in a one-element ``inline``: a filter on ``reason`` cannot
    be pushed below a generator, so Catalyst does not copy the parse expressions
    into the filter condition (which would evaluate them twice and outgrow the
    JIT's method size limit).  All of it still runs in one code-generated stage.
    """
    parsed = raw.select(
        *ACTION_COLUMNS,
        parse_log_date(F.col("date")).alias("_date"),
        parse_action_time(F.col("action_time")).alias("_time"),
        *[parse_id_list(F.col(name)).alias(_PARTS[name]) for name in ID_LIST_COLUMNS])
    lists_ok = F.lit(True)
    for name in ID_LIST_COLUMNS:
        lists_ok = lists_ok & id_list_is_valid(F.col(name), F.col(_PARTS[name]))
    reason = (F.when(F.col("_date").isNull(), F.lit("date"))
              .when(F.col("_time").isNull(), F.lit("action_time"))
              .when(F.col("user_id").isNull(), F.lit("user_id"))
              .when(F.col("session_id").isNull(), F.lit("session_id"))
              .when(~lists_ok, F.lit("list")))
    fields = [F.col(c) for c in parsed.columns] + [reason.alias("reason")]
    return parsed.select(F.inline(F.array(F.struct(*fields))))


def _typed_columns() -> list[Column]:
    cols = []
    for name in ACTION_COLUMNS:
        if name == "date":
            cols.append(F.col("_date").alias("date"))
        elif name == "action_time":
            cols.append(F.col("_time").alias("action_time"))
        elif name == "search_keyword":
            cols.append(F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"))
        elif name in ID_LIST_COLUMNS:
            cols.append(F.col(_PARTS[name]).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Typed rows for every valid raw row; repeated rows stay repeated.

    Dates and times become ``date`` and ``timestamp``; id lists become
    ``array<bigint>`` in written order; an empty keyword becomes null.
    """
    return _typed_stage(raw).where(F.col("reason").isNull()).select(*_typed_columns())


def action_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed, unchanged, with the first failing check as ``reason``."""
    return _typed_stage(raw).where(F.col("reason").isNotNull()).select(*ACTION_COLUMNS, "reason")


def _date_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, (dt.date, dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return dt.date.fromisoformat(str(value)).isoformat()


def restrict_log_dates(raw: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Raw rows whose log date text lies in the inclusive range; open where a bound is None.

    Valid log dates are fixed-width ``yyyy-MM-dd``, so text order is date order and
    the predicate reaches the Parquet scan as a pushed filter.
    """
    start, end = _date_text(start_date), _date_text(end_date)
    if start is not None:
        raw = raw.where(F.col("date") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("date") <= F.lit(end))
    return raw


def scan_actions(raw: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Typed actions whose log date (not the date of action_time) is in the range."""
    return normalize_actions(restrict_log_dates(raw, start_date, end_date))
