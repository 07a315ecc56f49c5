"""Typing of raw text columns: log dates, action times, comma-separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid raw values.  Calendar validity is checked by the parser itself.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def parse_log_date(raw: Column) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when the shape or the calendar is wrong."""
    return F.when(raw.rlike(DATE_SHAPE), F.try_to_date(raw, "yyyy-MM-dd"))


def parse_action_time(raw: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` (one- or two-digit hour) as a timestamp, else null."""
    return F.when(raw.rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd H:mm:ss")))


# What no comma list of integers holds: another character, or white space inside a number.  Searching for one
# place, not matching the whole list, takes lists of any length.
NOT_IN_ID_LIST = r"[^0-9+,\s-]|[0-9+-]\s+[0-9+-]"


def parse_id_list(raw: Column) -> Column:
    """A comma list as ``array<bigint>`` in written order, empty parts skipped.

    Built from ``split``, ``array_remove`` and an element-wise ``try_cast`` only,
    so the expression stays inside whole-stage code generation.  A part that is
    not a 64-bit integer becomes a null element (see ``id_list_is_valid``).
    """
    parts = F.array_remove(F.split(F.regexp_replace(raw, r"\s", ""), ",", -1), "")
    return parts.try_cast("array<bigint>")


def id_list_is_valid(raw: Column, parsed: Column) -> Column:
    """True when the list is null, or every part is an integer of at most 64 bits or empty.

    A part that is none is a null element; joining with and without a null
    replacement differs exactly then (no lambda, so code generation is kept).
    """
    fits = F.array_join(parsed, ",") == F.array_join(parsed, ",", "?")
    return raw.isNull() | (~raw.rlike(NOT_IN_ID_LIST) & fits)


def split_choices(raw: Column) -> Column:
    """A comma-joined choice list as ``array<string>``: parts kept exactly, empty parts dropped."""
    return F.when(raw.isNotNull(), F.filter(F.split(raw, ",", -1), lambda p: p != ""))
