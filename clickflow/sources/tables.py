"""Batch readers of the five raw tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema; nothing is inferred."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))
