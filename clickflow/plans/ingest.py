"""Ingestion of the raw action log into a typed table partitioned by date."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clickflow.config import new_run_dir, use_utc
from clickflow.schemas import USER_VISIT_ACTION
from clickflow.sources.actions import action_rejects, normalize_actions
from clickflow.sources.tables import table_path

TYPED_TABLE = "user_visit_action_typed"
QUARANTINE_TABLE = "user_visit_action_rejects"


def ingest_actions(spark: SparkSession, source_path: str, output_root: str) -> None:
    """Type the raw log at ``source_path`` and write the typed table and the quarantine.

    The typed table is partitioned by date and written with dynamic partition
    overwrite: ingesting the same input again replaces the rows of those dates
    and keeps all other dates.  Every input row lands in exactly one output.  Rejects
    are kept by source path: ingesting another file leaves those of this one alone.
    """
    raw = spark.read.schema(USER_VISIT_ACTION).parquet(source_path)
    source = hashlib.sha256(source_path.encode()).hexdigest()[:16]
    (normalize_actions(raw).hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(f"{output_root}/{TYPED_TABLE}"))
    action_rejects(raw).write.mode("overwrite").parquet(f"{output_root}/{QUARANTINE_TABLE}/source={source}")


def read_typed_actions(spark: SparkSession, output_root: str) -> DataFrame:
    """The typed table; its schema is declared, so a table without rows reads as empty."""
    typed = normalize_actions(spark.createDataFrame([], USER_VISIT_ACTION))
    return spark.read.schema(typed.schema).parquet(f"{output_root}/{TYPED_TABLE}").select(*typed.columns)


def ingest_visit_actions(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = output_root or new_run_dir(spark, "action-ingest")
    ingest_actions(spark, table_path(base_dir, "user_visit_action"), root)
    return read_typed_actions(spark, root)
