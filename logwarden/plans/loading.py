"""Loading a deployment's raw event-log files into the stored, date-partitioned log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.plans.layout import Tables
from logwarden.session import new_workdir
from logwarden.sources.ingest import event_log_ingest as ingest


def event_log_ingest(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Loads ``<root>/event_log.parquet`` into ``table_path`` (default: a fresh folder in the
    shared folder), checking each file's schema; returns the stored table."""
    target = table_path or Tables(new_workdir(spark, "tables")).event_log_path
    return ingest(spark, [Tables(root).event_log_path], target)
