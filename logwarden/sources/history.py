"""The audit history table: creation, appends by column name and the month layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from logwarden.sources.journal import append_rows, finish_changes
from logwarden.sources.storage import path_exists

# Order of the rows in the month layout.
LAYOUT = ["event_month", "event_time"]


def create_history(spark: SparkSession, path: str) -> bool:
    """Creates an empty history partitioned by ``event_month`` if none exists; True if created.

    A change of an existing history that a stopped run left open is completed.
    """
    if path_exists(spark, path):
        finish_changes(spark, path)
        return False
    (spark.createDataFrame([], HISTORY_SCHEMA).write.mode("errorifexists")
     .partitionBy("event_month").parquet(path))
    return True


def append_history(rows: DataFrame, path: str) -> DataFrame:
    """Appends rows to the history, matching columns by name, one folder per month; returns them.

    Rows are range-partitioned by time before the write, so each task writes a
    narrow, time-ordered slice into few month folders, and Parquet row-group
    statistics on ``event_time`` let day filters skip data.  The append is journaled
    (see ``sources.journal``): after a stop, the next job completes it.
    """
    return append_rows(rows.select(*HISTORY_COLUMNS), path, "history-append", "event_month", LAYOUT)


def cluster_by_time(history: DataFrame) -> DataFrame:
    """History ordered for the month layout: ranges of time per task, sorted within."""
    return (history.select(*HISTORY_COLUMNS)
            .repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT))
