"""Spark SQL access: a deployment's tables as temporary views, segment helpers as SQL functions.

Analysts can then query the log with ``spark.sql`` and purge rules can call the
same helpers, e.g. ``segment_time(file_name) < TIMESTAMP_NTZ '2025-12-01 00:00:00'``.
The functions are SQL functions, inlined into plans like built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from logwarden.config import CUTOFF_SUFFIX
from logwarden.functions.names import VALID_NAME_PATTERN
from logwarden.plans.layout import Tables
from logwarden.sources.storage import path_exists

_PARSE = ("try_make_timestamp_ntz(CAST(substring(name, 1, 4) AS INT), "
          "CAST(substring(name, 5, 2) AS INT), CAST(substring(name, 7, 2) AS INT), "
          "CAST(substring(name, 9, 2) AS INT), CAST(substring(name, 11, 2) AS INT), 0)")

FUNCTIONS = {
    "segment_time": (
        "name STRING", "TIMESTAMP_NTZ",
        f"CASE WHEN name RLIKE '{VALID_NAME_PATTERN}' THEN {_PARSE} END"),
    "is_valid_segment_name": (
        "name STRING", "BOOLEAN",
        f"coalesce(name RLIKE '{VALID_NAME_PATTERN}' AND {_PARSE} IS NOT NULL, false)"),
    "retention_cutoff": (
        "border TIMESTAMP_NTZ, depth_days INT", "STRING",
        f"concat(date_format(date_sub(to_date(border), depth_days), 'yyyyMMdd'), '{CUTOFF_SUFFIX}')"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Creates the segment helpers as temporary SQL functions; returns their names."""
    for name, (args, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} "
                  f"RETURN {body}")
    return sorted(FUNCTIONS)


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Creates a temporary view per table found under ``root``; returns the view names."""
    t = Tables(root)
    readers = {"event_log": t.event_log, "history": t.history, "log_files": t.log_files,
               "polls": t.polls, "purge_rules": t.purge_rules}
    made = []
    for name, reader in readers.items():
        if path_exists(spark, t.path(name)):
            reader(spark).createOrReplaceTempView(name)
            made.append(name)
    return made


def register(spark: SparkSession, root: str) -> list[str]:
    """Tables and functions together."""
    return register_tables(spark, root) + register_functions(spark)
