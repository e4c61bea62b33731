"""The alerts table: appends keyed by (source, poll_time, kind), so re-sending adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwarden.schema import ALERTS_SCHEMA
from logwarden.sources.storage import materialize, path_exists

ALERT_KEY = ["source", "poll_time", "kind"]


def write_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Appends the alerts not yet in the table; returns the rows appended."""
    spark = alerts.sparkSession
    rows = alerts.select(*ALERTS_SCHEMA.fieldNames())
    if path_exists(spark, path):
        known = spark.read.schema(ALERTS_SCHEMA).parquet(path).select(*ALERT_KEY)
        rows = rows.join(known, ALERT_KEY, "left_anti")
    staged = materialize(rows, "alerts-append")
    staged.write.mode("append").parquet(path)
    return staged
