"""Poll collection and alerting: observations appended to the polls table, alerts to the alerts table.

A scheduler runs this once per polling interval; the freshness monitor
(batch or streaming) reads the polls table.  An observation already present
for (source, poll_time) is not appended again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import monitor
from logwarden.operators.segments import poll_observations
from logwarden.plans.layout import Tables, resolve_as_of
from logwarden.schema import ALERTS_SCHEMA, POLLS_SCHEMA
from logwarden.sources.alerts import write_alerts
from logwarden.sources.storage import materialize, path_exists


def poll_collection(spark: SparkSession, root: str, poll_time: datetime | None = None) -> DataFrame:
    """Takes one observation per source and appends the new ones to polls; returns the observations."""
    t = Tables(root)
    poll_time = resolve_as_of(spark, poll_time)
    obs = materialize(poll_observations(t.event_log(spark), t.log_files(spark), poll_time),
                      "poll-observations")
    new = obs
    if path_exists(spark, t.polls_path):
        new = obs.join(t.polls(spark).select("source", "poll_time"), ["source", "poll_time"],
                       "left_anti")
    new.select(*POLLS_SCHEMA.fieldNames()).write.mode("append").parquet(t.polls_path)
    return obs


def record_alerts(spark: SparkSession, root: str, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Appends the stall and availability alerts of the whole poll series to the alerts table; returns the table.

    The streaming monitor writes to the same table.  An alert is known by source, poll
    time and kind, so whichever comes second adds nothing.
    """
    t = Tables(root)
    write_alerts(monitor.freshness_alerts(t.polls(spark), wait_s, max_restarts), t.alerts_path)
    return spark.read.schema(ALERTS_SCHEMA).parquet(t.alerts_path)
