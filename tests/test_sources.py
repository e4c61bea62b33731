"""Folder listings, the alerts sink and the fixed-schema readers."""

from __future__ import annotations

import os
from datetime import datetime
from logwarden.sources.alerts import write_alerts
from logwarden.sources.tables import read_event_log


def _folder(root, files):
    """Writes made-up segment files (their bytes are placeholders, not real log data)."""
    os.makedirs(root, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    return root


def test_alerts_are_appended_once(spark, workdir):
    rows = [("main", datetime(2024, 1, 1, 0, 12), "stall", "PROBLEM", 720, "PROBLEM main: x"),
            ("main", datetime(2024, 1, 1, 0, 14), "stall", "OK", 840, "OK main: y")]
    alerts = spark.createDataFrame(rows, "source string, poll_time timestamp_ntz, kind string, "
                                   "level string, stalled_s bigint, text string")
    path = f"{workdir}/alerts"
    assert write_alerts(alerts, path).count() == 2
    assert write_alerts(alerts, path).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_reader_applies_the_fixed_schema_and_keeps_partitions(spark, sf01, workdir):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    assert log.schema.simpleString().startswith("struct<id:bigint,event_time:timestamp_ntz")
    log.limit(50).withColumn("event_date", log.event_time.cast("date")).write \
        .partitionBy("event_date").parquet(f"{workdir}/log")
    stored = read_event_log(spark, f"{workdir}/log")
    assert stored.columns[-1] == "event_date" and stored.count() == 50
