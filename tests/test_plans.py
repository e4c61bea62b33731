"""Plan shape: filters reach the Parquet scan, partitions are pruned, scalars stay in the JVM."""

from __future__ import annotations

import os
from datetime import datetime

from logwarden.operators import audit, retention, segments
from logwarden.sources.history import append_history, create_history
from logwarden.sources.tables import read_event_log, read_history, read_log_files

AS_OF = datetime(2025, 12, 17, 12)


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_audit_day_filters_are_pushed_to_the_scan(spark, sf01):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    plan = _plan(audit.changes_yesterday(log, AS_OF))
    assert "PushedFilters: [" in plan
    assert "GreaterThanOrEqual(event_time,2025-12-16T00:00)" in plan
    assert "LessThan(event_time,2025-12-17T00:00)" in plan


def test_partitioned_tables_are_pruned(spark, sf01, workdir):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    log.withColumn("event_date", log.event_time.cast("date")).write \
        .partitionBy("event_date").parquet(f"{workdir}/log")
    stored = read_event_log(spark, f"{workdir}/log")
    plan = _plan(audit.previous_day(stored, AS_OF))
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("\n")[0]
    create_history(spark, f"{workdir}/history")
    append_history(read_history(spark, os.path.join(sf01, "history.parquet")), f"{workdir}/history")
    day = read_history(spark, f"{workdir}/history", datetime(2025, 12, 16))
    hplan = _plan(day)
    assert "event_month" in hplan.split("PartitionFilters: [")[1].split("\n")[0]


def test_scalar_operators_run_without_python(spark, sf01):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    files = read_log_files(spark, os.path.join(sf01, "log_files.parquet"))
    for df in (segments.segment_times(files), segments.file_border(log),
               retention.expired_rows(log), audit.changes_with_identity(log, AS_OF)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PythonUDF" not in plan


def test_log_is_scanned_once_and_joined_to_a_broadcast_lookup(spark, sf01):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    plan = _plan(retention.expired_rows(log))
    assert "BroadcastHashJoin" in plan
    assert plan.split("\n\n")[0].count("Scan parquet") == 2
