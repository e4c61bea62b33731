"""Streaming jobs of a deployment, each a function of (spark, root).

Outputs and checkpoints go under ``out_root``; by default a fresh folder in the
cluster's shared folder (``spark.checkpoint.dir``).  Running a job again with
the same ``out_root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.plans.layout import Tables
from logwarden.session import new_workdir
from logwarden.streaming import late_polls as late
from logwarden.streaming import monitor, watermark


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root.rstrip("/") if out_root else new_workdir(spark, label)


def event_watermark_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per source, the latest loaded event time, maintained by a stream over the log."""
    out = _out(spark, out_root, "event-watermark")
    return watermark.event_watermark_stream(spark, Tables(root).event_log_path, f"{out}/watermarks",
                                            f"{out}/checkpoint")


def freshness_monitor(spark: SparkSession, root: str, out_root: str | None = None,
                      wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Stall and availability alerts written by the streaming monitor over the polls table."""
    out = _out(spark, out_root, "freshness-monitor")
    return monitor.freshness_monitor(spark, Tables(root).polls_path, f"{out}/output",
                                     f"{out}/checkpoint", wait_s, max_restarts)


def monitor_decisions_stream(spark: SparkSession, root: str, out_root: str | None = None,
                             wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Restart and escalation decisions written by the streaming monitor over the polls table."""
    out = _out(spark, out_root, "freshness-monitor")
    return monitor.monitor_decisions_stream(spark, Tables(root).polls_path, f"{out}/output",
                                            f"{out}/checkpoint", wait_s, max_restarts)


def late_polls(spark: SparkSession, root: str, out_root: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Polls delivered after a later poll of their source, found by a stream over the deliveries."""
    out = _out(spark, out_root, "late-polls")
    return late.late_polls(spark, Tables(root).path("poll_deliveries"), f"{out}/output", f"{out}/checkpoint",
                           max_files_per_trigger)
