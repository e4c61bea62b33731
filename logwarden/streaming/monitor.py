"""The freshness monitor as one stateful streaming query over the polls table.

Polls are grouped by source and handed, per micro-batch, to
``applyInPandasWithState``.  The per-source state (last poll handled, last
success flag, last watermark, and the stall state) lives in the checkpoint,
so the query resumes after a stop without repeating or losing decisions:
polls no later than the last one handled are skipped, and each micro-batch's
output is written idempotently under its batch id.

The stall decisions come from ``operators.stall.walk_stall``, the same code the
batch operators use; alert texts are built with the batch operators' Column
expressions after the stateful step.  Polls that arrive after a later poll of
the same source has been handled are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logwarden.config import STATUS_OK
from logwarden.operators.monitor import alert_text, poll_lagging
from logwarden.operators.stall import StallState, walk_stall
from logwarden.sources.alerts import write_alerts
from logwarden.sources.storage import path_exists
from logwarden.sources.tables import read_polls
from logwarden.streaming.sinks import write_batch

OUTPUT_SCHEMA = ("source string, poll_time timestamp_ntz, record string, kind string, "
                 "level string, stalled_s long, status_code int, action string, escalated boolean, "
                 "n long")

STATE_SCHEMA = ("last_us long, last_ok boolean, seen boolean, wm_us long, waiting boolean, "
                "since_us long, restarts int, alerted boolean, change_us long, n long")

_COLUMNS = ["source", "poll_time", "record", "kind", "level", "stalled_s", "status_code",
            "action", "escalated", "n"]


def _monitor_step(wait_s: int, max_restarts: int):
    wait = int(wait_s) * 1_000_000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        source = key[0]
        if state.exists:
            (last_us, last_ok, seen, wm_us, waiting, since_us, restarts, alerted,
             change_us, n) = state.get
        else:
            last_us, last_ok, seen, wm_us = None, True, False, None
            waiting, since_us, restarts, alerted, change_us, n = False, None, 0, False, None, 0
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values("poll_time", kind="stable").drop_duplicates("poll_time")
        times = pdf["poll_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        keep = times > last_us if last_us is not None else np.ones(len(times), bool)
        pdf, times = pdf[keep], times[keep]
        status = pdf["status_code"].to_numpy()
        marks = pdf["watermark"].to_numpy(dtype="datetime64[us]")
        lagging = pdf["_lag"].fillna(False).to_numpy(dtype=bool)
        out: list[tuple] = []
        stall = StallState(waiting, since_us, restarts, alerted)
        pending: list[int] = []

        def flush():
            if not pending:
                return
            idx = np.asarray(pending)
            outcome = walk_stall(times[idx], stall, wait, max_restarts)
            for j, _ in outcome.restarts:
                out.append((source, times[idx[j]], "decision", None, None, None, None,
                            "restart", False, None))
            if outcome.problem_at is not None:
                t = times[idx[outcome.problem_at]]
                out.append((source, t, "alert", "stall", "PROBLEM", (t - change_us) // 1_000_000,
                            None, None, None, None))
            if outcome.escalate_from is not None:
                for j in range(outcome.escalate_from, len(idx)):
                    act = "rollover" if lagging[idx[j]] else "restart"
                    out.append((source, times[idx[j]], "decision", None, None, None, None,
                                act, True, None))
            pending.clear()

        for i in range(len(times)):
            ok = int(status[i]) == STATUS_OK
            if ok != last_ok:
                out.append((source, times[i], "alert", "availability",
                            "OK" if ok else "PROBLEM", None, int(status[i]), None, None, None))
            last_ok = ok
            if not ok:
                continue
            wm = None if np.isnat(marks[i]) else int(marks[i].astype(np.int64))
            if not seen or wm != wm_us:
                flush()
                if stall.alerted:
                    out.append((source, times[i], "alert", "stall", "OK",
                                (times[i] - change_us) // 1_000_000, None, None, None, None))
                stall = StallState()
                seen, wm_us, change_us, n = True, wm, int(times[i]), 0
            else:
                pending.append(i)
                n += 1
            out.append((source, times[i], "run", None, None, None, None, None, None, n))
        flush()
        if len(times):
            last_us = int(times[-1])
        state.update((last_us, last_ok, seen, wm_us, stall.waiting, stall.since, stall.restarts,
                      stall.alerted, change_us, n))
        frame = pd.DataFrame(out, columns=_COLUMNS)
        frame["poll_time"] = pd.to_datetime(frame["poll_time"].astype("int64"), unit="us")
        frame["stalled_s"] = frame["stalled_s"].astype("Int64")
        frame["status_code"] = frame["status_code"].astype("Int32")
        frame["escalated"] = frame["escalated"].astype("boolean")
        frame["n"] = frame["n"].astype("Int64")
        yield frame

    return step


def monitor_records(polls_stream: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Alert and decision records of a polls stream (or table), one stateful step per source."""
    prepared = polls_stream.select("source", "poll_time", "status_code", "watermark",
                                   poll_lagging().alias("_lag"))
    return prepared.groupBy("source").applyInPandasWithState(
        _monitor_step(wait_s, max_restarts), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def _alerts(records: DataFrame, wait_s: int, max_restarts: int) -> DataFrame:
    text = alert_text(F.col("kind"), F.col("level"), wait_s, max_restarts)
    return (records.filter(F.col("record") == F.lit("alert"))
            .select("source", "poll_time", "kind", "level", "stalled_s", text.alias("text")))


def _runs(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("record") == F.lit("run"))
            .select("source", "poll_time", F.col("n").cast("bigint").alias("n")))


def _decisions(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("record") == F.lit("decision"))
            .select("source", "poll_time", "action", "escalated"))


def start_freshness_monitor(spark: SparkSession, polls_path: str, out_dir: str, checkpoint: str,
                            wait_s: int = 60, max_restarts: int = 5, available_now: bool = True,
                            max_files_per_trigger: int | None = None, alerts_path: str | None = None):
    """Starts the monitor; decisions go to ``<out_dir>/decisions`` and each successful poll's
    stall-run length to ``<out_dir>/runs``.  Alerts go to ``alerts_path`` (default
    ``<out_dir>/alerts``), which the batch job ``plans.polling.record_alerts`` can share."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    polls = read_polls(spark, polls_path, streaming=True, **options)
    records = monitor_records(polls, wait_s, max_restarts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_alerts(_alerts(batch, wait_s, max_restarts), alerts_path or f"{out_dir}/alerts")
        write_batch(_decisions(batch), f"{out_dir}/decisions", batch_id)
        write_batch(_runs(batch), f"{out_dir}/runs", batch_id)
        batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert the monitor has written."""
    return _read_output(spark, f"{out_dir}/alerts",
                        "source string, poll_time timestamp_ntz, kind string, level string, "
                        "stalled_s bigint, text string")


def decisions_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every restart and escalation decision the monitor has written."""
    return _read_output(spark, f"{out_dir}/decisions",
                        "source string, poll_time timestamp_ntz, action string, escalated boolean")


def stall_runs_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per successful poll the monitor has handled: polls since the last watermark change."""
    return _read_output(spark, f"{out_dir}/runs", "source string, poll_time timestamp_ntz, n bigint")


def freshness_monitor(spark: SparkSession, polls_path: str, out_dir: str, checkpoint: str,
                      wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Runs the monitor over all available polls and returns the alerts table."""
    start_freshness_monitor(spark, polls_path, out_dir, checkpoint, wait_s,
                            max_restarts).awaitTermination()
    return alerts_table(spark, out_dir)


def monitor_decisions_stream(spark: SparkSession, polls_path: str, out_dir: str, checkpoint: str,
                             wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Runs the monitor over all available polls and returns the decisions table."""
    start_freshness_monitor(spark, polls_path, out_dir, checkpoint, wait_s,
                            max_restarts).awaitTermination()
    return decisions_table(spark, out_dir)
