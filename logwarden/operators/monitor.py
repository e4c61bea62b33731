"""Freshness monitor over the poll series, as batch operators.

Each poll records, per source, the log store's reply status, the latest event
time loaded (the *watermark*) and the greatest loaded segment name.  From the
series the monitor derives stall runs, exporter restarts, escalations
(restart or roll over to the newest file), stall and availability alerts.

Plan shape: polls are de-duplicated on (source, poll_time).  Sequential
questions (previous watermark, run numbers, polls since the last change) are
windows partitioned by (source, day) whose values are carried across days
through a small per-day table (``operators.sequence``), so no task ever holds
more than one day of one source.  Per-run questions are grouped aggregates.
The stall state machine is only walked for runs long enough to hold a
decision; those runs are shuffled by (source, run) so that one source's
stalls spread over tasks, and each is walked in ``applyInPandas`` with a
binary search per waiting period.  A run's polls are bounded by the stall's
duration divided by the polling interval, not by log volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.config import STATUS_OK
from logwarden.functions.names import segment_time
from logwarden.functions.times import epoch_seconds, seconds_between
from logwarden.operators.sequence import (change_runs, previous_values, running_counts,
                                          stage_series, with_day)
from logwarden.operators.stall import StallState, walk_stall


WALK_SCHEMA = ("source string, run_id long, poll_time timestamp_ntz, action string, "
               "restart_no int, problem boolean, waiting boolean, since timestamp_ntz, "
               "restarts int, alerted boolean")


def clean_polls(polls: DataFrame) -> DataFrame:
    """Polls with repeated (source, poll_time) rows counted once."""
    return polls.dropDuplicates(["source", "poll_time"])


def successful_polls(polls: DataFrame) -> DataFrame:
    """De-duplicated polls with a successful reply."""
    return clean_polls(polls).filter(F.col("status_code") == F.lit(STATUS_OK))


def marked_polls(polls: DataFrame) -> DataFrame:
    """Successful polls with ``change`` (first poll or new watermark), ``run_id`` and ``n``.

    ``run_id`` numbers a source's watermark changes; ``n`` counts the polls since the
    run's changing poll (0 at the change).  Failed polls neither count nor reset.
    The scans are split by (source, day); see ``operators.sequence``.
    """
    counted = change_runs(with_day(successful_polls(polls), "poll_time"), "watermark")
    marked = counted.select(*polls.columns, "change", F.col("_run").alias("run_id"),
                            F.col("_since").alias("n"))
    return stage_series(marked, "marked-polls")


def stall_runs(polls: DataFrame) -> DataFrame:
    """Per successful poll: how many polls in a row the watermark has stayed unchanged."""
    return marked_polls(polls).select("source", "poll_time", "n")


def border_advances(polls: DataFrame) -> DataFrame:
    """Successful polls where the parsed border first appears or differs from the last one."""
    ok = with_day(successful_polls(polls).withColumn("border_time", segment_time("border_file")),
                  "poll_time")
    prev = previous_values(ok, ["border_time"])
    moved = ~F.col("_has_prev") | ~F.col("border_time").eqNullSafe(F.col("_prev_border_time"))
    return prev.filter(moved).select("source", "poll_time", "border_time")


def _walk_runs(wait_s: int, max_restarts: int):
    wait = int(wait_s) * 1_000_000

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("poll_time", kind="stable")
        times = pdf["poll_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        state = StallState()
        outcome = walk_stall(times[1:], state, wait, max_restarts)
        src, run = pdf["source"].iloc[0], int(pdf["run_id"].iloc[0])
        rows = []
        for j, k in outcome.restarts:
            rows.append((src, run, times[1 + j], "restart", k, False))
        if outcome.escalate_from is not None:
            for j in range(outcome.escalate_from, len(times) - 1):
                rows.append((src, run, times[1 + j], "escalate", None,
                             j == outcome.problem_at))
        since = None if state.since is None or not state.waiting else state.since
        rows.append((src, run, times[-1], "state", state.restarts, False))
        out = pd.DataFrame(rows, columns=["source", "run_id", "poll_time", "action",
                                          "restart_no", "problem"])
        out["poll_time"] = pd.to_datetime(out["poll_time"].astype("int64"), unit="us")
        out["restart_no"] = out["restart_no"].astype("Int32")
        out["waiting"] = state.waiting
        out["since"] = pd.NaT if since is None else pd.Timestamp(since, unit="us")
        out["since"] = pd.to_datetime(out["since"])
        out["restarts"] = np.int32(state.restarts)
        out["alerted"] = state.alerted
        return out

    return walk


def decision_horizon(marked: DataFrame, wait_s: int, max_restarts: int) -> DataFrame:
    """Per run: ``_horizon``, the position (``n``) by which the alert must have happened.

    Each waiting period ends at the first poll ``wait_s`` after it began, so it
    spans at most ``W + 1`` polls, where ``W`` is the most polls any window of
    ``wait_s`` holds in the run; the alert therefore comes by position
    ``(max_restarts + 1) * (W + 1)``, and every later poll only escalates.  ``W``
    is bounded by the two largest neighbouring counts over fixed ``wait_s``
    buckets (any window spans at most two of them): grouped counts and one join,
    no window over the run.
    """
    width = max(int(wait_s), 1)
    buckets = (marked.withColumn("_b", F.floor(epoch_seconds("poll_time") / F.lit(width)))
               .groupBy("source", "run_id", "_b").agg(F.count(F.lit(1)).alias("_c")))
    following = buckets.select("source", "run_id", (F.col("_b") - 1).alias("_b"),
                               F.col("_c").alias("_c_next"))
    window_max = (buckets.join(following, ["source", "run_id", "_b"], "left")
                  .groupBy("source", "run_id")
                  .agg(F.max(F.col("_c") + F.coalesce("_c_next", F.lit(0))).alias("_w")))
    w = F.greatest(F.col("_w"), F.lit(1))
    return window_max.select("source", "run_id",
                             (F.lit(max_restarts + 1) * (w + 1)).cast("long").alias("_horizon"))


def stall_decisions(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5,
                    marked: DataFrame | None = None) -> DataFrame:
    """Restart and escalation decisions of every stall run, one row per decision.

    Only runs that can hold a decision are walked (a decision needs a poll at
    least ``wait_s`` after the run's second poll), and only up to their decision
    horizon (see ``decision_horizon``), so a walked group is bounded by the poll
    density, not by how long a source stays stalled.  Polls past the horizon
    are escalations.
    """
    marked = marked_polls(polls) if marked is None else marked
    runs = (marked.groupBy("source", "run_id")
            .agg(F.min(F.when(F.col("n") == 1, F.col("poll_time"))).alias("_second"),
                 F.max("poll_time").alias("_last")))
    long_runs = (runs.filter(F.col("_second").isNotNull()
                             & (seconds_between("_second", "_last") >= F.lit(wait_s)))
                 .select("source", "run_id"))
    horizon = decision_horizon(marked.join(long_runs, ["source", "run_id"]), wait_s, max_restarts)
    candidates = marked.join(horizon, ["source", "run_id"])
    walked = (candidates.filter(F.col("n") <= F.col("_horizon"))
              .select("source", "run_id", "poll_time")
              .repartition("source", "run_id")
              .groupBy("source", "run_id")
              .applyInPandas(_walk_runs(wait_s, max_restarts), WALK_SCHEMA))
    beyond = (candidates.filter(F.col("n") > F.col("_horizon"))
              .select("source", "run_id", "poll_time", F.lit("escalate").alias("action"),
                      F.lit(None).cast("int").alias("restart_no"), F.lit(False).alias("problem"),
                      F.lit(True).alias("waiting"), F.lit(None).cast("timestamp_ntz").alias("since"),
                      F.lit(max_restarts).cast("int").alias("restarts"), F.lit(True).alias("alerted")))
    return walked.filter(F.col("action") != F.lit("state")).unionByName(beyond)


def restart_decisions(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Polls at which the monitor restarts the stalled exporter, with the restart number."""
    return (stall_decisions(polls, wait_s, max_restarts)
            .filter(F.col("action") == F.lit("restart"))
            .select("source", "poll_time", "restart_no"))


def poll_lagging() -> Column:
    """True when both the newest file and the border parse and the newest file is later."""
    newest, border = segment_time("newest_file"), segment_time("border_file")
    return F.coalesce(newest > border, F.lit(False))


def rollover_decisions(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """On every escalated poll: ``rollover`` when the poll lags, else ``restart``."""
    marked = marked_polls(polls)
    esc = (stall_decisions(polls, wait_s, max_restarts, marked)
           .filter(F.col("action") == F.lit("escalate")).select("source", "poll_time"))
    lag = marked.select("source", "poll_time", poll_lagging().alias("_lag"))
    return (esc.join(lag, ["source", "poll_time"])
            .select("source", "poll_time",
                    F.when(F.col("_lag"), F.lit("rollover")).otherwise(F.lit("restart"))
                    .alias("decision")))


def monitor_actions(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Every action on a stalled exporter: restarts, and at escalation restart or roll over.

    ``lagging`` tells whether the loaded data trailed the files on disk at that poll.
    """
    marked = marked_polls(polls)
    dec = stall_decisions(polls, wait_s, max_restarts, marked)
    lag = marked.select("source", "poll_time", poll_lagging().alias("_lag"))
    esc = F.col("action") == F.lit("escalate")
    return (dec.join(lag, ["source", "poll_time"])
            .select("source", "poll_time",
                    F.when(esc & F.col("_lag"), F.lit("rollover")).otherwise(F.lit("restart"))
                    .alias("action"), F.col("_lag").alias("lagging"), esc.alias("escalated")))


def stall_minutes(wait_s: int, max_restarts: int) -> int:
    """The stall length quoted in alert texts, in whole minutes."""
    return (max_restarts * wait_s) // 60


def stall_text(level: Column, minutes: int) -> Column:
    """Alert text of a stall alert, naming the source, the level and the quoted minutes."""
    return (F.when(level == F.lit("PROBLEM"),
                   F.format_string(f"PROBLEM %s: no new event-log data for {minutes} minutes",
                                   F.col("source")))
            .otherwise(F.format_string(
                f"OK %s: event-log data arrives again after a stall of over {minutes} minutes",
                F.col("source"))))


def availability_text(level: Column) -> Column:
    """Alert text of an availability alert, naming the source, the level and the status."""
    return (F.when(level == F.lit("PROBLEM"),
                   F.format_string("PROBLEM %s: the log store answered with status %d",
                                   F.col("source"), F.col("status_code")))
            .otherwise(F.format_string("OK %s: the log store answers again with status %d",
                                       F.col("source"), F.col("status_code"))))


def alert_text(kind: Column, level: Column, wait_s: int = 60, max_restarts: int = 5) -> Column:
    """Text of any alert: stall texts quote the stall minutes, availability texts the status."""
    return (F.when(kind == F.lit("stall"), stall_text(level, stall_minutes(wait_s, max_restarts)))
            .otherwise(availability_text(level)))


def stall_alerts(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """One PROBLEM when a stall outlasts every restart, one OK when data then resumes."""
    marked = marked_polls(polls)
    starts = marked.filter(F.col("change")).select("source", "run_id",
                                                  F.col("poll_time").alias("_start"))
    problems = (stall_decisions(polls, wait_s, max_restarts, marked)
                .filter(F.col("problem")).select("source", "run_id", "poll_time"))
    problem_rows = (problems.join(starts, ["source", "run_id"])
                    .select("source", "poll_time", F.lit("PROBLEM").alias("level"),
                            seconds_between("_start", "poll_time").alias("stalled_s")))
    resumed = (problems.select("source", (F.col("run_id") + 1).alias("run_id"))
               .join(starts, ["source", "run_id"])
               .join(starts.select("source", (F.col("run_id") + 1).alias("run_id"),
                                   F.col("_start").alias("_prev")), ["source", "run_id"])
               .select("source", F.col("_start").alias("poll_time"), F.lit("OK").alias("level"),
                       seconds_between("_prev", "_start").alias("stalled_s")))
    minutes = stall_minutes(wait_s, max_restarts)
    both = problem_rows.unionByName(resumed)
    return both.select("source", "poll_time", F.lit("stall").alias("kind"), "level",
                       "stalled_s", stall_text(F.col("level"), minutes).alias("text"))


def availability_alerts(polls: DataFrame) -> DataFrame:
    """PROBLEM when a source's replies stop succeeding, OK when they succeed again."""
    ok = F.col("status_code") == F.lit(STATUS_OK)
    flagged = with_day(clean_polls(polls).withColumn("_ok", ok), "poll_time")
    prev = previous_values(flagged, ["_ok"])
    prev_ok = F.when(F.col("_has_prev"), F.col("_prev__ok")).otherwise(F.lit(True))
    changed = prev.filter(F.col("_ok") != prev_ok)
    level = F.when(F.col("_ok"), F.lit("OK")).otherwise(F.lit("PROBLEM"))
    return changed.select("source", "poll_time", F.lit("availability").alias("kind"),
                          level.alias("level"), F.lit(None).cast("bigint").alias("stalled_s"),
                          availability_text(level).alias("text"))


def freshness_alerts(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """All stall and availability alerts of the poll series."""
    return stall_alerts(polls, wait_s, max_restarts).unionByName(availability_alerts(polls))


def alert_digest_daily(polls: DataFrame, wait_s: int = 60, max_restarts: int = 5) -> DataFrame:
    """Per source, day, kind and level: the number of alerts."""
    alerts = freshness_alerts(polls, wait_s, max_restarts)
    return (alerts.groupBy("source", F.to_date("poll_time").alias("day"), "kind", "level")
            .agg(F.count(F.lit(1)).alias("alerts")))


def monitor_state_snapshot(polls: DataFrame, wait_s: int = 60,
                           max_restarts: int = 5) -> DataFrame:
    """Per source, the monitor's state after its last poll, enough to resume it."""
    marked = marked_polls(polls)
    last_runs = marked.groupBy("source").agg(F.max("run_id").alias("run_id"))
    last = marked.join(last_runs, ["source", "run_id"])
    horizon = decision_horizon(last, wait_s, max_restarts)
    walked = (last.join(horizon, ["source", "run_id"])
              .filter(F.col("n") <= F.col("_horizon"))
              .select("source", "run_id", "poll_time")
              .groupBy("source", "run_id")
              .applyInPandas(_walk_runs(wait_s, max_restarts), WALK_SCHEMA)
              .filter(F.col("action") == F.lit("state")))
    wm = marked.filter(F.col("change")).groupBy("source").agg(
        F.max_by("watermark", "poll_time").alias("watermark"))
    latest = clean_polls(polls).groupBy("source").agg(
        F.max("poll_time").alias("last_poll_time"),
        F.max_by("status_code", "poll_time").alias("last_status"))
    return (latest.join(wm, "source", "left")
            .join(walked.select("source", "waiting", "since", "restarts", "alerted"), "source", "left")
            .select("source", "last_poll_time", "last_status", "watermark",
                    F.coalesce("waiting", F.lit(False)).alias("waiting"),
                    F.when(F.coalesce("waiting", F.lit(False)), F.col("since")).alias("since"),
                    F.coalesce("restarts", F.lit(0)).cast("int").alias("restarts"),
                    F.coalesce("alerted", F.lit(False)).alias("alerted")))


def stall_episodes(polls: DataFrame) -> DataFrame:
    """Each maximal stretch of unchanged polls: its start, end, length and whether data resumed."""
    marked = marked_polls(polls)
    runs = (marked.groupBy("source", "run_id")
            .agg(F.min("poll_time").alias("start_time"), F.max("poll_time").alias("end_time"),
                 (F.count(F.lit(1)) - 1).alias("polls")))
    last = runs.groupBy("source").agg(F.max("run_id").alias("_last"))
    return (runs.filter(F.col("polls") >= 1).join(last, "source")
            .select("source", "start_time", "end_time", "polls",
                    (F.col("run_id") < F.col("_last")).alias("resumed")))


def outage_episodes(polls: DataFrame) -> DataFrame:
    """Each maximal stretch of failed polls, with the next successful poll (if any).

    Failed polls after the same number of successes form one outage; the success
    that raises that number by one is the recovery.
    """
    ok = F.col("status_code") == F.lit(STATUS_OK)
    counted = running_counts(with_day(clean_polls(polls).withColumn("_ok", ok), "poll_time"), "_ok")
    outages = (counted.filter(~F.col("_ok")).groupBy("source", "_run")
               .agg(F.min("poll_time").alias("start_time"), F.max("poll_time").alias("end_time"),
                    F.count(F.lit(1)).alias("polls")))
    recoveries = (counted.filter(F.col("_ok"))
                  .select("source", (F.col("_run") - 1).alias("_run"),
                          F.col("poll_time").alias("recovered_time")))
    return (outages.join(recoveries, ["source", "_run"], "left")
            .select("source", "start_time", "end_time", "polls", "recovered_time"))


def poll_availability_daily(polls: DataFrame) -> DataFrame:
    """Per source and day: polls, failed polls and the share that succeeded."""
    failed = F.col("status_code") != F.lit(STATUS_OK)
    return (clean_polls(polls).groupBy("source", F.to_date("poll_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("polls"), F.count(F.when(failed, 1)).alias("failed"))
            .withColumn("availability",
                        (F.col("polls") - F.col("failed")).cast("double") / F.col("polls")))


def freshness_lag_quantiles(polls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source and day: polls, exact maximum and approximate median and p95 of the lag.

    The lag is the seconds from the watermark to the poll; quantiles come from a
    mergeable sketch with rank error at most ``1/accuracy`` of the day's polls.
    """
    lag = (successful_polls(polls).filter(F.col("watermark").isNotNull())
           .withColumn("lag_s", seconds_between("watermark", "poll_time")))
    q = F.percentile_approx("lag_s", [0.5, 0.95], accuracy)
    return (lag.groupBy("source", F.to_date("poll_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("polls"), F.max("lag_s").alias("max_lag_s"),
                 q.alias("_q"))
            .select("source", "day", "polls", "max_lag_s",
                    F.col("_q")[0].cast("bigint").alias("p50_s"),
                    F.col("_q")[1].cast("bigint").alias("p95_s")))
