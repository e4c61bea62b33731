"""What other settings of the freshness monitor would have caused on the recorded polls."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import epoch_seconds, seconds_between
from logwarden.operators.monitor import decision_horizon, marked_polls
from logwarden.operators.stall import StallState, walk_stall

WAITS_S = (60, 120, 300, 600, 900)
MAX_RESTARTS = (1, 3, 5, 10)


def _decisions(waits_s: tuple[int, ...], most: int):
    """For each of some stall runs of a source: when the monitor acts for the first, second, ... time under each waiting time.

    The limit on restarts does not move these moments. It only decides which of them is the alert.
    """
    def walk(polls: pd.DataFrame) -> pd.DataFrame:
        polls = polls.sort_values(["run_id", "poll_time"])
        every = polls["poll_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        rows = []
        for times in np.split(every, np.flatnonzero(np.diff(polls["run_id"])) + 1):
            for wait in waits_s:
                found = walk_stall(times[1:], StallState(), wait * 1_000_000, most)
                moments = [at for at, _ in found.restarts] + ([] if found.problem_at is None else [found.problem_at])
                rows += [(polls["source"].iloc[0], wait, k, int(times[1 + at] - times[0]) // 1_000_000)
                         for k, at in enumerate(moments, 1)]
        return pd.DataFrame(rows, columns=["source", "wait_s", "action", "delay_s"])

    return walk


def monitor_tuning(polls: DataFrame, waits_s: tuple[int, ...] = WAITS_S,
                   max_restarts: tuple[int, ...] = MAX_RESTARTS) -> DataFrame:
    """Restarts, alerts and the longest delay of an alert, per source and pair of settings.

    All pairs come from one walk over the polls. Only runs of unchanged polls that outlast
    the shortest waiting time are walked, those that start in the same hour together, and
    only as far as the most patient pair can need, so a source that never recovers makes no
    large group. Every source has a row for each pair, also without a successful poll.
    """
    most = max(max_restarts)
    marked = marked_polls(polls)
    runs = marked.groupBy("source", "run_id").agg(
        F.min("poll_time").alias("_start"), F.min(F.when(F.col("n") == 1, F.col("poll_time"))).alias("_second"),
        F.max("poll_time").alias("_last")).where(seconds_between("_second", "_last") >= min(waits_s))
    stalled = marked.join(runs.select("source", "run_id", F.floor(epoch_seconds("_start") / 3600).alias("hour")), ["source", "run_id"])
    near = stalled.join(decision_horizon(stalled, max(waits_s), most), ["source", "run_id"]).where("n <= _horizon")
    actions = near.select("source", "run_id", "poll_time", "hour").groupBy("source", "hour").applyInPandas(
        _decisions(waits_s, most), "source string, wait_s int, action int, delay_s long")
    limits = F.explode(F.array(*map(F.lit, max_restarts))).alias("max_restarts")
    alert = F.col("action") == F.col("max_restarts") + 1
    caused = actions.select("*", limits).groupBy("source", "wait_s", "max_restarts").agg(
        F.count(F.when(F.col("action") <= F.col("max_restarts"), 1)).alias("restarts"),
        F.count(F.when(alert, 1)).alias("alerts"), F.max(F.when(alert, F.col("delay_s"))).alias("max_delay_s"))
    pairs = (polls.select("source").distinct().select("source", F.explode(F.array(*map(F.lit, waits_s))).alias("wait_s"))
             .select("source", "wait_s", limits))
    return pairs.join(caused, ["source", "wait_s", "max_restarts"], "left").fillna(0, ["restarts", "alerts"])
