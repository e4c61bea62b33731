"""The monitor's batch and streaming operators against a straightforward poll-by-poll walk."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from logwarden.operators import monitor
from logwarden.plans.layout import Tables
from logwarden.plans.polling import record_alerts
from logwarden.sources.tables import read_polls
from logwarden.streaming import monitor as stream_monitor

WAIT, MAX = 60, 5


def poll_by_poll_walk(polls: pd.DataFrame, wait_s: int = WAIT, max_restarts: int = MAX):
    """Straightforward per-poll state machine, one source at a time."""
    restarts, problems, oks, escalations, states = [], [], [], [], {}
    polls = polls.drop_duplicates(["source", "poll_time"])
    for source, g in polls.sort_values("poll_time").groupby("source"):
        seen, wm = False, None
        waiting, since, count, alerted, change_t = False, None, 0, False, None
        for r in g.itertuples():
            if r.status_code != 200:
                continue
            mark = None if pd.isna(r.watermark) else r.watermark
            t = r.poll_time
            if not seen or mark != wm:
                if alerted:
                    oks.append((source, t, int((t - change_t).total_seconds())))
                seen, wm, change_t = True, mark, t
                waiting, since, count, alerted = False, None, 0, False
            elif not waiting:
                waiting, since = True, t
            elif (t - since).total_seconds() < wait_s:
                pass
            elif count < max_restarts:
                count += 1
                waiting = False
                restarts.append((source, t, count))
            else:
                if not alerted:
                    problems.append((source, t, int((t - change_t).total_seconds())))
                alerted = True
                escalations.append((source, t))
        states[source] = (waiting, since if waiting else None, count, alerted)
    return restarts, problems, oks, escalations, states


def _py(ts):
    return pd.Timestamp(ts).to_pydatetime()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_operators_match_the_poll_by_poll_walk(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "polls.parquet")
    polls = read_polls(spark, path)
    pdf = pd.read_parquet(path)
    restarts, problems, oks, escalations, states = poll_by_poll_walk(pdf)

    got = {(r.source, r.poll_time, r.restart_no) for r in monitor.restart_decisions(polls).collect()}
    assert got == {(s, _py(t), k) for s, t, k in restarts}

    alerts = monitor.stall_alerts(polls).collect()
    got_p = {(a.source, a.poll_time, a.stalled_s) for a in alerts if a.level == "PROBLEM"}
    got_ok = {(a.source, a.poll_time, a.stalled_s) for a in alerts if a.level == "OK"}
    assert got_p == {(s, _py(t), n) for s, t, n in problems}
    assert got_ok == {(s, _py(t), n) for s, t, n in oks}
    assert all("5 minutes" in a.text and a.source in a.text for a in alerts)

    got_e = {(r.source, r.poll_time) for r in monitor.rollover_decisions(polls).collect()}
    assert got_e == {(s, _py(t)) for s, t in escalations}

    snap = {r.source: (r.waiting, r.since, r.restarts, r.alerted)
            for r in monitor.monitor_state_snapshot(polls).collect()}
    for source, (waiting, since, count, alerted) in states.items():
        assert snap[source] == (waiting, None if since is None else _py(since), count, alerted)


def _series(spark, marks, statuses=None, lagging=False, start=datetime(2024, 1, 1)):
    rows = []
    for i, m in enumerate(marks):
        status = 200 if statuses is None else statuses[i]
        border = "20240101000000.lgp\n"
        newest = "20240101010000.lgp" if lagging else "20240101000000.lgp"
        wm = None if m is None else start + timedelta(hours=m)
        rows.append(("main", start + timedelta(seconds=60 * i), status,
                     wm if status == 200 else None, border if status == 200 else None, newest))
    return spark.createDataFrame(rows, "source string, poll_time timestamp_ntz, status_code int, "
                                 "watermark timestamp_ntz, border_file string, newest_file string")


def _idx(rows, start=datetime(2024, 1, 1)):
    return sorted(int((r.poll_time - start).total_seconds() // 60) for r in rows)


def test_stall_sequence_restarts_then_alert_then_recovery(spark):
    polls = _series(spark, [1] * 14 + [2])
    assert _idx(monitor.restart_decisions(polls).collect()) == [2, 4, 6, 8, 10]
    alerts = monitor.stall_alerts(polls).collect()
    assert [(a.level, _idx([a])[0]) for a in sorted(alerts, key=lambda a: a.poll_time)] == [
        ("PROBLEM", 12), ("OK", 14)]
    assert {a.level: a.stalled_s for a in alerts} == {"PROBLEM": 720, "OK": 840}
    decisions = monitor.rollover_decisions(polls).collect()
    assert _idx(decisions) == [12, 13] and {d.decision for d in decisions} == {"restart"}


def test_lagging_polls_roll_over_and_ok_needs_a_real_change(spark):
    polls = _series(spark, [1] * 14 + [2], lagging=True)
    assert {d.decision for d in monitor.rollover_decisions(polls).collect()} == {"rollover"}
    oks = [a for a in monitor.stall_alerts(polls).collect() if a.level == "OK"]
    assert _idx(oks) == [14]


def test_new_data_resets_the_restart_count(spark):
    polls = _series(spark, [1] * 5 + [2] * 3)
    assert _idx(monitor.restart_decisions(polls).collect()) == [2, 4, 7]
    assert monitor.stall_alerts(polls).count() == 0


def test_no_restarts_allowed_alerts_at_once(spark):
    polls = _series(spark, [1] * 3)
    assert monitor.restart_decisions(polls, max_restarts=0).count() == 0
    alerts = monitor.stall_alerts(polls, max_restarts=0).collect()
    assert [(a.level, _idx([a])[0]) for a in alerts] == [("PROBLEM", 2)]


def test_availability_alerts_once_per_transition(spark):
    polls = _series(spark, [1, 1, 1, 1], statuses=[200, 503, 503, 200])
    alerts = sorted(monitor.availability_alerts(polls).collect(), key=lambda a: a.poll_time)
    assert [(a.level, _idx([a])[0]) for a in alerts] == [("PROBLEM", 1), ("OK", 3)]
    assert "503" in alerts[0].text and alerts[0].stalled_s is None


def test_border_advances_fire_on_first_and_every_move(spark):
    rows = [("main", datetime(2024, 1, 1, 0, i), 200, datetime(2024, 1, 1), name, "x.lgp")
            for i, name in enumerate(["20240101000000.lgp\n", "20240101000000.lgp\n",
                                      "20240101010000.lgp\n", "20240101000000.lgp\n"])]
    polls = spark.createDataFrame(rows, "source string, poll_time timestamp_ntz, status_code int, "
                                  "watermark timestamp_ntz, border_file string, newest_file string")
    got = sorted(r.poll_time.minute for r in monitor.border_advances(polls).collect())
    assert got == [0, 2, 3]


def test_failed_and_repeated_polls_neither_count_nor_reset(spark):
    polls = _series(spark, [1, 1, 1, 1], statuses=[200, 200, 503, 200])
    runs = sorted((r.poll_time, r.n) for r in monitor.stall_runs(polls.unionByName(polls)).collect())
    assert [n for _, n in runs] == [0, 1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch_across_a_restart(spark, folder, workdir):
    src = read_polls(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder, "polls.parquet"))
    # Split the polls by time into two appended files, run the stream after each one,
    # restarting from the checkpoint in between.
    cut = src.selectExpr("percentile_approx(poll_time, 0.5)").collect()[0][0]
    polls_dir, out, ckpt = f"{workdir}/polls", f"{workdir}/out", f"{workdir}/ckpt"
    src.filter(src.poll_time <= cut).write.parquet(f"{polls_dir}/part=1")
    stream_monitor.start_freshness_monitor(spark, polls_dir, out, ckpt).awaitTermination()
    first = stream_monitor.alerts_table(spark, out).count()
    src.filter(src.poll_time > cut).write.mode("overwrite").parquet(f"{workdir}/late")
    spark.read.parquet(f"{workdir}/late").write.parquet(f"{polls_dir}/part=2")
    stream_monitor.start_freshness_monitor(spark, polls_dir, out, ckpt).awaitTermination()
    alerts = stream_monitor.alerts_table(spark, out)
    batch = monitor.freshness_alerts(src)
    assert first <= alerts.count()
    assert alerts.exceptAll(batch).count() == 0 and batch.exceptAll(alerts).count() == 0
    decisions = stream_monitor.decisions_table(spark, out)
    actions = monitor.monitor_actions(src)
    assert actions.where("lagging is null or (action = 'rollover') <> (escalated and lagging)").isEmpty()
    actions = actions.select(decisions.columns)
    assert decisions.exceptAll(actions).count() == 0 and actions.exceptAll(decisions).count() == 0
    shared = Tables(f"{workdir}/none", {"polls": f"{workdir}/polls", "alerts": f"{out}/alerts"})
    assert record_alerts(spark, shared).count() == batch.count()  # the batch job adds nothing to the stream's alerts
    runs, batch_runs = stream_monitor.stall_runs_table(spark, out), monitor.stall_runs(src)
    assert runs.exceptAll(batch_runs).count() == 0 and batch_runs.exceptAll(runs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_are_within_rank_tolerance(spark, folder):
    import math

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "polls.parquet")
    pdf = pd.read_parquet(path).drop_duplicates(["source", "poll_time"])
    pdf = pdf[(pdf.status_code == 200) & pdf.watermark.notna()].copy()
    pdf["lag"] = (pdf.poll_time - pdf.watermark).dt.total_seconds().astype("int64")
    pdf["day"] = pdf.poll_time.dt.date
    got = {(r.source, r.day): r for r in monitor.freshness_lag_quantiles(read_polls(spark, path)).collect()}
    assert len(got) == pdf.groupby(["source", "day"]).ngroups
    for (source, day), g in pdf.groupby(["source", "day"]):
        r = got[(source, day)]
        lags = np.sort(g.lag.to_numpy())
        n = len(lags)
        assert r.polls == n and r.max_lag_s == lags[-1]
        for q, value in ((0.5, r.p50_s), (0.95, r.p95_s)):
            target = math.ceil(q * n)
            ranks = np.nonzero(lags == value)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_alert_digest_counts_every_alert(spark, sf01):
    polls = read_polls(spark, os.path.join(sf01, "polls.parquet"))
    alerts = monitor.freshness_alerts(polls).collect()
    digest = monitor.alert_digest_daily(polls).collect()
    assert sum(d.alerts for d in digest) == len(alerts)
    from collections import Counter

    want = Counter((a.source, a.poll_time.date(), a.kind, a.level) for a in alerts)
    assert {(d.source, d.day, d.kind, d.level): d.alerts for d in digest} == dict(want)


def test_long_stalls_are_walked_only_to_their_horizon(spark):
    # A made-up source that stalls for 3000 polls at a 10-second cadence, then resumes.
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(3001):
        rows.append(("main", start + timedelta(seconds=10 * i), 200,
                     start + timedelta(hours=1 if i < 3000 else 2), "20240101000000.lgp\n",
                     "20240101000000.lgp"))
    polls = spark.createDataFrame(rows, "source string, poll_time timestamp_ntz, status_code int, "
                                  "watermark timestamp_ntz, border_file string, newest_file string")
    restarts, problems, oks, escalations, states = poll_by_poll_walk(polls.toPandas())
    got = {(r.source, r.poll_time, r.restart_no) for r in monitor.restart_decisions(polls).collect()}
    assert got == {(s, _py(t), k) for s, t, k in restarts}
    esc = {(r.source, r.poll_time) for r in monitor.rollover_decisions(polls).collect()}
    assert esc == {(s, _py(t)) for s, t in escalations} and len(esc) > 2900
    horizon = monitor.decision_horizon(monitor.marked_polls(polls), WAIT, MAX).collect()
    assert all(h._horizon <= (MAX + 1) * (13 + 1) for h in horizon)
    assert len(oks) == 1 and len(problems) == 1
    stalled = polls.filter(polls.poll_time < start + timedelta(seconds=10 * 3000))
    *_, states = poll_by_poll_walk(stalled.toPandas())
    snap = monitor.monitor_state_snapshot(stalled).collect()[0]
    waiting, since, count, alerted = states["main"]
    assert (snap.waiting, snap.since, snap.restarts, snap.alerted) == (waiting, _py(since), count,
                                                                      alerted)
