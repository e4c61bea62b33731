"""Properties: the vectorised stall walk equals the per-poll transitions; deletes partition the log."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwarden.operators import purge, retention
from logwarden.operators.segments import event_watermark
from logwarden.operators.stall import StallState, walk_stall
from logwarden.sources.tables import read_event_log, read_purge_rules
from logwarden.streaming import watermark


def per_poll(times, state: StallState, wait: int, max_restarts: int):
    restarts, problem, escalations = [], None, []
    for i, t in enumerate(times):
        if not state.waiting:
            state.waiting, state.since = True, int(t)
        elif t - state.since < wait:
            pass
        elif state.restarts < max_restarts:
            state.restarts += 1
            state.waiting = False
            restarts.append((i, state.restarts))
        else:
            if not state.alerted:
                problem = i
            state.alerted = True
            escalations.append(i)
    return restarts, problem, escalations


@settings(max_examples=400, deadline=None)
@given(gaps=st.lists(st.integers(min_value=1, max_value=200), min_size=0, max_size=60),
       wait=st.integers(min_value=0, max_value=150), max_restarts=st.integers(0, 6),
       split=st.integers(min_value=0, max_value=60))
def test_walk_equals_per_poll_transitions_also_when_resumed(gaps, wait, max_restarts, split):
    times = np.cumsum(np.asarray(gaps, dtype=np.int64)) if gaps else np.zeros(0, np.int64)
    expected = per_poll(times, StallState(), wait, max_restarts)
    split = min(split, len(times))
    state = StallState()
    restarts, problem, escalations = [], None, []
    for lo, hi in ((0, split), (split, len(times))):
        out = walk_stall(times[lo:hi], state, wait, max_restarts)
        restarts += [(lo + j, k) for j, k in out.restarts]
        if out.problem_at is not None:
            problem = lo + out.problem_at
        if out.escalate_from is not None:
            escalations += list(range(lo + out.escalate_from, hi))
    assert (restarts, problem, escalations) == expected


def test_retention_and_purge_split_the_log_exactly(spark, odd):
    log = read_event_log(spark, os.path.join(odd, "event_log.parquet"))
    gone, kept = retention.expired_rows(log), retention.retention_survivors(log)
    assert gone.count() + kept.count() == log.count()
    assert log.exceptAll(gone.unionByName(kept)).count() == 0
    rules = purge.load_rules(spark, read_purge_rules(spark, os.path.join(odd, "purge_rules.parquet")))
    from datetime import datetime

    as_of = datetime(2025, 12, 17, 12)
    hit, rest = purge.rule_matches(log, rules, as_of), purge.purge_survivors(log, rules, as_of)
    assert log.exceptAll(hit.unionByName(rest)).count() == 0
    assert hit.count() + rest.count() == log.count()


def test_watermark_stream_resumes_from_its_checkpoint(spark, sf01, workdir):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    cut = log.selectExpr("percentile_approx(event_time, 0.5)").collect()[0][0]
    src, out, ckpt = f"{workdir}/log", f"{workdir}/marks", f"{workdir}/ckpt"
    log.filter(F.col("event_time") <= cut).write.parquet(f"{src}/part=1")
    watermark.start_event_watermark_stream(spark, src, out, ckpt).awaitTermination()
    log.filter(F.col("event_time") > cut).write.parquet(f"{src}/part=2")
    watermark.start_event_watermark_stream(spark, src, out, ckpt).awaitTermination()
    got = {r.source: r.watermark for r in watermark.current_watermarks(spark, out).collect()}
    assert got == {r.source: r.watermark for r in event_watermark(log).collect()}
