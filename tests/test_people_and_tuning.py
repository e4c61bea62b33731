"""Persons behind logins, and monitor settings tried on recorded polls."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from logwarden.config import AUTH_EVENT
from logwarden.operators.people import concurrent_sessions, identity_groups, smallest_connected
from logwarden.operators.tuning import MAX_RESTARTS, WAITS_S, _decisions, monitor_tuning
from logwarden.plans.layout import Tables
from logwarden.schema import EVENT_LOG_SCHEMA, POLLS_SCHEMA

START = datetime(2025, 11, 3)


def logins(spark, rows):
    """An event log of made-up logins, given as (source, user, login)."""
    blank = dict.fromkeys(EVENT_LOG_SCHEMA.names)
    return spark.createDataFrame([tuple({**blank, "event": AUTH_EVENT, "source": s, "user_name": u, "data": d}.values())
                                  for s, u, d in rows], EVENT_LOG_SCHEMA)


def test_long_chain_and_star_are_one_group_each(spark):
    chain = [(f"c{i + 1:03}", f"c{i:03}") for i in range(60)]
    star = [(f"s{i:03}", "s000") for i in range(1, 50)]
    random.Random(1).shuffle(chain)
    found = smallest_connected(spark.createDataFrame(chain + star + star[:3], "a string, b string"))
    assert {tuple(r) for r in found.collect()} == {(a, "c000") for a, _ in chain} | set(star)
    assert found.count() == len(chain) + len(star)


def test_no_link_at_all(spark):
    assert smallest_connected(spark.createDataFrame([], "a string, b string")).count() == 0
    assert identity_groups(logins(spark, [])).count() == 0


def test_person_spans_sources_and_letter_case(spark):
    log = logins(spark, [("A", "anna", "D\\Anna"), ("B", "a.", "d\\anna"), ("B", "a.", "d\\zz"), ("C", "boss", "d\\zz"),
                         ("C", "anna", "d\\other"), ("C", "anna", "d\\other "), ("A", "", "d\\other"), ("A", "x", ""), ("A", "y", None)])
    got = {(r.source, r.user_name): (r.person, r.users, r.logins) for r in identity_groups(log).collect()}
    one = ("d\\anna", 3, 2)
    assert got == {("A", "anna"): one, ("B", "a."): one, ("C", "boss"): one, ("C", "anna"): ("d\\other", 1, 2)}


def test_sessions_that_touch_and_cross_midnight(spark):
    blank = dict.fromkeys(EVENT_LOG_SCHEMA.names)
    hours = [(1, 1), (1, 3), (2, 3), (2, 5), (3, 23), (3, 49), (4, 24), (5, 30), (5, 30)]
    log = spark.createDataFrame([tuple({**blank, "source": "A", "session": s, "event_time": START + timedelta(hours=h)}.values())
                                 for s, h in hours], EVENT_LOG_SCHEMA)
    got = {r.day.day: (r.sessions, r.peak, r.peak_time) for r in concurrent_sessions(log).collect()}
    assert got == {3: (3, 2, START + timedelta(hours=3)), 4: (3, 2, START + timedelta(hours=24)), 5: (1, 1, START + timedelta(hours=48))}


def replay(polls, wait_s, max_restarts):
    """The monitor's rules applied poll by poll: restarts, alerts and the longest delay."""
    restarts = alerts = tries = 0
    delay, waiting, alerted, last, changed, since = None, False, False, (), None, None
    for time, mark in polls:
        if last != (mark,):
            waiting, alerted, tries, changed = False, False, 0, time
        elif not waiting:
            waiting, since = True, time
        elif (time - since).total_seconds() >= wait_s:
            if tries < max_restarts:
                tries, restarts, waiting = tries + 1, restarts + 1, False
            elif not alerted:
                alerted, alerts = True, alerts + 1
                delay = max(delay or 0, int((time - changed).total_seconds()))
        last = (mark,)
    return restarts, alerts, delay


def check_tuning(polls):
    by_source = defaultdict(dict)
    for r in polls.collect():
        by_source[r.source].setdefault(r.poll_time, (r.status_code, r.watermark))
    got = {(r.source, r.wait_s, r.max_restarts): (r.restarts, r.alerts, r.max_delay_s) for r in monitor_tuning(polls).collect()}
    want = {(s, w, m): replay([(t, mark) for t, (code, mark) in sorted(seen.items()) if code == 200], w, m)
            for s, seen in by_source.items() for w in WAITS_S for m in MAX_RESTARTS}
    assert got == want
    return want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_settings_match_a_poll_by_poll_replay(spark, request, folder):
    assert any(alerts for _, alerts, _ in check_tuning(Tables(request.getfixturevalue(folder)).polls(spark)).values())


def test_settings_on_uneven_polls_and_a_source_that_never_answers(spark):
    pick = random.Random(7)
    rows, time = [("down", START, 500, None, None, "x")], START
    for _ in range(1500):
        time += timedelta(seconds=pick.choice([1, 5, 30, 60, 60, 400]))
        moved = None if pick.random() < 0.01 else START + timedelta(hours=int((time - START).total_seconds()) // 40_000)
        rows.append(("up", time, pick.choice([200] * 9 + [503]), moved, None, "x"))
    want = check_tuning(spark.createDataFrame(rows + rows[5:9], POLLS_SCHEMA))
    assert want["down", 60, 1] == (0, 0, None) and want["up", 900, 10][1]


def test_stall_runs_of_an_hour_are_walked_together():
    polls = pd.DataFrame([("a", run, START + timedelta(minutes=20 * run, seconds=30 * k)) for k in range(5) for run in (2, 1)],
                         columns=["source", "run_id", "poll_time"])
    got = _decisions((60,), 1)(polls)
    assert got.values.tolist() == [["a", 60, 1, 90], ["a", 60, 1, 90]]
