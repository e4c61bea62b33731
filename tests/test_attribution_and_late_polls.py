"""Logins before changes and late deliveries, against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from logwarden.config import AUTH_EVENT, CHANGE_EVENT
from logwarden.operators.attribution import change_attribution
from logwarden.operators.purge import rules_from_text, without_failing
from logwarden.streaming.late_polls import late_polls


def test_each_change_gets_the_latest_login(spark):
    rng, start = random.Random(3), datetime(2025, 3, 1)
    rows = []
    for i in range(4000):
        user = "agent" if i % 3 else rng.choice(["ann", "Ann", "bob "])
        at = start + timedelta(hours=rng.randrange(0, 110, 3), minutes=rng.choice([0, 0, 59]), seconds=rng.randrange(3))
        event = rng.choice([CHANGE_EVENT] * 6 + [AUTH_EVENT, "other"])
        rows.append((rng.randrange(50), at, user, event, rng.choice(["x", "x", "", None]), rng.choice(["D\\a", "D\\b", "D\\é", "", None]),
                     rng.choice(["s1", "s2"])))
    log = spark.createDataFrame(rows, "id long, event_time timestamp_ntz, user_name string, event string, data_presentation string, "
                                "data string, source string")
    want = Counter()
    for i, at, user, event, shown, _, source in rows:
        if event == CHANGE_EVENT and shown:
            first = datetime(at.year, at.month, at.day) - timedelta(days=1)
            logins = [(r[1], r[0], r[5].encode()) for r in rows
                      if r[3] == AUTH_EVENT and r[5] and r[2] == user and r[6] == source and first <= r[1] <= at]
            best = max(logins, default=None)
            want[(source, i, at, user, shown, best[2].decode() if best else "", best[0] if best else None)] += 1
    assert len({w[5] for w in want}) == 4
    assert Counter(tuple(r) for r in change_attribution(log).collect()) == want


def test_late_polls_do_not_depend_on_batches_or_restarts(spark, workdir):
    rng, start = random.Random(8), datetime(2025, 3, 1)
    deliveries = []
    for d in range(12):
        times = [d * 10 + k for k in range(10)] + [rng.randrange(0, d * 10 + 1) for _ in range(4)]
        rng.shuffle(times)
        deliveries.append([(s, start + timedelta(minutes=t), start + timedelta(hours=d + 1)) for t in times for s in ("a", "b")
                           if (t + d) % 7 or s == "a"])
    want, seen, top = set(), set(), {}
    for rows in deliveries:
        for s, t, at in rows:
            if (s, t) not in seen and s in top and top[s] > t:
                want.add((s, t, at, int((top[s] - t).total_seconds())))
        seen.update((s, t) for s, t, _ in rows)
        for s, t, _ in rows:
            top[s] = max(t, top.get(s, t))
    assert want

    def deliver(folder, some):
        for rows in some:
            (spark.createDataFrame([(s, t, 200, None, None, "", at) for s, t, at in rows],
                                   "source string, poll_time timestamp_ntz, status_code int, watermark timestamp_ntz, "
                                   "border_file string, newest_file string, delivered_at timestamp_ntz")
             .coalesce(1).write.mode("append").parquet(folder))

    deliver(f"{workdir}/all", deliveries)
    at_once = late_polls(spark, f"{workdir}/all", f"{workdir}/out1", f"{workdir}/check1").collect()
    assert len(at_once) == len(want) and {tuple(r) for r in at_once} == want
    for part in (deliveries[:5], deliveries[5:6], deliveries[6:]):  # the stream stops and resumes between them
        deliver(f"{workdir}/parts", part)
        in_parts = late_polls(spark, f"{workdir}/parts", f"{workdir}/out2", f"{workdir}/check2").collect()
    assert len(in_parts) == len(want) and {tuple(r) for r in in_parts} == want


def test_only_errors_of_evaluation_set_a_purge_rule_aside(spark, sf01):
    log = spark.read.parquet(f"{sf01}/event_log.parquet")
    rules = rules_from_text(spark, ["cast(user_name as int) = 1", "event = 'x'"])
    assert [r.valid for r in without_failing(log, rules, datetime(2025, 12, 17, 12))] == [False, True]

    def fail(batches):
        raise OSError("a lost disk, made up for the test")
        yield from batches

    broken = log.mapInPandas(fail, log.schema)
    with pytest.raises(Exception, match="a lost disk"):
        without_failing(broken, rules, datetime(2025, 12, 17, 12))
