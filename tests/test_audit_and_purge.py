"""The audit's windows and identity fan-out, and the purge window and rule checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from logwarden.config import AUTH_EVENT, BEGIN_EVENT, CHANGE_EVENT, COMMIT_EVENT, DEFAULT_PURGE_RULE
from logwarden.operators import audit, purge

AS_OF = datetime(2024, 1, 30, 12)
SCHEMA = ("id bigint, event_time timestamp_ntz, user_name string, computer string, "
          "application string, connection bigint, event string, metadata string, "
          "data_presentation string, session bigint, data string, file_name string, source string")


def _row(i, t, user, event, data="", dp="", metadata=""):
    return (i, t, user, "pc", "app", 1, event, metadata, dp, 1, data, "20240101000000.lgp", "main")


def _audit_log(spark):
    # Made-up rows for the test: logins "a", "b" and "old" are not real identities.
    d = datetime
    rows = [
        _row(1, d(2024, 1, 27, 23, 59, 59), "u1", AUTH_EVENT, data="old"),
        _row(2, d(2024, 1, 28, 0, 0, 0), "u1", AUTH_EVENT, data="a"),
        _row(3, d(2024, 1, 29, 8, 0, 0), "u1", AUTH_EVENT, data="a"),
        _row(4, d(2024, 1, 29, 20, 0, 0), "u1", AUTH_EVENT, data="b"),
        _row(5, d(2024, 1, 29, 9, 0, 0), "u2", AUTH_EVENT, data=""),
        _row(6, d(2024, 1, 29, 0, 0, 0), "u1", CHANGE_EVENT, dp="p"),
        _row(7, d(2024, 1, 29, 23, 59, 59), "u2", CHANGE_EVENT, dp="p"),
        _row(8, d(2024, 1, 29, 12, 0, 0), "u1", CHANGE_EVENT, dp=""),
        _row(9, d(2024, 1, 30, 0, 0, 0), "u1", CHANGE_EVENT, dp="p"),
        _row(10, d(2024, 1, 28, 23, 59, 59), "u1", CHANGE_EVENT, dp="p"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_audit_pairs_each_change_with_every_identity(spark):
    log = _audit_log(spark)
    got = sorted((r.id, r.user_ad) for r in audit.changes_with_identity(log, AS_OF).collect())
    assert got == [(6, "a"), (6, "b"), (7, "")]


def test_offset_moves_the_audit_day(spark):
    log = _audit_log(spark)
    got = sorted((r.id, r.user_ad)
                 for r in audit.changes_with_identity(log, AS_OF, offset_s=43200).collect())
    assert got == [(9, "a"), (9, "b")]


def test_gate_closes_a_day_the_history_has(spark):
    log = _audit_log(spark)
    hist_row = (1, datetime(2024, 1, 29, 5), "u1", "a", "pc", "app", 1, CHANGE_EVENT, "", "p", 1,
                "main", 202401)
    history = spark.createDataFrame([hist_row], "id bigint, event_time timestamp_ntz, "
                                    "user_name string, user_ad string, computer string, "
                                    "application string, connection bigint, event string, "
                                    "metadata string, data_presentation string, session bigint, "
                                    "source string, event_month int")
    assert audit.audit_snapshot(log, history, AS_OF).count() == 0
    assert audit.audit_snapshot(log, history.limit(0), AS_OF).count() == 3
    assert [r.open for r in audit.audit_gate(log, history, AS_OF).collect()] == [False]


def _purge_log(spark):
    # Made-up rows for the test.
    d = datetime
    rows = [
        _row(1, d(2024, 1, 29, 0, 0, 0), "u", BEGIN_EVENT),
        _row(2, d(2024, 1, 29, 0, 0, 1), "u", BEGIN_EVENT),
        _row(3, d(2024, 1, 29, 23, 59, 59), "u", COMMIT_EVENT),
        _row(4, d(2024, 1, 29, 12, 0, 0), "u", COMMIT_EVENT, metadata="doc"),
        _row(5, d(2024, 1, 30, 0, 0, 0), "u", BEGIN_EVENT),
        _row(6, d(2024, 1, 5, 12, 0, 0), "u", COMMIT_EVENT),
        _row(7, d(2024, 1, 29, 12, 0, 0), "u", BEGIN_EVENT, metadata=None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_default_rule_keeps_midnight_and_null_metadata(spark):
    log = _purge_log(spark)
    rules = purge.rules_from_text(spark, [DEFAULT_PURGE_RULE])
    assert sorted(r.id for r in purge.rule_matches(log, rules, AS_OF).collect()) == [2, 3]
    assert purge.purge_survivors(log, rules, AS_OF).count() == 5


def test_top_level_or_stays_inside_the_window(spark):
    log = _purge_log(spark)
    rules = purge.rules_from_text(spark, [f"event = '{BEGIN_EVENT}' or event = '{COMMIT_EVENT}'"])
    assert sorted(r.id for r in purge.rule_matches(log, rules, AS_OF).collect()) == [2, 3, 4, 7]


def test_rule_validation(spark):
    checks = {p: purge.check_predicate(spark, p) for p in [
        "", "   ", None, "evnt = 'x'", "User = 'admin'", "user_name = 'user'", "length(data)",
        "metadata = '' and (event = 'a'", "count(*) > 1", "computer like 'TERM-%'"]}
    assert checks["user_name = 'user'"] is None and checks["computer like 'TERM-%'"] is None
    for bad in ["", "   ", None, "evnt = 'x'", "User = 'admin'", "length(data)",
                "metadata = '' and (event = 'a'", "count(*) > 1"]:
        assert checks[bad] is not None, bad


def test_no_rules_delete_nothing(spark):
    log = _purge_log(spark)
    assert purge.rule_matches(log, [], AS_OF).count() == 0
    assert purge.purge_survivors(log, [], AS_OF).count() == log.count()


def test_a_failing_rule_leaves_the_others_working(spark):
    log = _purge_log(spark).withColumn("data", F.lit("no number"))
    rules = purge.rules_from_text(spark, [
        f"event = '{BEGIN_EVENT}' -- made-up comment on the user", "event = 'x' as hit",
        r"event = 'it\'s user'", "cast(data as int) > 5", "event = 'a') or (event = 'b'"])
    assert [r.valid for r in rules] == [True, False, True, True, False]
    rules = purge.without_failing(log, rules, AS_OF)
    assert [r.valid for r in rules] == [True, False, True, False, False]
    assert all(r.error for r in rules if not r.valid)
    assert sorted(r.id for r in purge.rule_matches(log, rules, AS_OF).collect()) == [2, 7]
