"""Jobs that rewrite stored tables: results, reruns and what they leave untouched."""

from __future__ import annotations

import os
import zipfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logwarden.operators import audit, purge, retention
from logwarden.plans import audit_jobs, cleanup, polling
from logwarden.plans.layout import Tables
from logwarden.sources.history import append_history, create_history
from logwarden.sources.ingest import event_log_ingest
from logwarden.sources.tables import read_event_log, read_history

AS_OF = datetime(2025, 12, 17, 12)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def staged(spark, sf01, workdir):
    """A writable copy of the sf0.01 tables in the stored layout."""
    src, dst = Tables(sf01), Tables(workdir)
    event_log_ingest(spark, [src.event_log_path], dst.event_log_path)
    create_history(spark, dst.history_path)
    append_history(read_history(spark, src.history_path), dst.history_path)
    for name in ("log_files", "polls", "purge_rules"):
        spark.read.parquet(src.path(name)).write.parquet(dst.path(name))
    return dst


def _log13(df):
    return df.drop("event_date")


def test_ingest_keeps_rows_adds_date_rejects_bad_files_and_is_idempotent(spark, sf01, workdir):
    good = os.path.join(sf01, "event_log.parquet")
    raw = spark.read.parquet(good)
    extra = f"{workdir}/extra"
    raw.limit(10).withColumn("note", F.lit("x")).write.parquet(extra)
    bad = f"{workdir}/bad"
    raw.limit(10).withColumn("id", F.col("id").cast("string")).write.parquet(bad)
    missing = f"{workdir}/missing"
    raw.limit(10).drop("session").write.parquet(missing)
    table = f"{workdir}/table"
    out = event_log_ingest(spark, [good, extra, bad, missing], table)
    assert out.count() == raw.count() + 10
    assert "event_date" in out.columns and "note" in out.columns
    assert out.filter(F.col("event_date") != F.to_date("event_time")).count() == 0
    again = event_log_ingest(spark, [good, extra, bad, missing], table)
    assert again.count() == raw.count() + 10
    assert _same(_log13(read_event_log(spark, table)).select(*raw.columns),
                 raw.unionByName(raw.limit(0)).unionAll(
                     spark.read.parquet(extra).drop("note")))


def test_daily_audit_appends_once(spark, sf01, staged):
    expected = audit.audit_snapshot(read_event_log(spark, os.path.join(sf01, "event_log.parquet")),
                                    read_history(spark, os.path.join(sf01, "history.parquet")), AS_OF)
    first = audit_jobs.daily_change_audit(spark, staged.root, AS_OF)
    assert _same(first, expected)
    assert audit_jobs.daily_change_audit(spark, staged.root, AS_OF).count() == 0
    assert read_history(spark, staged.history_path).count() == \
        spark.read.parquet(os.path.join(sf01, "history.parquet")).count() + first.count()


def test_day_replace_is_repeatable(spark, sf01, staged):
    once = audit_jobs.audit_day_replace(spark, staged.root, AS_OF)
    snapshot = once.collect()
    twice = audit_jobs.audit_day_replace(spark, staged.root, AS_OF)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, snapshot))
    day = datetime(2025, 12, 16)
    fresh = audit.changes_with_identity(
        read_event_log(spark, os.path.join(sf01, "event_log.parquet")), AS_OF)
    in_day = (F.col("event_time") >= F.lit(day)) & (F.col("event_time") < F.lit(day + timedelta(days=1)))
    assert twice.filter(in_day).count() == fresh.count()


def test_backfill_equals_daily_audits_in_order_and_resumes(spark, sf01, staged):
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    history = read_history(spark, os.path.join(sf01, "history.parquet"))
    first, last = datetime(2025, 11, 3), datetime(2025, 12, 16)
    expected = None
    d = first
    while d <= last:
        rows = audit.audit_snapshot(log, history, d + timedelta(days=1, hours=12))
        expected = rows if expected is None else expected.unionByName(rows)
        d += timedelta(days=1)
    written = audit_jobs.history_backfill(spark, staged.root, first, last)
    assert _same(written, expected)
    assert audit_jobs.history_backfill(spark, staged.root, first, last).count() == 0


def test_layout_rewrite_keeps_every_row(spark, sf01, staged):
    before = read_history(spark, staged.history_path).collect()
    after = audit_jobs.history_layout_rewrite(spark, staged.root)
    assert sorted(map(tuple, after.select(*before[0].__fields__).collect())) == \
        sorted(map(tuple, before))
    files = after.inputFiles()
    assert files and all("event_month=" in f for f in files)


def test_retention_cleanup_rewrites_only_affected_days(spark, staged):
    log = read_event_log(spark, staged.event_log_path)
    expected = retention.retention_survivors(_log13(log)).collect()
    hit = {str(r.event_date) for r in retention.expired_rows(log).select("event_date").distinct()
           .collect()}
    untouched_before = {f for f in log.inputFiles()
                        if f.split("event_date=")[1].split("/")[0] not in hit}
    assert untouched_before
    counts = {r.source: r for r in cleanup.retention_cleanup(spark, staged.root).collect()}
    after = read_event_log(spark, staged.event_log_path)
    assert sorted(map(tuple, _log13(after).collect())) == sorted(map(tuple, expected))
    assert sum(r.rows_after for r in counts.values()) == len(expected)
    assert untouched_before <= set(after.inputFiles())
    again = cleanup.retention_cleanup(spark, staged.root).collect()
    assert sum(r.rows_deleted for r in again) == 0


def test_purge_cleanup_deletes_matches_and_reruns_clean(spark, staged):
    log = read_event_log(spark, staged.event_log_path)
    rules = purge.load_rules(spark, staged.purge_rules(spark))
    expected = purge.purge_survivors(_log13(log), rules, AS_OF).collect()
    counts = cleanup.purge_rule_cleanup(spark, staged.root, AS_OF).collect()
    after = read_event_log(spark, staged.event_log_path)
    assert sorted(map(tuple, _log13(after).collect())) == sorted(map(tuple, expected))
    assert sum(r.rows_deleted for r in counts) > 0
    assert sum(r.rows_deleted for r in cleanup.purge_rule_cleanup(spark, staged.root, AS_OF)
               .collect()) == 0


def test_poll_collection_appends_once(spark, staged):
    before = staged.polls(spark).count()
    obs = polling.poll_collection(spark, staged.root, AS_OF).collect()
    assert len(obs) == 3 and all(o.status_code == 200 for o in obs)
    assert all(o.border_file and not o.border_file.endswith("\n") for o in obs)
    polling.poll_collection(spark, staged.root, AS_OF)
    assert staged.polls(spark).count() == before + 3


def test_coverage_is_complete_for_a_day_the_audit_wrote(spark, staged):
    from logwarden.plans import reports

    appended = audit_jobs.daily_change_audit(spark, staged.root, AS_OF)
    sources = {r.source for r in appended.select("source").distinct().collect()}
    cover = reports.audit_coverage_daily(spark, staged.root, AS_OF) \
        .filter(F.col("day") == F.lit("2025-12-16").cast("date")).collect()
    assert sources and {r.source for r in cover if r.status == "complete"} == sources


def test_approximate_distinct_users_within_five_percent(spark, sf01):
    from logwarden.plans import reports

    approx = {(r.source, r.event_date): r.users
              for r in reports.daily_distinct_users_approx(spark, sf01).collect()}
    log = read_event_log(spark, os.path.join(sf01, "event_log.parquet"))
    exact = {(r.source, r.d): r.n for r in log.groupBy("source", F.to_date("event_time").alias("d"))
             .agg(F.countDistinct("user_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_rewrites_keep_pass_through_columns(spark, sf01, workdir):
    raw = spark.read.parquet(os.path.join(sf01, "event_log.parquet")).withColumn("note", F.lit("n"))
    src = f"{workdir}/raw"
    raw.write.parquet(src)
    root = f"{workdir}/t"
    event_log_ingest(spark, [src], Tables(root).event_log_path)
    spark.read.parquet(os.path.join(sf01, "purge_rules.parquet")).write.parquet(
        Tables(root).purge_rules_path)
    cleanup.retention_cleanup(spark, root)
    cleanup.purge_rule_cleanup(spark, root, AS_OF)
    stored = spark.read.option("mergeSchema", "true").parquet(Tables(root).event_log_path)
    assert "note" in stored.columns
    assert stored.filter(F.col("note").isNull()).count() == 0


def test_cycle_with_a_policy_uses_its_rules_and_depth_zero_stops_deletions(spark, staged, workdir):
    from logwarden.config import Policy
    from logwarden.plans import maintenance

    before = read_event_log(spark, staged.event_log_path).count()
    off = maintenance.maintenance_cycle(spark, staged.root, f"{workdir}/a0",
                                        policy=Policy(as_of=AS_OF, depth_days=0))
    steps = {(r.source, r.step): r.rows for r in off.collect()}
    assert all(v == 0 for (s, step), v in steps.items() if step != "archive")
    assert read_event_log(spark, staged.event_log_path).count() == before
    on = maintenance.maintenance_cycle(spark, staged.root, f"{workdir}/a1",
                                       policy=Policy(as_of=AS_OF, rules=("event = 'no such event'",)))
    got = {(r.source, r.step): r.rows for r in on.collect()}
    assert all(v == 0 for (s, step), v in got.items() if step == "purge")
    assert sum(v for (s, step), v in got.items() if step == "retention") > 0


def test_cycle_limited_to_sources_leaves_the_others_alone(spark, staged, workdir):
    from logwarden.plans import maintenance

    log = read_event_log(spark, staged.event_log_path)
    others_before = log.filter(F.col("source") != "TRADE_101").count()
    out = maintenance.maintenance_cycle(spark, staged.root, f"{workdir}/arch", as_of=AS_OF,
                                        sources=["TRADE_101"])
    rows = {(r.source, r.step): r.rows for r in out.collect()}
    assert all(v == 0 for (s, _), v in rows.items() if s != "TRADE_101")
    assert sum(v for (s, _), v in rows.items() if s == "TRADE_101") > 0
    after = read_event_log(spark, staged.event_log_path)
    assert after.filter(F.col("source") != "TRADE_101").count() == others_before


def test_border_triggered_stream_follows_the_advances(spark, staged, workdir):
    from logwarden.operators import monitor
    from logwarden.streaming import maintenance as stream_maintenance

    polls = staged.polls(spark)
    query = stream_maintenance.start_border_triggered_maintenance(
        spark, staged.root, staged.polls_path, f"{workdir}/arch", f"{workdir}/out", f"{workdir}/ck")
    query.awaitTermination()
    advances = spark.read.parquet(f"{workdir}/out/advances").drop("batch_id")
    batch = monitor.border_advances(polls)
    assert advances.exceptAll(batch).count() == 0 and batch.exceptAll(advances).count() == 0
    cycles = spark.read.parquet(f"{workdir}/out/cycles").collect()
    moved = {r.source for r in batch.collect()}
    assert {c.source for c in cycles if c.rows > 0} <= moved
    assert {c.step for c in cycles} == {"archive", "audit", "retention", "purge"}


def test_triggered_cycles_audit_every_day_of_every_source(spark, sf01, staged, workdir):
    from logwarden.schema import POLLS_SCHEMA
    from logwarden.streaming import maintenance as stream_maintenance

    # Made-up polls: two sources whose borders advance on three days each, all in one micro-batch.
    days = {"TRADE_101": (10, 12, 14), "HRM_103": (11, 12, 15)}
    polls = f"{workdir}/made-up-polls"
    template = staged.polls(spark).filter("status_code = 200").limit(1).drop("source", "poll_time", "border_file")
    rows = spark.createDataFrame([(s, datetime(2025, 12, d, 12), f"202512{d:02d}000000.lgp")
                                  for s, ds in days.items() for d in ds],
                                 "source string, poll_time timestamp_ntz, border_file string")
    rows.crossJoin(template).select(*POLLS_SCHEMA.fieldNames()).coalesce(1).write.parquet(polls)
    places = (polls, f"{workdir}/arch", f"{workdir}/out", f"{workdir}/ck")
    out = stream_maintenance.border_triggered_maintenance(spark, staged.root, *places)
    clocks = {(r.source, r.as_of.day) for r in out.filter("step = 'audit'").collect()}
    assert clocks == {(s, d) for s, ds in days.items() for d in ds}

    late = rows.limit(1).withColumn("poll_time", F.lit("2025-12-01 12:00:00").cast("timestamp_ntz"))
    late.crossJoin(template).select(*POLLS_SCHEMA.fieldNames()).write.mode("append").parquet(polls)
    again = stream_maintenance.border_triggered_maintenance(spark, staged.root, *places)
    assert again.count() == out.count()
    assert spark.read.parquet(f"{workdir}/out/late_polls").count() == 1


def test_history_jobs_on_an_empty_history_and_an_emptied_month(spark, staged, workdir):
    empty = Tables(staged, {"history": f"{workdir}/empty-history"})
    create_history(spark, empty.history_path)
    assert audit_jobs.history_layout_rewrite(spark, empty).count() == 0

    # Made-up history row on a day on which the log holds nothing.
    row = (read_history(spark, staged.history_path).limit(1)
           .withColumn("event_time", F.lit("2024-03-04 10:00:00").cast("timestamp_ntz"))
           .withColumn("event_month", F.lit(202403)))
    append_history(row, empty.history_path)
    assert read_history(spark, empty.history_path).count() == 1
    assert audit_jobs.audit_day_replace(spark, empty, datetime(2024, 3, 5, 12)).count() == 0


def test_a_failed_audit_stops_the_cycle_before_any_deletion(spark, staged, workdir, monkeypatch):
    from logwarden.plans import maintenance

    def fail(*args):
        raise RuntimeError("made-up failure")

    before = read_event_log(spark, staged.event_log_path).count()
    monkeypatch.setattr(audit_jobs, "daily_change_audit", fail)
    with pytest.raises(maintenance.AuditFailed):
        maintenance.maintenance_cycle(spark, staged.root, f"{workdir}/arch", as_of=AS_OF, rollover=True)
    assert read_event_log(spark, staged.event_log_path).count() == before
