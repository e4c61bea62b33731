"""Jobs that are stopped midway: the next run loses and repeats no row."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime

import pytest

from logwarden.plans import audit_jobs, cleanup
from logwarden.plans.layout import Tables
from logwarden.sources import ingest, journal
from logwarden.sources.history import append_history, create_history
from logwarden.sources.ingest import event_log_ingest
from logwarden.sources.tables import read_history
from tests.oracle import spark_rows

SCHEMA = "day int, name string"


class Stopped(Exception):
    """Stands for the end of a process."""


def stop(*_args, **_options):
    raise Stopped


def rows_in(df):
    return Counter(tuple(r) for r in df.select("day", "name").collect())


def test_append_is_completed_with_the_missing_rows_only(spark, workdir):
    table = f"{workdir}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    journal.append_rows(first, table, "test", "day")
    new = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "c")], SCHEMA)
    staged = f"{workdir}/staged"
    new.write.parquet(staged)
    change = journal.plan_change(spark, table, kind="append", staged=staged, partition_by="day", order_by=None)
    new.where("day = 1").limit(1).write.mode("append").partitionBy("day").parquet(table)  # all that the stopped run wrote
    assert [c.name for c in journal.open_changes(spark, table)] == [change.name]
    assert journal.finish_changes(spark, table) == 1
    assert rows_in(spark.read.parquet(table)) == rows_in(first.union(new))
    assert journal.finish_changes(spark, table) == 0


def test_append_that_wrote_nothing_or_everything(spark, workdir):
    new = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    staged = f"{workdir}/staged"
    new.write.parquet(staged)
    for name, written in (("nothing", False), ("everything", True)):
        table = f"{workdir}/{name}"
        journal.plan_change(spark, table, kind="append", staged=staged, partition_by="day", order_by=None)
        if written:
            new.write.mode("append").partitionBy("day").parquet(table)
        journal.finish_changes(spark, table)
        assert rows_in(spark.read.parquet(table)) == {(1, "a"): 2}


def _stored_log(spark, root, workdir):
    t = Tables(root, {"event_log": f"{workdir}/event_log.parquet", "history": f"{workdir}/history.parquet"})
    event_log_ingest(spark, [Tables(root).event_log_path], t.event_log_path)
    return t


def test_load_that_stops_before_its_files_are_recorded(spark, sf01, workdir, monkeypatch):
    source, table = Tables(sf01).event_log_path, f"{workdir}/event_log.parquet"
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "close_change", stop)
        patch.setattr(ingest, "MANIFEST", "_lost")  # the list of loaded files isn't written either
        with pytest.raises(Stopped):
            event_log_ingest(spark, [source], table)
    want = spark.read.parquet(source)
    got = event_log_ingest(spark, [source], table)
    assert got.count() == want.count()
    assert event_log_ingest(spark, [source], table).select(want.columns).exceptAll(want).count() == 0


@pytest.mark.parametrize("job", [audit_jobs.history_backfill, audit_jobs.audit_catch_up])
def test_history_append_that_stops_midway(spark, sf01, workdir, monkeypatch, job):
    def copy(name):
        t = Tables(sf01, {"history": f"{workdir}/{name}"})
        create_history(spark, t.history_path)
        append_history(read_history(spark, Tables(sf01).history_path), t.history_path)
        return t

    whole, stopped = copy("whole"), copy("stopped")
    added = job(spark, whole).count()
    assert added > 0 and job(spark, whole).count() == 0

    def half(rows, table, partition_by, order_by):
        rows.where("pmod(id, 2) = 0").write.mode("append").partitionBy(partition_by).parquet(table)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(journal, "_append", half)
        with pytest.raises(Stopped):
            job(spark, stopped)
    assert job(spark, stopped).count() == 0
    a, b = read_history(spark, whole.history_path), read_history(spark, stopped.history_path)
    assert spark_rows(a, a.columns) == spark_rows(b, a.columns)


def test_repeated_rows_go_even_if_the_rewrite_stops(spark, sf01, workdir, monkeypatch):
    t = _stored_log(spark, sf01, workdir)
    want = spark.read.parquet(Tables(sf01).event_log_path).distinct()

    def half(rows, table, partition_by, order_by):
        days = [r[0] for r in rows.select(partition_by).distinct().orderBy(partition_by).collect()]
        journal_replace(rows.where(rows[partition_by] < days[len(days) // 2]), table, partition_by, order_by)
        raise Stopped

    journal_replace = journal._replace
    with monkeypatch.context() as patch:
        patch.setattr(journal, "_replace", half)
        with pytest.raises(Stopped):
            cleanup.duplicate_row_cleanup(spark, t)
    again = cleanup.duplicate_row_cleanup(spark, t)
    assert {r.rows_deleted for r in again.collect()} == {0}
    left = t.event_log(spark).select(want.columns)
    assert left.count() == want.count() and left.exceptAll(want).count() == 0


def test_days_without_copies_keep_their_files(spark, workdir):
    columns = "id, event_time, user_name, computer, application, connection, event, metadata, data_presentation, session, data, file_name, source"
    one = (f"select 1L id, timestamp_ntz'2025-12-01 10:00:00' event_time, 'u' user_name, null computer, 'a' application, 1L connection, "
           "'e' event, '' metadata, 'x ' data_presentation, 1L session, null data, 'f.lgp' file_name, 's' source, 'kept' extra")
    raw = spark.sql(f"{one} union all {one} union all select 1L, timestamp_ntz'2025-12-02 10:00:00', 'u', 'c', 'a', 1L, 'e', '', 'x', 1L, '', "
                    "'f.lgp', 's', 'kept'")
    raw.write.parquet(f"{workdir}/raw.parquet")
    t = Tables(workdir)
    event_log_ingest(spark, [f"{workdir}/raw.parquet"], t.event_log_path)
    before = set(glob.glob(f"{t.event_log_path}/event_date=2025-12-02/*.parquet"))
    got = cleanup.duplicate_row_cleanup(spark, t).collect()
    assert [tuple(r) for r in got] == [("s", 3, 1, 2)]
    assert set(glob.glob(f"{t.event_log_path}/event_date=2025-12-02/*.parquet")) == before
    rows = spark.read.parquet(t.event_log_path).selectExpr(*columns.split(", "), "extra")
    assert sorted((r.computer or "", r.data_presentation, r.extra) for r in rows.collect()) == [("", "x ", "kept"), ("c", "x", "kept")]


def test_backfill_of_an_empty_log_or_one_without_past_days(spark, workdir, sf01):
    log = spark.read.parquet(Tables(sf01).event_log_path)
    log.where("false").write.parquet(f"{workdir}/event_log.parquet")
    assert audit_jobs.history_backfill(spark, workdir).count() == 0
    assert audit_jobs.audit_catch_up(spark, workdir).count() == 0
    assert audit_jobs.history_backfill(spark, Tables(sf01, {"history": f"{workdir}/h"}), last=datetime(2020, 1, 1)).count() == 0
    assert os.path.isdir(f"{workdir}/history.parquet")


def test_rows_without_copies_are_rewritten_without_a_shuffle(spark, sf01, workdir, monkeypatch):
    t = _stored_log(spark, sf01, workdir)
    orders = []

    def watched(rows, table, partition_by, label, order_by=None):
        orders.append(order_by)
        return journal.replace_partitions(rows, table, partition_by, label, order_by)

    monkeypatch.setattr(cleanup, "replace_partitions", watched)
    cleanup.duplicate_row_cleanup(spark, t)
    assert orders == [None]
