"""The stored index of archived objects, and days that the audit wrote more than once."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from logwarden.config import CHANGE_EVENT
from logwarden.plans import audit_jobs
from logwarden.plans.layout import Tables
from logwarden.plans.object_index import archive_object_index
from logwarden.schema import EVENT_LOG_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA
from logwarden.sources import journal
from logwarden.sources.history import append_history, create_history
from logwarden.sources.tables import read_history


def write_log(spark, path, rows):
    """A log of made-up changes, given as (id, object, segment)."""
    blank = dict.fromkeys(EVENT_LOG_SCHEMA.names)
    spark.createDataFrame([tuple({**blank, "id": i, "event": CHANGE_EVENT, "source": "A", "data_presentation": o, "file_name": f,
                                  "event_time": datetime(2025, 11, 3, i)}.values()) for i, o, f in rows], EVENT_LOG_SCHEMA).write.parquet(path)


def entries(df):
    return sorted((r.data_presentation, r.segment, r.archive_name, r.changes, r.first_time.hour, r.last_time.hour) for r in df.collect())


def test_index_outlives_log_rows_and_repeats_nothing(spark, workdir):
    old, new, late = "20251103000000.lgp", "20251201000000.lgp", "20251202000000.lgp"
    write_log(spark, f"{workdir}/first", [(1, "x", old), (1, "x", old), (2, "x", old), (3, "X ", old), (4, "", old), (5, "x", "foolgp"), (6, "x", new)])
    write_log(spark, f"{workdir}/second", [(2, "x", old), (6, "x", new), (7, "x", late)])
    places = {"archive_objects": f"{workdir}/index"}
    first = [("X ", old, "A_20251103000000.zip", 1, 3, 3), ("x", old, "A_20251103000000.zip", 2, 1, 2)]
    for _ in range(2):
        got = archive_object_index(spark, Tables(workdir, {**places, "event_log": f"{workdir}/first"}))
        assert entries(got) == first
    got = archive_object_index(spark, Tables(workdir, {**places, "event_log": f"{workdir}/second"}))
    assert entries(got) == sorted([*first, ("x", new, "A_20251201000000.zip", 1, 6, 6)])


def test_index_of_an_empty_log(spark, workdir):
    write_log(spark, f"{workdir}/event_log.parquet", [])
    assert archive_object_index(spark, workdir).count() == 0


def history_row(i, day, month=11, source="A"):
    row = dict.fromkeys(HISTORY_COLUMNS) | {"id": i, "event_time": datetime(2025, month, day, 5), "source": source,
                                            "event_month": 202500 + month}
    return tuple(row[c] for c in HISTORY_COLUMNS)


def rows_of(spark, path):
    return Counter((r.id, r.source, r.event_time.month, r.event_time.day) for r in read_history(spark, path).collect())


def october(spark, path):
    return {f for f in read_history(spark, path).inputFiles() if "event_month=202510" in f}


@pytest.mark.parametrize("stopped", [False, True])
def test_one_run_of_a_repeated_audit_is_kept(spark, workdir, monkeypatch, stopped):
    t = Tables(workdir)
    # Day 3: three runs, with row 2 twice in each. Day 4: one run with a repeat. Source B has day 3 once.
    rows = ([history_row(1, 3)] * 3 + [history_row(2, 3)] * 6 + [history_row(1, 4)] * 2 + [history_row(2, 4)]
            + [history_row(1, 3, source="B")] + [history_row(1, 3, month=10)])
    create_history(spark, t.history_path)
    append_history(spark.createDataFrame(rows, HISTORY_SCHEMA), t.history_path)
    untouched = october(spark, t.history_path)
    if stopped:
        def stop(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(journal, "_replace", stop)
            with pytest.raises(KeyboardInterrupt):
                audit_jobs.double_audit_repair(spark, workdir)
    else:
        found = [tuple(r)[2:] for r in audit_jobs.double_audit_repair(spark, workdir).collect()]
        assert found == [(3, 9, 3)]
    assert audit_jobs.double_audit_repair(spark, workdir).count() == 0
    assert rows_of(spark, t.history_path) == {(1, "A", 11, 3): 1, (2, "A", 11, 3): 2, (1, "A", 11, 4): 2, (2, "A", 11, 4): 1,
                                              (1, "B", 11, 3): 1, (1, "A", 10, 3): 1}
    assert untouched and untouched == october(spark, t.history_path)
