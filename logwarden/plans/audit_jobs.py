"""Audit history jobs: daily append, day replacement, backfill, catch-up, layout rewrite.

All of them write the history table partitioned by ``event_month``.  The
daily append is guarded per source by the day gate (nothing is appended for a
source whose history already has rows of the day), which makes reruns
harmless; a day that was written wrongly or partly is rebuilt with
``audit_day_replace``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.times import audit_day, month_key, within
from logwarden.operators import audit
from logwarden.plans.layout import Tables, resolve_as_of
from logwarden.schema import EVENT_LOG_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA
from logwarden.sources.history import LAYOUT, append_history, cluster_by_time, create_history
from logwarden.sources.journal import replace_partitions
from logwarden.sources.storage import (bounded_broadcast, empty_partitions, materialize,
                                       overwrite_partitions)
from logwarden.sources.tables import day_filter, read_history

log = logging.getLogger(__name__)


def daily_change_audit(spark: SparkSession, root: str, as_of: datetime | None = None,
                       offset_s: int = 0, sources: list[str] | None = None) -> DataFrame:
    """Appends the audited day's identity-enriched changes to the history; returns them.

    The returned frame is the staged copy, so it is exactly what was appended.
    """
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    create_history(spark, t.history_path)
    log = t.event_log(spark)
    if sources is not None:
        log = log.filter(F.col("source").isin(list(sources)))
    rows = audit.audit_snapshot(log, read_history(spark, t.history_path), as_of, offset_s)
    return append_history(rows, t.history_path)


def audit_day_replace(spark: SparkSession, root: str, as_of: datetime | None = None,
                      offset_s: int = 0) -> DataFrame:
    """Rebuilds the audited day of the history from the log, replacing what it held.

    Only the day's month partition is rewritten: its rows outside the day are kept,
    the day's rows are recomputed for every source.  The new partition is staged
    first and kept until the overwrite has succeeded.  Returns the history afterwards.
    """
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    day = audit_day(as_of, offset_s)
    create_history(spark, t.history_path)
    history = read_history(spark, t.history_path)
    month = day.year * 100 + day.month
    fresh = (audit.changes_with_identity(t.event_log(spark), as_of, offset_s)
             .withColumn("event_month", month_key("event_time")))
    in_day = within("event_time", day, day + timedelta(days=1))
    kept = history.filter((F.col("event_month") == F.lit(month)) & ~in_day)
    staged = materialize(kept.unionByName(fresh.select(*HISTORY_COLUMNS)).select(*HISTORY_COLUMNS),
                         "audit-replace", ["event_month"])
    if staged.isEmpty():
        data_schema = history.drop("event_month").schema
        empty_partitions(spark, t.history_path, "event_month", [month], data_schema)
    else:
        overwrite_partitions(cluster_by_time(staged), t.history_path, "event_month")
    return read_history(spark, t.history_path)


def _changes_by_day(log: DataFrame, first: datetime, end: datetime) -> DataFrame:
    return audit.change_events(day_filter(log, first, end)).withColumn("_day", F.to_date("event_time"))


def _with_day_identities(changes: DataFrame, log: DataFrame, first: datetime, end: datetime) -> DataFrame:
    """History rows of changes from several days (``_day``).

    Each change meets the identities of its own day and the day before, through an
    equi-join on (source, user, day) against identities expanded to the two days they cover.
    """
    auth = (audit.auth_events(day_filter(log, first - timedelta(days=1), end))
            .select("source", "user_name", F.col("data").alias("_identity"),
                    F.to_date("event_time").alias("_seen")).distinct())
    ids = bounded_broadcast(
        auth.withColumn("_day", F.explode(F.array(F.col("_seen"), F.date_add("_seen", 1))))
        .select("source", "user_name", "_day", "_identity").distinct(), "day-identities")
    return (changes.join(ids, ["source", "user_name", "_day"], "left")
            .withColumn("user_ad", F.coalesce("_identity", F.lit("")))
            .withColumn("event_month", month_key("event_time")).select(*HISTORY_COLUMNS))


def _audited_days(history: DataFrame, first: datetime, end: datetime) -> DataFrame:
    return bounded_broadcast(day_filter(history, first, end)
                             .select("source", F.to_date("event_time").alias("_day")).distinct(), "audited-days")


def backfill_rows(log: DataFrame, history: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Audit rows of every day from ``first`` to ``last`` whose (source, day) history lacks.

    Equivalent to running the daily audit once per day in date order: a day's
    gate looks only at that day's history, and a day's rows fall only in that
    day, so the days are independent and are computed in one pass.
    """
    end = last + timedelta(days=1)
    missing = _changes_by_day(log, first, end).join(_audited_days(history, first, end), ["source", "_day"], "left_anti")
    return _with_day_identities(missing, log, first, end)


def late_change_rows(log: DataFrame, history: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Audit rows of changes that were loaded after their (source, day) had been audited.

    Such a change has no history row equal to it in all columns that both tables share,
    nulls being equal.  Whole rows are compared, so no frequent value gathers in one task.
    """
    end = last + timedelta(days=1)
    changes = _changes_by_day(log, first, end).join(_audited_days(history, first, end), ["source", "_day"], "left_semi")
    shared = [c for c in HISTORY_COLUMNS if c in EVENT_LOG_COLUMNS]
    known = day_filter(history, first, end).select(*(F.col(c).alias(f"_known_{c}") for c in shared))
    equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in shared))
    return _with_day_identities(changes.join(known, equal, "left_anti"), log, first, end)


def _fill_history(spark: SparkSession, root: str, rows_of, first: datetime | None, last: datetime | None) -> DataFrame:
    t = Tables(root)
    log = t.event_log(spark)
    create_history(spark, t.history_path)
    if first is None:
        first = log.agg(F.date_trunc("day", F.min("event_time"))).first()[0]
    if last is None:
        last = audit_day(resolve_as_of(spark, None))
    if first is None or first > last:  # an empty log, or one that starts after the last day
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return append_history(rows_of(log, read_history(spark, t.history_path), first, last), t.history_path)


def history_backfill(spark: SparkSession, root: str, first: datetime | None = None,
                     last: datetime | None = None) -> DataFrame:
    """Fills every day from ``first`` to ``last`` that the history lacks; returns the rows written.

    Defaults: from the log's first day to the day before the job clock.  A run after a
    stop completes the interrupted append and writes nothing twice.
    """
    return _fill_history(spark, root, backfill_rows, first, last)


def audit_catch_up(spark: SparkSession, root: str, first: datetime | None = None,
                   last: datetime | None = None) -> DataFrame:
    """Appends changes that reached the log only after their day was audited; returns the rows written.

    Days that the history lacks altogether are left to ``history_backfill``.  Defaults
    as there.  A second run appends nothing.
    """
    return _fill_history(spark, root, late_change_rows, first, last)


def repeated_audits(history: DataFrame) -> DataFrame:
    """Days that the audit wrote more than once: source, day, runs, rows_before, rows_after, and their months.

    Every run writes the same rows, so ``runs`` is the greatest number that divides the
    copies of every distinct row of the day. A change that the log itself repeats is
    repeated alone and leaves its day's number at 1.
    """
    copies = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    days = copies.groupBy("source", F.to_date("event_time").alias("day")).agg(
        F.collect_set("_copies").alias("_counts"), F.sum("_copies").alias("rows_before"), F.collect_set("event_month").alias("months"))
    divisor = "array_max(filter(sequence(1L, array_min(_counts)), d -> forall(_counts, c -> c % d = 0)))"
    return days.withColumn("runs", F.expr(divisor)).where("runs > 1").select(
        "source", "day", "runs", "rows_before", F.expr("rows_before div runs").alias("rows_after"), "months")


def double_audit_repair(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the rows of a single run for every day that the audit wrote more than once; returns these days.

    Only months with such a day are rewritten. No distinct row disappears, a run after a
    stop completes the rewrite, and a second run repairs nothing.
    """
    t = Tables(root)
    create_history(spark, t.history_path)
    history = read_history(spark, t.history_path)
    found = materialize(repeated_audits(history), "repeated-audits")
    months = [r[0] for r in found.select(F.explode("months")).distinct().collect()]  # one row for each month
    if months:
        runs = found.select("source", F.col("day").alias("_day"), F.col("runs").alias("_runs"))
        copies = (history.where(F.col("event_month").isin(months)).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
                  .withColumn("_day", F.to_date("event_time")).join(runs, ["source", "_day"], "left"))
        kept = copies.select(*HISTORY_COLUMNS, F.explode(F.expr("sequence(1L, _copies div coalesce(_runs, 1L))")).alias("_copy"))
        replace_partitions(kept.select(*HISTORY_COLUMNS), t.history_path, "event_month", "single-audits", LAYOUT)
    return found.drop("months")


def history_layout_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the history by month, time-ordered within each month; returns it afterwards.

    The complete new copy is written to the shared folder first; the table is
    replaced from that copy only after it is complete and its row count matches.
    """
    t = Tables(root)
    history = read_history(spark, t.history_path)
    copy = materialize(cluster_by_time(history), "history-layout", ["event_month"])
    log.warning("history copy for the layout rewrite kept at %s", copy.inputFiles()[0].rsplit("/", 2)[0]
                if copy.inputFiles() else "(empty)")
    before, after = history.count(), copy.count()
    if before != after:
        raise RuntimeError(f"history copy has {after} rows, table has {before}; table kept")
    (cluster_by_time(copy).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_month").parquet(t.history_path))
    return read_history(spark, t.history_path)
