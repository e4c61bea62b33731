"""Deletion jobs on the stored event log: retention, user-written purge rules and repeated rows.

All rewrite only the ``event_date`` partitions that hold deleted rows (see
``sources.storage.delete_rows``) and return per-source counts taken before the
rewrite.  Running one twice deletes nothing the second time: retention
keeps the border segment, so the cutoff does not move, and purged rows are
gone.  Each run first completes a change that an earlier one left half done.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import purge, retention
from logwarden.operators.activity import split_possible_copies
from logwarden.plans.layout import Tables, resolve_as_of
from logwarden.schema import EVENT_LOG_COLUMNS
from logwarden.sources.ingest import LAYOUT, settle
from logwarden.sources.journal import replace_partitions
from logwarden.sources.storage import bounded_broadcast, delete_rows, materialize
from logwarden.sources.tables import read_event_log

log = logging.getLogger(__name__)


def retention_cleanup(spark: SparkSession, root: str, depth_days: int = 20,
                      sources: list[str] | None = None) -> DataFrame:
    """Deletes log rows of segments older than the depth, measured from each source's border.

    One narrow scan (source, file name, partition) yields the row count per segment
    and partition; borders, cutoffs, per-source counts and damaged partitions all
    come from it.  Only the damaged partitions are then read in full and rewritten.
    """
    t = Tables(root)
    settle(spark, t.event_log_path)
    table = read_event_log(spark, t.event_log_path, keep_extra=True)
    segs = materialize(retention.segment_row_counts(table), "retention-segments")
    cutoffs = retention.retention_cutoffs(segs, depth_days)
    if sources is not None:
        cutoffs = cutoffs.filter(F.col("source").isin(list(sources)))
    counts = retention.retention_counts(table, depth_days, cutoffs, segs)
    cut = bounded_broadcast(cutoffs.select("source", F.col("cutoff").alias("_cutoff")), "retention-cutoffs")
    per_part = (segs.join(cut, "source", "left").groupBy("event_date")
                .agg(F.sum("rows").alias("rows"),
                     F.sum(F.when(retention.expired_flag(), F.col("rows")).otherwise(0)).alias("gone"))
                .filter(F.col("gone") > 0).collect())
    whole = sorted(r["event_date"] for r in per_part if r["gone"] == r["rows"])
    partly = sorted(r["event_date"] for r in per_part if r["gone"] < r["rows"])
    flagged = table.join(cut, "source", "left")
    delete_rows(spark, flagged.select(*table.columns, "_cutoff"), t.event_log_path, "event_date",
                retention.expired_flag(), "retention", keep_columns=table.columns,
                damaged=(whole, partly))
    return counts


def purge_rule_cleanup(spark: SparkSession, root: str, as_of: datetime | None = None,
                       rules: list[purge.Rule] | None = None,
                       sources: list[str] | None = None) -> DataFrame:
    """Deletes the purge window's rows that match an enabled valid rule; invalid rules are reported."""
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    settle(spark, t.event_log_path)
    table = read_event_log(spark, t.event_log_path, keep_extra=True)
    rules = purge.load_rules(spark, t.purge_rules(spark)) if rules is None else rules
    rules = purge.without_failing(table, rules, as_of)
    for r in rules:
        if r.enabled and not r.valid:
            log.warning("purge rule %s skipped: %s", r.rule_id, r.error)
    counts = materialize(purge.purge_counts(table, rules, as_of, sources), "purge-counts")
    lo, hi = purge.purge_bounds(as_of)
    scope = table.filter((F.col("event_date") >= F.lit(lo.date()))
                         & (F.col("event_date") < F.lit(hi.date())))
    delete_rows(spark, scope, t.event_log_path, "event_date",
                purge.match_condition(rules, as_of, sources), "purge")
    return counts


def duplicate_row_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Keeps one row of each set of log rows that are equal in all fixed columns, nulls included.

    Reloaded segments leave such copies.  They share their event time and so their
    partition; partitions without copies keep their files.  Only rows that may have copies
    are shuffled; the others are written back in the order they have.  Returns the rows of
    every source before, deleted and after.
    """
    t = Tables(root)
    settle(spark, t.event_log_path)
    table = read_event_log(spark, t.event_log_path, keep_extra=True)
    possible, single = split_possible_copies(table)
    copies = (possible.groupBy(*EVENT_LOG_COLUMNS, "event_date").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .groupBy("source", "event_date").agg(F.sum(F.col("n") - 1).alias("surplus")))
    copies = materialize(copies, "surplus-copies")
    counts = (table.groupBy("source").agg(F.count(F.lit(1)).alias("rows_before"))
              .join(copies.groupBy("source").agg(F.sum("surplus").alias("_surplus")), "source", "left")
              .withColumn("rows_deleted", F.coalesce("_surplus", F.lit(0)).cast("long"))
              .select("source", "rows_before", "rows_deleted", (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after")))
    counts = materialize(counts, "copy-counts")
    days = [r["event_date"] for r in copies.select("event_date").distinct().collect()]  # one row for each day
    if days:
        of_days = F.col("event_date").isin(days)
        firsts = possible.where(of_days).dropDuplicates(EVENT_LOG_COLUMNS).repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT)
        replace_partitions(single.where(of_days).union(firsts), t.event_log_path, "event_date", "without-copies")
    return counts
