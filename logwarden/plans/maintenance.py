"""The maintenance cycle: archive loaded segments, audit, then retention and purge.

Steps run in this order, each as its own job, and the cycle reports rows per
source and step.  A failed audit stops the cycle before any deletion; a depth
of zero turns off the audit, retention and purge (archiving still runs).
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.config import Policy
from logwarden.operators import monitor, purge
from logwarden.plans import archiving, audit_jobs, cleanup
from logwarden.plans.layout import Tables, resolve_as_of
from logwarden.sources.storage import materialize

log = logging.getLogger(__name__)

STEPS = ("archive", "audit", "retention", "purge")


class AuditFailed(RuntimeError):
    """The audit step failed; no deletion was made."""


def maintenance_cycle(spark: SparkSession, root: str, archive_dir: str,
                      as_of: datetime | None = None, depth_days: int = 20,
                      offset_s: int = 0, remove_archived: bool = True,
                      rollover: bool = False, policy: Policy | None = None,
                      sources: list[str] | None = None, settled: Collection[str] = ()) -> DataFrame:
    """Runs one maintenance pass over every source; returns (source, step, rows).

    With ``rollover`` the archive step takes every segment older than the newest
    file on disk of lagging sources (removing only fully loaded ones) instead of
    the sealed segments; retention still measures from the loaded border.
    A ``policy`` supplies the clock, offset, depth and purge rules at once (its
    rules replace the rules table).  With ``sources`` only those sources are
    archived, audited and cleaned; the others report zero rows.  ``settled`` names those
    of ``sources`` that an earlier cycle archived and applied retention to since the last load:
    both depend on the loaded border alone, would find nothing, and are left out.
    """
    t = Tables(root)
    rules = None
    if policy is not None:
        as_of, offset_s, depth_days = policy.as_of, policy.offset_s, policy.depth_days
        rules = purge.rules_from_text(spark, list(policy.rules))
    as_of = resolve_as_of(spark, as_of)
    log_sources = materialize(t.event_log(spark).select("source").distinct(), "cycle-sources")
    fresh = None if sources is None else [s for s in sources if s not in settled]
    parts = [spark.createDataFrame([], "source string, step string, rows bigint")]
    if fresh is None or fresh:
        archive = archiving.rollover_archiving if rollover else archiving.segment_archiving
        archived = archive(spark, root, archive_dir, remove=remove_archived, sources=fresh)
        parts.append(archived.filter(F.col("status") == F.lit("ok")).groupBy("source")
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("step", F.lit("archive")))
    if depth_days > 0:
        try:
            appended = audit_jobs.daily_change_audit(spark, root, as_of, offset_s, sources)
        except Exception as exc:
            raise AuditFailed(f"audit failed, no deletion made: {exc}") from exc
        parts.append(appended.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("step", F.lit("audit")))
        if fresh is None or fresh:
            kept = cleanup.retention_cleanup(spark, root, depth_days, fresh)
            parts.append(kept.select("source", F.col("rows_deleted").alias("rows"),
                                     F.lit("retention").alias("step")))
        purged = cleanup.purge_rule_cleanup(spark, root, as_of, rules, sources)
        parts.append(purged.select("source", F.col("rows_deleted").alias("rows"),
                                   F.lit("purge").alias("step")))
    counted = parts[0].select("source", "step", "rows")
    for p in parts[1:]:
        counted = counted.unionByName(p.select("source", "step", "rows"))
    grid = log_sources.withColumn("step", F.explode(F.array(*[F.lit(s) for s in STEPS])))
    return (grid.join(counted, ["source", "step"], "left")
            .select("source", "step", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def rollover_maintenance(spark: SparkSession, root: str, archive_dir: str, as_of: datetime | None = None,
                         depth_days: int = 20, offset_s: int = 0) -> DataFrame:
    """One maintenance pass for every source that the monitor rolls over to its newest file.

    Archives every segment older than the newest file (removing only fully loaded
    ones), then audits, and only after the audit applies retention and purge rules.
    All such sources share one pass, so the number of jobs does not grow with them.
    Returns (source, step, rows) for these sources; the others stay as they are.
    """
    t = Tables(root)
    rolled = (monitor.rollover_decisions(t.polls(spark)).where("decision = 'rollover'").select("source").distinct()
              .join(t.event_log(spark).select("source").distinct(), "source", "left_semi"))
    sources = sorted(r["source"] for r in rolled.collect())  # one row for each source
    if not sources:
        return spark.createDataFrame([], "source string, step string, rows bigint")
    done = maintenance_cycle(spark, root, archive_dir, as_of, depth_days, offset_s, rollover=True, sources=sources)
    return done.where(F.col("source").isin(sources))
