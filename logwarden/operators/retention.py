"""Retention: log rows expire by the segment they were loaded from, measured from the border.

Age is measured from each source's file border rather than the clock, so a
stalled feed stops expiring.  A row expires when its ``file_name`` sorts, as
text, before ``<border date - depth>230000.lgp``; its event time plays no
part.  With hourly segments the cutoff day's 23:00 segment survives; with
daily ones the whole cutoff day goes.

The cutoff table has one row per source; it reaches every log row through a
join that adaptive execution broadcasts, so the log itself is scanned once and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.config import CUTOFF_SUFFIX
from logwarden.functions.names import retention_cutoff
from logwarden.operators.segments import file_border
from logwarden.schema import EVENT_LOG_COLUMNS
from logwarden.sources.storage import bounded_broadcast


def retention_cutoffs(log: DataFrame, depth_days: int = 20) -> DataFrame:
    """Per source with a border: the border file and the cutoff segment name.

    Works on the log itself or on any pre-aggregate of it that keeps ``source`` and
    ``file_name`` (such as ``segment_row_counts``).
    """
    return (file_border(log).filter(F.col("border_time").isNotNull())
            .select("source", "border_file",
                    retention_cutoff("border_time", depth_days).alias("cutoff")))


def segment_row_counts(log: DataFrame) -> DataFrame:
    """Rows per (source, file_name[, event_date]): everything retention needs, in one narrow scan.

    Retention decides by segment name only, so the border, the cutoffs, the rows
    deleted per source and the damage per partition all follow from this table,
    which has about one row per loaded segment.
    """
    keys = ["source", "file_name"] + (["event_date"] if "event_date" in log.columns else [])
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def _with_cutoff(log: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Attaches each row's source cutoff; the cutoff table (one row per source) is size-checked."""
    cut = bounded_broadcast(cutoffs.select("source", F.col("cutoff").alias("_cutoff")),
                            "retention-cutoffs")
    return log.join(cut, "source", "left")


def expired_flag() -> Column:
    """True for rows whose segment name sorts before their source's cutoff."""
    return F.coalesce(F.col("file_name") < F.col("_cutoff"), F.lit(False))


def expired_rows(log: DataFrame, depth_days: int = 20, cutoffs: DataFrame | None = None) -> DataFrame:
    """Log rows retention would delete, all columns, repeats kept."""
    cutoffs = retention_cutoffs(log, depth_days) if cutoffs is None else cutoffs
    out = _with_cutoff(log, cutoffs).filter(expired_flag())
    return out.select(*[c for c in log.columns])


def retention_survivors(log: DataFrame, depth_days: int = 20,
                        cutoffs: DataFrame | None = None) -> DataFrame:
    """The log after retention: rows of sources without a border, or not before the cutoff."""
    cutoffs = retention_cutoffs(log, depth_days) if cutoffs is None else cutoffs
    out = _with_cutoff(log, cutoffs).filter(~expired_flag())
    return out.select(*[c for c in log.columns])


def apply_retention(log: DataFrame, depth_days: int = 20) -> DataFrame:
    """Pure form of the retention delete: the surviving rows."""
    return retention_survivors(log, depth_days)


def retention_preview(log: DataFrame, depth_days: int = 20) -> DataFrame:
    """Per source and event day: all rows and the rows retention would delete."""
    flagged = _with_cutoff(log, retention_cutoffs(log, depth_days))
    return (flagged.groupBy("source", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(expired_flag(), 1)).alias("expired")))


def retention_counts(log: DataFrame, depth_days: int = 20,
                     cutoffs: DataFrame | None = None,
                     segment_counts: DataFrame | None = None) -> DataFrame:
    """Per source of the log: rows before, deleted and after retention."""
    segs = segment_row_counts(log) if segment_counts is None else segment_counts
    cutoffs = retention_cutoffs(segs, depth_days) if cutoffs is None else cutoffs
    flagged = _with_cutoff(segs, cutoffs)
    return (flagged.groupBy("source")
            .agg(F.sum("rows").alias("rows_before"),
                 F.sum(F.when(expired_flag(), F.col("rows")).otherwise(F.lit(0))).alias("rows_deleted"))
            .select("source", F.col("rows_before").cast("bigint"),
                    F.col("rows_deleted").cast("bigint"),
                    (F.col("rows_before") - F.col("rows_deleted")).cast("bigint").alias("rows_after")))


__all__ = ["EVENT_LOG_COLUMNS", "apply_retention", "expired_rows", "retention_counts",
           "retention_cutoffs", "retention_preview", "retention_survivors"]


def retention_forecast(log: DataFrame, depth_days: int = 20, days: int = 7) -> DataFrame:
    """Per source and day ahead: rows retention deletes on that day if the border moves daily.

    Day 0 is what the current cutoff already expires; day ``k`` (1 to ``days``)
    adds the rows whose segment name sorts before the cutoff ``k`` days later but
    not before the one of day ``k - 1``, so each row is counted once, on the day
    it goes.  Computed from the per-segment row counts, one narrow scan of the log.
    """
    segs = segment_row_counts(log).groupBy("source", "file_name").agg(F.sum("rows").alias("rows"))
    border = file_border(segs).filter(F.col("border_time").isNotNull())
    base = F.date_sub(F.to_date("border_time"), depth_days)

    def cutoff_after(k: Column) -> Column:
        return F.concat(F.date_format(F.date_add(base, k), "yyyyMMdd"), F.lit(CUTOFF_SUFFIX))

    k = F.col("day_ahead")
    cut = (border.select("source", "border_time",
                         F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_ahead"))
           .select("source", "day_ahead", cutoff_after(k).alias("_hi"),
                   F.when(k == 0, F.lit("")).otherwise(cutoff_after(k - 1)).alias("_lo")))
    cut = bounded_broadcast(cut, "retention-forecast")
    hit = segs.join(cut, "source").filter((F.col("file_name") >= F.col("_lo"))
                                          & (F.col("file_name") < F.col("_hi")))
    return (hit.groupBy("source", "day_ahead").agg(F.sum("rows").cast("bigint").alias("rows"))
            .select("source", F.col("day_ahead").cast("int"), "rows"))
