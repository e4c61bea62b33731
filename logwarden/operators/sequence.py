"""Ordered per-source scans of a time series, split by day.

A window partitioned by source alone puts a source's whole history into one
task, however hot the source is.  These helpers partition the window by
(source, day) instead and carry values across day boundaries through a small
table with one row per (source, day), whose own window per source holds one
row per day.  Every task therefore sees at most one day of one source.

The series must have one row per (key, order value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import new_workdir

DAY = "_day"
_UPTO = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


def with_day(df: DataFrame, order: str) -> DataFrame:
    """Adds the split column: the calendar day of ``order``."""
    return df.withColumn(DAY, F.to_date(order))


def _local(key: str, order: str) -> Window:
    return Window.partitionBy(key, DAY).orderBy(order)


def _days(key: str) -> Window:
    return Window.partitionBy(key).orderBy(DAY)


def previous_values(df: DataFrame, cols: list[str], key: str = "source",
                    order: str = "poll_time") -> DataFrame:
    """Adds ``_prev_<col>`` (the previous row's value, by ``order`` within ``key``) and
    ``_has_prev`` (whether a previous row exists)."""
    local = df
    for c in cols:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(_local(key, order)))
    local = local.withColumn("_first_of_day", F.lag(order).over(_local(key, order)).isNull())
    last = df.groupBy(key, DAY).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    carry = last.select(key, DAY, F.lag("_last").over(_days(key)).alias("_carry"))
    out = local.join(carry, [key, DAY], "left")
    first = F.col("_first_of_day")
    for c in cols:
        out = out.withColumn(f"_prev_{c}", F.when(first, F.col("_carry")[c])
                             .otherwise(F.col(f"_lp_{c}")))
    out = out.withColumn("_has_prev", ~first | F.col("_carry").isNotNull())
    return out.drop("_first_of_day", "_carry", *[f"_lp_{c}" for c in cols])


def running_counts(df: DataFrame, flag: str, key: str = "source",
                   order: str = "poll_time") -> DataFrame:
    """Adds, per ``key`` in ``order``: ``_idx`` (1-based position), ``_run`` (running count of
    rows where ``flag`` is true) and ``_since`` (rows since the last flagged row, 0 at it;
    NULL before the first one)."""
    w = _local(key, order).rowsBetween(*_UPTO)
    local = (df.withColumn("_lidx", F.row_number().over(_local(key, order)))
             .withColumn("_lrun", F.sum(F.col(flag).cast("long")).over(w))
             .withColumn("_lmark", F.max(F.when(F.col(flag), F.col("_lidx"))).over(w)))
    per_day = (local.groupBy(key, DAY)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(flag).cast("long")).alias("_k"),
                    F.max(F.when(F.col(flag), F.col("_lidx"))).alias("_m")))
    before = _days(key).rowsBetween(*_BEFORE)
    offsets = (per_day.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_koff", F.coalesce(F.sum("_k").over(before), F.lit(0)))
               .withColumn("_mark_before", F.max(F.col("_off") + F.col("_m")).over(before))
               .select(key, DAY, "_off", "_koff", "_mark_before"))
    out = local.join(offsets, [key, DAY])
    mark = F.coalesce(F.col("_off") + F.col("_lmark"), F.col("_mark_before"))
    return (out.withColumn("_idx", (F.col("_off") + F.col("_lidx")).cast("long"))
            .withColumn("_run", (F.col("_koff") + F.col("_lrun")).cast("long"))
            .withColumn("_since", (F.col("_idx") - mark).cast("long"))
            .drop("_lidx", "_lrun", "_lmark", "_off", "_koff", "_mark_before"))


def change_runs(df: DataFrame, col: str, key: str = "source", order: str = "poll_time") -> DataFrame:
    """Adds ``change`` (first row of the key, or ``col`` differs from the previous row, nulls
    equal), ``_idx`` (1-based position), ``_run`` (changes so far) and ``_since`` (rows since
    the last change, 0 at it), in one pass with one per-day carry table.

    Within a day everything but the day's first row is decided locally; the first
    row compares with the previous day's last value, which the per-day table
    carries together with the running offsets.
    """
    lw = _local(key, order)
    upto = lw.rowsBetween(*_UPTO)
    local = (df.withColumn("_lidx", F.row_number().over(lw))
             .withColumn("_lchg", F.when(F.col("_lidx") > 1,
                                         ~F.col(col).eqNullSafe(F.lag(col).over(lw)))))
    local = (local.withColumn("_lrun", F.sum(F.coalesce(F.col("_lchg"), F.lit(False)).cast("long"))
                              .over(upto))
             .withColumn("_lmark", F.max(F.when(F.col("_lchg"), F.col("_lidx"))).over(upto)))
    per_day = local.groupBy(key, DAY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("_lchg"), F.lit(False)).cast("long")).alias("_krest"),
        F.max(F.when(F.col("_lchg"), F.col("_lidx"))).alias("_mrest"),
        F.min_by(F.struct(F.col(col).alias("v")), F.col(order)).alias("_first"),
        F.max_by(F.struct(F.col(col).alias("v")), F.col(order)).alias("_last"))
    before = _days(key).rowsBetween(*_BEFORE)
    carry = (per_day.withColumn("_prev_last", F.lag("_last").over(_days(key)))
             .withColumn("_fchg", F.col("_prev_last").isNull()
                         | ~F.col("_first")["v"].eqNullSafe(F.col("_prev_last")["v"]))
             .withColumn("_k", F.col("_krest") + F.col("_fchg").cast("long"))
             .withColumn("_m", F.coalesce(F.col("_mrest"), F.when(F.col("_fchg"), F.lit(1))))
             .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("_koff", F.coalesce(F.sum("_k").over(before), F.lit(0)))
             .withColumn("_mark_before", F.max(F.col("_off") + F.col("_m")).over(before))
             .select(key, DAY, "_fchg", "_off", "_koff", "_mark_before"))
    out = local.join(carry, [key, DAY])
    first = F.col("_lidx") == 1
    mark_local = F.coalesce(F.col("_lmark"), F.when(F.col("_fchg"), F.lit(1)))
    mark = F.coalesce(F.col("_off") + mark_local, F.col("_mark_before"))
    return (out.withColumn("change", F.when(first, F.col("_fchg")).otherwise(F.col("_lchg")))
            .withColumn("_idx", (F.col("_off") + F.col("_lidx")).cast("long"))
            .withColumn("_run", (F.col("_koff") + F.col("_lrun") + F.col("_fchg").cast("long"))
                        .cast("long"))
            .withColumn("_since", (F.col("_idx") - mark).cast("long"))
            .drop("_lidx", "_lchg", "_lrun", "_lmark", "_fchg", "_off", "_koff", "_mark_before"))


def stage_series(df: DataFrame, label: str) -> DataFrame:
    """Writes a derived series to the shared folder once and reads it back.

    Several consumers (decisions, alerts, snapshots) read the marked poll series;
    staging it cuts the lineage so the split scans run once.  Without a shared
    folder the frame is returned as it is.
    """
    spark = df.sparkSession
    try:
        path = new_workdir(spark, label)
    except RuntimeError:
        return df
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
