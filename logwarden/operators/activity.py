"""Activity reports over the event log and the audit history.

These are the questions an operator asks of the log between maintenance
passes: how much arrives, who changes what, which logins a user has, which
rows were reloaded twice and which rows sit in the wrong segment.

Exact repeats (reloaded records) are removed only where a report counts
distinct rows, and only after the rows are narrowed to what the report needs,
so the full-row shuffle covers the smallest possible input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.config import AUTH_EVENT, CHANGE_EVENT
from logwarden.functions.names import segment_time
from logwarden.functions.times import date_lit, not_empty, seconds_between
from logwarden.schema import EVENT_LOG_COLUMNS, HISTORY_COLUMNS
from logwarden.sources.storage import BROADCAST_LIMIT_BYTES, bounded_broadcast


def _distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).dropDuplicates()


def change_activity_daily(log: DataFrame, event: str = CHANGE_EVENT) -> DataFrame:
    """Per source, day and user: distinct change rows and distinct changed objects."""
    changes = _distinct_rows(log.filter(F.col("event") == F.lit(event)), EVENT_LOG_COLUMNS)
    obj = F.when(not_empty("data_presentation"), F.col("data_presentation"))
    return (changes.groupBy("source", F.to_date("event_time").alias("event_date"), "user_name")
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct(obj).alias("objects")))


def daily_event_volume(log: DataFrame) -> DataFrame:
    """Per source, day and exact event name: rows (repeats counted) and distinct users."""
    return (log.groupBy("source", F.to_date("event_time").alias("event_date"), "event")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_name").alias("users")))


def daily_distinct_users_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and day, the approximate number of distinct users (HyperLogLog++)."""
    return (log.groupBy("source", F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_name", rsd).alias("users")))


def session_summary(log: DataFrame, event: str = CHANGE_EVENT) -> DataFrame:
    """Per source and session: span, distinct rows, distinct users and change rows."""
    rows = _distinct_rows(log, EVENT_LOG_COLUMNS)
    return (rows.groupBy("source", "session")
            .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("user_name").alias("users"),
                 F.count(F.when(F.col("event") == F.lit(event), 1)).alias("changes")))


def identity_timeline(log: DataFrame, event: str = AUTH_EVENT) -> DataFrame:
    """Per source, user and login identity: first and last use and distinct login rows."""
    logins = _distinct_rows(log.filter((F.col("event") == F.lit(event)) & not_empty("data")),
                            EVENT_LOG_COLUMNS)
    return (logins.groupBy("source", "user_name", F.col("data").alias("identity"))
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("logins")))


def identity_conflicts(log: DataFrame, event: str = AUTH_EVENT) -> DataFrame:
    """Users with two or more distinct login identities, with the sorted list of logins.

    The list is built per user after a distinct, so it holds one entry per identity
    of that user, never one per login row.
    """
    ids = (log.filter((F.col("event") == F.lit(event)) & not_empty("data"))
           .select("source", "user_name", "data").dropDuplicates())
    return (ids.groupBy("source", "user_name")
            .agg(F.count(F.lit(1)).alias("identities"),
                 F.sort_array(F.collect_list("data")).alias("logins"))
            .filter(F.col("identities") >= 2))


def split_possible_copies(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose hash over the fixed columns occurs again, all other rows).

    Every copy is among the first, with few other rows, so exact comparisons of whole
    rows need only these. Only hashes are counted over the whole log.
    """
    hashed = log.withColumn("_hash", F.xxhash64(*EVENT_LOG_COLUMNS))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    again = bounded_broadcast(again, "repeated-hashes", 2 * BROADCAST_LIMIT_BYTES)
    return (hashed.join(again, "_hash", "left_semi").select(*log.columns),
            hashed.join(again, "_hash", "left_anti").select(*log.columns))


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Groups of rows equal in all columns (nulls equal) stored two or more times."""
    possible, _ = split_possible_copies(log)
    return (possible.groupBy(*EVENT_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("id", "source", "event_time", "file_name", "copies"))


def late_log_rows(log: DataFrame) -> DataFrame:
    """Rows whose event time lies outside the period of the segment they were loaded from.

    A segment's period runs from its time to the next greater segment time of the
    same source.  The periods come from the distinct segment names per source, a
    table with one row per segment, and are joined back on (source, file_name).
    """
    segs = (log.select("source", "file_name").distinct()
            .withColumn("seg_time", segment_time("file_name"))
            .filter(F.col("seg_time").isNotNull()))
    times = segs.select("source", "seg_time").distinct()
    w = Window.partitionBy("source").orderBy("seg_time")
    periods = times.withColumn("seg_end", F.lead("seg_time").over(w))
    seg_periods = bounded_broadcast(segs.join(periods, ["source", "seg_time"]), "segment-periods")
    rows = log.select("source", "id", "event_time", "file_name").join(
        seg_periods, ["source", "file_name"])
    before = F.col("event_time") < F.col("seg_time")
    after = F.col("seg_end").isNotNull() & (F.col("event_time") >= F.col("seg_end"))
    return (rows.filter(before | after)
            .select("source", "id", "event_time", "file_name",
                    F.when(before, F.lit("before")).otherwise(F.lit("after")).alias("direction"),
                    F.when(before, seconds_between("event_time", "seg_time"))
                    .otherwise(seconds_between("seg_end", "event_time")).alias("offset_s")))


def object_change_trail(history: DataFrame) -> DataFrame:
    """Per source and audited object: changes, users, first/last change and the last user.

    The last user is the one with the latest change; ties go to the smallest name.
    It is found with a per-(object, user) pre-aggregate, so no group is ever
    collected.
    """
    rows = _distinct_rows(history, HISTORY_COLUMNS)
    per_user = (rows.groupBy("source", "data_presentation", "user_name")
                .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_t"),
                     F.max("event_time").alias("last_t")))
    newest_first = F.struct(F.lit(0) - F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("last_t")),
        F.col("user_name"))
    return (per_user.groupBy("source", "data_presentation")
            .agg(F.sum("n").alias("changes"), F.count(F.lit(1)).alias("users"),
                 F.min("first_t").alias("first_time"), F.max("last_t").alias("last_time"),
                 F.min_by(F.col("user_name"), newest_first).alias("last_user")))


def identity_change_activity(history: DataFrame) -> DataFrame:
    """Per source and login identity of the history: distinct changes, users, last change."""
    rows = _distinct_rows(history, HISTORY_COLUMNS)
    return (rows.groupBy("source", "user_ad")
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("user_name").alias("users"),
                 F.max("event_time").alias("last_time")))


def history_missing_days(log: DataFrame, history: DataFrame, until: datetime,
                         event: str = CHANGE_EVENT) -> DataFrame:
    """(source, day) up to ``until`` with auditable log rows but no history row at all."""
    auditable = (log.filter((F.col("event") == F.lit(event)) & not_empty("data_presentation"))
                 .withColumn("day", F.to_date("event_time"))
                 .filter(F.col("day") <= date_lit(until))
                 .groupBy("source", "day").agg(F.count(F.lit(1)).alias("changes")))
    covered = history.select("source", F.to_date("event_time").alias("day")).distinct()
    return auditable.join(covered, ["source", "day"], "left_anti")


def audit_coverage_daily(log: DataFrame, history: DataFrame, until: datetime,
                         event: str = CHANGE_EVENT) -> DataFrame:
    """Per source and day up to ``until``: auditable changes, how many the history holds, status.

    A change is identified by (source, id, event_time).  Because one history row
    closes a whole day, changes loaded after the day's audit are never copied;
    this report finds such partly audited days as well as missing ones.  The
    log's changes and the history's keys meet in one shuffle join on the change
    key, which spreads evenly whatever the source or user.
    """
    changes = (log.filter((F.col("event") == F.lit(event)) & not_empty("data_presentation"))
               .withColumn("day", F.to_date("event_time"))
               .filter(F.col("day") <= date_lit(until))
               .select("source", "id", "event_time", "day").distinct())
    audited = history.select("source", "id", "event_time").distinct().withColumn("_held", F.lit(1))
    marked = changes.join(audited, ["source", "id", "event_time"], "left")
    counts = (marked.groupBy("source", "day")
              .agg(F.count(F.lit(1)).alias("changes"), F.count("_held").alias("audited")))
    status = (F.when(F.col("audited") == F.col("changes"), F.lit("complete"))
              .when(F.col("audited") == 0, F.lit("missing")).otherwise(F.lit("partial")))
    return counts.select("source", "day", "changes", "audited",
                         (F.col("changes") - F.col("audited")).alias("unaudited"),
                         status.alias("status"))
