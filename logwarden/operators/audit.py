"""Daily change audit: who changed what on the audited day, under which login identity.

The audit copies the audited day's data-change events to the history table,
each paired with the login identities its user authenticated with over that
day and the day before.  A user with several identities yields one row per
identity; a user with none yields one row with an empty identity.

Plan shape: both inputs are range-filtered scans of the log (pushed to
Parquet), the identity side is reduced with a distinct (partial aggregation
before its shuffle), and the left join is left to adaptive execution, which
broadcasts the identity side only when its measured size is small and
otherwise splits skewed user keys of the change side.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.config import AUTH_EVENT, CHANGE_EVENT
from logwarden.functions.times import audit_day, date_lit, month_key, not_empty, today
from logwarden.schema import HISTORY_COLUMNS
from logwarden.sources.storage import bounded_broadcast
from logwarden.sources.tables import day_filter, history_day

AUDIT_COLUMNS = ["id", "event_time", "user_name", "user_ad", "computer", "application",
                 "connection", "event", "metadata", "data_presentation", "session", "source"]


def previous_day(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """Rows of the audited day, 00:00:00 included and the next 00:00:00 excluded."""
    day = audit_day(as_of, offset_s)
    return day_filter(log, day, day + timedelta(days=1))


def identity_lookback(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """Rows of the audited day and the day before."""
    day = audit_day(as_of, offset_s)
    return day_filter(log, day - timedelta(days=1), day + timedelta(days=1))


def purge_window(log: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the day before ``as_of``, both bounds open, without any offset."""
    end = today(as_of)
    return day_filter(log, end - timedelta(days=1), end, strict=True)


def change_events(log: DataFrame, event: str = CHANGE_EVENT) -> DataFrame:
    """Data-change rows that name a changed object."""
    return log.filter((F.col("event") == F.lit(event)) & not_empty("data_presentation"))


def auth_events(log: DataFrame, event: str = AUTH_EVENT) -> DataFrame:
    """Authentication rows that carry a login identity."""
    return log.filter((F.col("event") == F.lit(event)) & not_empty("data"))


def changes_yesterday(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """The audited day's data changes, every column, repeats kept."""
    return change_events(previous_day(log, as_of, offset_s))


def user_identities(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """Distinct (source, user, login identity) seen authenticating over the lookback."""
    auth = auth_events(identity_lookback(log, as_of, offset_s))
    return (auth.select("source", "user_name", F.col("data").alias("user_ad"))
            .dropDuplicates(["source", "user_name", "user_ad"]))


def enrich_identity(changes: DataFrame, identities: DataFrame) -> DataFrame:
    """Left-joins changes to identities on (source, user); no identity gives ``''``."""
    ids = bounded_broadcast(
        identities.select("source", "user_name", F.col("user_ad").alias("_identity")), "identities")
    joined = changes.join(ids, ["source", "user_name"], "left")
    return joined.withColumn("user_ad", F.coalesce(F.col("_identity"), F.lit("")))


def audit_projection(df: DataFrame) -> DataFrame:
    """The audit's columns in history order (without the partition key)."""
    return df.select(*AUDIT_COLUMNS)


def changes_with_identity(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """The audited day's changes paired with login identities, ignoring the history."""
    changes = changes_yesterday(log, as_of, offset_s)
    return audit_projection(enrich_identity(changes, user_identities(log, as_of, offset_s)))


def audited_sources(history: DataFrame, day: datetime) -> DataFrame:
    """Sources for which the history already holds rows of ``day``."""
    return history_day(history, day).select("source").distinct()


def snapshot_gate(rows: DataFrame, history: DataFrame, day: datetime) -> DataFrame:
    """Lets a source's rows through only when history has nothing of that source for ``day``."""
    return rows.join(bounded_broadcast(audited_sources(history, day), "audited-sources"), "source",
                     "left_anti")


def audit_snapshot(log: DataFrame, history: DataFrame, as_of: datetime,
                   offset_s: int = 0) -> DataFrame:
    """Rows the daily audit appends: gated, identity-enriched changes with ``event_month``."""
    day = audit_day(as_of, offset_s)
    open_changes = snapshot_gate(changes_yesterday(log, as_of, offset_s), history, day)
    rows = audit_projection(enrich_identity(open_changes, user_identities(log, as_of, offset_s)))
    return rows.withColumn("event_month", month_key("event_time")).select(*HISTORY_COLUMNS)


def audit_gate(log: DataFrame, history: DataFrame, as_of: datetime,
               offset_s: int = 0) -> DataFrame:
    """Per source of the log: whether the audited day is still open (history has nothing)."""
    day = audit_day(as_of, offset_s)
    closed = audited_sources(history, day).withColumn("_closed", F.lit(True))
    return (log.select("source").distinct()
            .join(closed, "source", "left")
            .select("source", date_lit(day).alias("day"),
                    F.col("_closed").isNull().alias("open")))


def day_probe(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """Per source with any row on the audited day, that day's date."""
    day = audit_day(as_of, offset_s)
    return (previous_day(log, as_of, offset_s).select("source").distinct()
            .select("source", date_lit(day).alias("day")))


def unidentified_changes(log: DataFrame, as_of: datetime, offset_s: int = 0) -> DataFrame:
    """Per (source, user) with audited-day changes but no login identity: the change count."""
    changes = changes_yesterday(log, as_of, offset_s)
    ids = bounded_broadcast(user_identities(log, as_of, offset_s).select("source", "user_name")
                            .distinct(), "identity-users")
    return (changes.join(ids, ["source", "user_name"], "left_anti")
            .groupBy("source", "user_name").agg(F.count(F.lit(1)).alias("changes")))


def top_change_users(log: DataFrame, as_of: datetime, offset_s: int = 0,
                     k: int = 10) -> DataFrame:
    """Per source, the ``k`` users with the most audited-day changes (ties by name).

    The ranking filter lets Spark keep only the top ``k`` per source within each
    task before the shuffle, so a source's window receives at most ``k`` rows per
    task, however many users it has.
    """
    counts = (changes_yesterday(log, as_of, offset_s)
              .groupBy("source", "user_name").agg(F.count(F.lit(1)).alias("changes")))
    w = Window.partitionBy("source").orderBy(F.col("changes").desc(), F.col("user_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("source", "rank", "user_name", "changes"))
