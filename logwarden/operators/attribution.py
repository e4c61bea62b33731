"""Ties each data change to the one login that its user made last before it.

This is an as-of join: by time, not by equality.  A service user can own a tenth
of all rows, so a user's rows never meet in one task.  They are dealt by
(source, user, hour).  The last login of every such hour is carried into the
user's following hours by a small table with one row for each hour, and a running
maximum within the hour finds the latest login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.audit import auth_events, change_events

BUCKET = ["source", "user_name", "_hour"]


def change_attribution(log: DataFrame) -> DataFrame:
    """One row for each change of the log, with the login that its user made last before it.

    A login counts if it has the change's source and user, is not after the change and
    not before the start of the preceding day.  Of several in the latest second the one
    with the greatest id, then the greatest login text, is taken.  Without a login
    ``user_ad`` is empty and ``login_time`` null.  Repeated changes repeat.
    """
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz")
    login = F.struct(F.col("event_time").alias("time"), "id", F.col("data").alias("name"))
    none = F.lit(None).cast("string")
    changes = change_events(log).select("source", "user_name", "event_time", hour.alias("_hour"), F.lit(True).alias("_change"),
                                        "id", "data_presentation", F.when(F.lit(False), login).alias("_login"))
    logins = auth_events(log).groupBy("source", "user_name", "event_time", hour.alias("_hour")).agg(F.max(login).alias("_login"))

    hours = (changes.groupBy(*BUCKET).agg(F.max("_login").alias("_login"))
             .unionByName(logins.groupBy(*BUCKET).agg(F.max("_login").alias("_login")))
             .groupBy(*BUCKET).agg(F.max("_login").alias("_login")))
    before = Window.partitionBy("source", "user_name").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*BUCKET, F.col("_hour").alias("event_time"), F.max("_login").over(before).alias("_login"))

    known = logins.unionByName(carried.where("_login is not null")).select(
        "source", "user_name", "event_time", "_hour", F.lit(False).alias("_change"), F.lit(None).cast("long").alias("id"),
        none.alias("data_presentation"), "_login")
    so_far = Window.partitionBy(*BUCKET).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = changes.unionByName(known).withColumn("_login", F.max("_login").over(so_far)).where("_change")
    recent = F.col("_login.time") >= F.date_sub(F.to_date("event_time"), 1).cast("timestamp_ntz")
    return latest.select("source", "id", "event_time", "user_name", "data_presentation",
                         F.coalesce(F.when(recent, F.col("_login.name")), F.lit("")).alias("user_ad"),
                         F.when(recent, F.col("_login.time")).alias("login_time"))
