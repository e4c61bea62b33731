"""Persons behind user names and logins, and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.audit import auth_events
from logwarden.sources.storage import materialize


def smallest_connected(links: DataFrame) -> DataFrame:
    """Every linked value ``a`` but a group's smallest, with that smallest one as ``b``.

    ``links`` holds pairs (a, b) with a > b. Every round hangs the values below ever
    smaller neighbours, until each group is a star around its smallest value. The
    number of rounds grows with the logarithm of a group's size, also for long
    chains. A value's neighbours are only ever reduced to their minimum, never gathered.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("_of")).agg(F.min("b").alias("_low"))

    links = materialize(links.select("a", "b").distinct(), "links")
    while True:
        nodes = links.selectExpr("a as node", "1 as up", "0 as down").union(links.selectExpr("b", "0", "1"))
        if nodes.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return links
        raised = (links.join(lowest(links), F.col("b") == F.col("_of"), "left")
                  .select("a", F.coalesce("_low", "b").alias("b")).distinct())
        met = raised.join(lowest(raised), F.col("a") == F.col("_of"))
        links = materialize(met.select("a", F.col("_low").alias("b"))
                            .union(met.where("b <> _low").select("b", "_low")).distinct(), "links")


def identity_groups(log: DataFrame) -> DataFrame:
    """One row for each user with a login: the person, and the person's numbers of users and logins.

    Users of any source are one person if they share a login, in any case of its letters,
    or are connected through a chain of users and logins. ``person`` is the smallest of
    these logins. The same user name in two sources alone proves nothing.
    """
    logins = materialize(auth_events(log).where("user_name <> ''")
                         .select("source", "user_name", F.lower("data").alias("login")).distinct(), "user-logins")
    first = logins.groupBy("source", "user_name").agg(F.min("login").alias("b"))
    links = logins.join(first, ["source", "user_name"]).where("login > b").select(F.col("login").alias("a"), "b")
    persons = logins.join(smallest_connected(links), F.col("login") == F.col("a"), "left").select(
        "source", "user_name", "login", F.coalesce("b", "login").alias("person"))
    users = persons.groupBy("source", "user_name").agg(F.min("person").alias("person"))
    sizes = (users.groupBy("person").agg(F.count(F.lit(1)).alias("users"))
             .join(persons.select("person", "login").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("logins")), "person"))
    return users.join(sizes, "person").select("source", "user_name", "person", "users", "logins")


def concurrent_sessions(log: DataFrame) -> DataFrame:
    """Per source and day: sessions open on it, the most open at one moment, and the first such moment.

    A session is open from its first to its last row, both included. Starts and ends are
    summed for each moment before the running count, so a day's window holds at most one
    row for each second, however many sessions there are.
    """
    spans = log.groupBy("source", "session").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    days = spans.select("source", "first", "last", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    opened = F.struct(F.greatest("first", F.col("day").cast("timestamp_ntz")).alias("time"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.when(F.to_date("last") == F.col("day"), F.struct(F.col("last").alias("time"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    moments = (days.select("source", "day", F.inline(F.array_compact(F.array(opened, closed))))
               .groupBy("source", "day", "time").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("source", "day").orderBy("time")
    ended = F.coalesce(F.sum("closed").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = moments.withColumn("open", F.sum("opened").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - ended)
    return counted.groupBy("source", "day").agg(
        F.sum("opened").alias("sessions"), F.max("open").alias("peak"),
        F.min_by("time", F.struct(-F.col("open"), F.col("time"))).alias("peak_time"))
