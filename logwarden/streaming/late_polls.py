"""Polls that reached the monitor only after a later poll of the same source.

The monitor's decisions follow the order of polls, so a poll that is delivered
late has been passed over.  The deliveries are read as a stream.  What has been
seen is kept in two tables: every poll with its first delivery, and the greatest
poll time of every delivery.  Each micro-batch is compared with them by joins, so
no task holds all polls of a source.  All tables are written by batch, so a batch
that is run again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.times import seconds_between
from logwarden.schema import POLL_DELIVERIES_SCHEMA
from logwarden.sources.storage import materialize, path_exists
from logwarden.sources.tables import read_stream
from logwarden.streaming.sinks import write_batch

SEEN_SCHEMA = "source string, poll_time timestamp_ntz, delivered_at timestamp_ntz"
LATE_SCHEMA = SEEN_SCHEMA + ", behind_s bigint"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote to a table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def late_polls_of(new: DataFrame, seen: DataFrame, tops: DataFrame) -> DataFrame:
    """The late ones among polls not seen before.

    ``new`` and ``seen`` hold (source, poll_time, delivered_at) of first deliveries, ``tops``
    the greatest poll_time of every delivery so far, those of ``new`` included.
    """
    before = Window.partitionBy("source").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    reached = (tops.groupBy("source", "delivered_at").agg(F.max("poll_time").alias("_top"))
               .select("source", "delivered_at", F.max("_top").over(before).alias("_reached")))
    unseen = new.join(seen.select("source", "poll_time"), ["source", "poll_time"], "left_anti")
    return (unseen.join(reached, ["source", "delivered_at"]).where(F.col("_reached") > F.col("poll_time"))
            .select("source", "poll_time", "delivered_at", seconds_between("poll_time", "_reached").alias("behind_s")))


def start_late_polls(spark: SparkSession, deliveries_path: str, out_dir: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Starts the stream; writes ``late_polls``, ``seen`` and ``tops`` below ``out_dir``.

    Deliveries must arrive in the order of ``delivered_at``; one may be split over files and batches.
    """
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    polls = read_stream(spark, POLL_DELIVERIES_SCHEMA, deliveries_path, **options).select("source", "poll_time", "delivered_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.groupBy("source", "poll_time").agg(F.min("delivered_at").alias("delivered_at")), "poll-deliveries")
        tops = materialize(batch.groupBy("source", "delivered_at").agg(F.max("poll_time").alias("poll_time"))
                           .select("source", "poll_time", "delivered_at"), "delivery-tops")
        seen = _earlier(spark, f"{out_dir}/seen", SEEN_SCHEMA, batch_id)
        so_far = _earlier(spark, f"{out_dir}/tops", SEEN_SCHEMA, batch_id).unionByName(tops)
        write_batch(late_polls_of(new, seen, so_far), f"{out_dir}/late_polls", batch_id)
        write_batch(tops, f"{out_dir}/tops", batch_id)
        write_batch(new, f"{out_dir}/seen", batch_id)

    writer = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_polls(spark: SparkSession, deliveries_path: str, out_dir: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over all available deliveries and returns the table of late polls."""
    start_late_polls(spark, deliveries_path, out_dir, checkpoint, True, max_files_per_trigger).awaitTermination()
    path = f"{out_dir}/late_polls"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(f"{LATE_SCHEMA}, batch_id bigint").parquet(path).drop("batch_id")
