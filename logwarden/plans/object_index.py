"""A stored index of changed objects: which archives hold an object's changes.

Retention deletes log rows, while the archives of their segments stay. The index
outlives the rows, so an object's old changes can be found and restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.names import segment_names, segment_time
from logwarden.functions.times import month_key
from logwarden.operators.audit import change_events
from logwarden.operators.segments import file_border
from logwarden.plans.layout import Tables
from logwarden.schema import EVENT_LOG_COLUMNS
from logwarden.sources.journal import finish_changes, replace_partitions
from logwarden.sources.storage import materialize, path_exists

KEY = ["source", "data_presentation", "segment"]
COLUMNS = [*KEY, "archive_name", "changes", "first_time", "last_time"]
SCHEMA = ("source string, data_presentation string, segment string, archive_name string, changes long, "
          "first_time timestamp_ntz, last_time timestamp_ntz, segment_month int")


def archived_changes(log: DataFrame) -> DataFrame:
    """Per source, changed object and segment before the source's border: its archive and its distinct changes."""
    border = file_border(log).select("source", "border_time")
    changes = change_events(log).where(F.col("file_name").endswith("lgp")).select(*EVENT_LOG_COLUMNS).distinct()
    entries = changes.groupBy("source", "data_presentation", F.col("file_name").alias("segment")).agg(
        F.count(F.lit(1)).alias("changes"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    return (entries.withColumn("_time", segment_time("segment")).join(border, "source").where("_time < border_time")
            .withColumn("archive_name", segment_names("source", "segment")["archive_name"])
            .select(*COLUMNS, month_key("_time").cast("int").alias("segment_month")))


def archive_object_index(spark: SparkSession, root: str) -> DataFrame:
    """Brings the stored index up to the log and returns all of it.

    Entries whose log rows are gone stay. Of an entry that was found before, the one with
    more changes is kept: rows may have been loaded or deleted since. Only months with a
    new or larger entry are rewritten, and a run after a stop completes the rewrite.
    """
    t = Tables(root)
    path = t.path("archive_objects")
    if path_exists(spark, path):
        finish_changes(spark, path)
    else:
        spark.createDataFrame([], SCHEMA).write.partitionBy("segment_month").parquet(path)
    index = spark.read.schema(SCHEMA).parquet(path)
    found = materialize(archived_changes(t.event_log(spark)), "archived-changes")
    known = index.select(*KEY, F.col("changes").alias("_known"))
    grown = found.join(known, KEY, "left").where("_known is null or _known < changes")
    months = [r[0] for r in grown.select("segment_month").distinct().collect()]  # one row for each month
    if months:
        entry = F.struct("changes", "last_time", "first_time", "archive_name")
        both = index.unionByName(found).where(F.col("segment_month").isin(months))
        merged = both.groupBy(*KEY, "segment_month").agg(F.max(entry).alias("_entry")).select(*KEY, "segment_month", "_entry.*")
        replace_partitions(merged.select(*COLUMNS, "segment_month"), path, "segment_month", "object-index",
                           ["segment_month", "source", "data_presentation"])
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
