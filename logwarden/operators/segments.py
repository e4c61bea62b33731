"""Segment bookkeeping: borders, watermarks, files on disk and what is ready to archive.

The log is loaded from segment files named after the time they start.  The
greatest loaded segment name of a source is its *file border*; segments on
disk older than the border are fully loaded (*sealed*) and can be archived.
When the newest file on disk is later than the border the loader lags, and
every older segment is *superseded*.

Everything here reduces the log to one row per source (a partial-then-final
aggregate) before joining to the listing, so the listing joins meet a table
with one row per source, which adaptive execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.config import CATALOGUE_FILE
from logwarden.functions.names import (is_valid_segment_name, segment_names, segment_stem,
                                       segment_time, segment_time_or_sentinel)
from logwarden.functions.times import ntz, seconds_between


def file_border(log: DataFrame) -> DataFrame:
    """Per source of the log: the greatest valid loaded segment name and its time.

    Names that are not valid segment names are ignored; a source with none gets
    NULLs.  The maximum is taken over distinct names after a partial aggregate,
    so a source's whole log never meets in one task.
    """
    named = log.select("source", "file_name")
    valid = F.when(is_valid_segment_name("file_name"), F.col("file_name"))
    return (named.groupBy("source").agg(F.max(valid).alias("border_file"))
            .withColumn("border_time", segment_time("border_file")))


def event_watermark(log: DataFrame) -> DataFrame:
    """Per source: the latest event time loaded, late and repeated rows alike."""
    return log.groupBy("source").agg(F.max("event_time").alias("watermark"))


def segment_times(files: DataFrame) -> DataFrame:
    """Every listed file with the time its name covers, or 3999-12-31 when it does not parse."""
    return files.select("path", "source", "name",
                        segment_time_or_sentinel("name").alias("segment_time"))


def data_segments(files: DataFrame) -> DataFrame:
    """Listed files whose name ends in ``lgp`` (case counts, no dot needed)."""
    return (files.filter(F.col("name").endswith("lgp"))
            .select("path", "source", "name", "length",
                    is_valid_segment_name("name").alias("valid"),
                    segment_time("name").alias("segment_time")))


def newest_segment(files: DataFrame) -> DataFrame:
    """Per source: the latest valid time among its data segments (zero-byte ones count)."""
    segs = data_segments(files).filter(F.col("valid"))
    return segs.groupBy("source").agg(F.max("segment_time").alias("newest_time"))


def ingest_lag(log: DataFrame, files: DataFrame) -> DataFrame:
    """Per source of the log or the listing: whether the newest file on disk is past the border."""
    border = file_border(log).select("source", "border_time")
    newest = newest_segment(files)
    sources = log.select("source").distinct().unionByName(files.select("source").distinct()).distinct()
    lagging = F.coalesce(F.col("newest_time") > F.col("border_time"), F.lit(False))
    return (sources.join(border, "source", "left").join(newest, "source", "left")
            .select("source", "border_time", "newest_time", lagging.alias("lagging")))


def sealed_segments(log: DataFrame, files: DataFrame) -> DataFrame:
    """Valid data segments strictly older than their source's border (the border stays)."""
    border = file_border(log).filter(F.col("border_time").isNotNull())
    segs = data_segments(files).filter(F.col("valid"))
    return (segs.join(border.select("source", "border_time"), "source")
            .filter(F.col("segment_time") < F.col("border_time"))
            .select("source", "name", "segment_time"))


def superseded_segments(log: DataFrame, files: DataFrame) -> DataFrame:
    """For lagging sources, valid data segments older than the newest one on disk."""
    lag = ingest_lag(log, files).filter(F.col("lagging"))
    segs = data_segments(files).filter(F.col("valid"))
    return (segs.join(lag.select("source", "border_time", "newest_time"), "source")
            .filter(F.col("segment_time") < F.col("newest_time"))
            .select("source", "name", "segment_time",
                    (F.col("segment_time") < F.col("border_time")).alias("fully_loaded")))


def archive_manifest(segments: DataFrame, files: DataFrame) -> DataFrame:
    """Gives each segment (source, name) its archive name and ordered member names.

    Members: the same-stem ``.lgx`` when the listing has it, the segment itself and
    the shared catalogue file when the listing has it.
    """
    names = files.select("source", F.col("name").alias("_member"))
    stems = segments.withColumn("_stem", segment_stem("name"))
    index = (names.filter(F.col("_member").endswith(".lgx"))
             .select("source", F.col("_member").alias("_index")).distinct())
    catalogue = (names.filter(F.col("_member") == F.lit(CATALOGUE_FILE))
                 .select("source", F.col("_member").alias("_catalogue")).distinct())
    with_index = (stems.withColumn("_index", F.concat(F.col("_stem"), F.lit(".lgx")))
                  .join(index.withColumn("_has_index", F.lit(True)), ["source", "_index"], "left")
                  .withColumn("_index", F.when(F.col("_has_index"), F.col("_index"))))
    manifest = with_index.join(catalogue, "source", "left")
    members = F.array_compact(F.array(F.col("_index"), F.col("name"), F.col("_catalogue")))
    return manifest.select("source", F.col("name").alias("segment"),
                           segment_names("source", "name")["archive_name"].alias("archive_name"),
                           members.alias("members"))


def orphan_index_files(files: DataFrame) -> DataFrame:
    """Index files (name ending ``lgx``) with no same-stem ``.lgp`` of the same source."""
    idx = files.filter(F.col("name").endswith("lgx")).withColumn(
        "_lgp", F.concat(segment_stem("name"), F.lit(".lgp")))
    data = files.select("source", F.col("name").alias("_lgp"))
    return idx.join(data, ["source", "_lgp"], "left_anti").select("source", "name", "path")


def malformed_segment_names(files: DataFrame) -> DataFrame:
    """Files named like segments (ending ``lgp`` or ``lgx``) whose names do not parse."""
    looks = F.col("name").endswith("lgp") | F.col("name").endswith("lgx")
    return (files.filter(looks & ~is_valid_segment_name("name"))
            .select("path", "source", "name", "length"))


def segment_bytes_daily(files: DataFrame) -> DataFrame:
    """Per source and day of the name's time: valid segment-named files and their bytes."""
    valid = files.withColumn("_t", segment_time("name")).filter(F.col("_t").isNotNull())
    return (valid.groupBy("source", F.to_date("_t").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def segment_gaps(files: DataFrame) -> DataFrame:
    """Holes in each source's sequence of data segments on disk.

    The expected step is the most common distance between neighbouring segment
    times (the smallest on ties); neighbours further apart are reported.
    """
    times = (files.filter(F.col("name").endswith("lgp"))
             .select("source", segment_time("name").alias("t"))
             .filter(F.col("t").isNotNull()).distinct())
    w = Window.partitionBy("source").orderBy("t")
    pairs = (times.withColumn("before_time", F.lead("t").over(w))
             .filter(F.col("before_time").isNotNull())
             .select("source", F.col("t").alias("after_time"), "before_time",
                     seconds_between("t", "before_time").alias("gap_s")))
    step = (pairs.groupBy("source", "gap_s").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("source")
            .agg(F.min_by("gap_s", F.struct(F.lit(0) - F.col("n"), F.col("gap_s"))).alias("step")))
    return (pairs.join(step, "source").filter(F.col("gap_s") > F.col("step"))
            .select("source", "after_time", "before_time", "gap_s"))


def segment_load_status(log: DataFrame, files: DataFrame) -> DataFrame:
    """For each valid data segment on disk: log rows loaded from it and its load state."""
    segs = (files.filter(F.col("name").endswith("lgp"))
            .withColumn("segment_time", segment_time("name"))
            .filter(F.col("segment_time").isNotNull()))
    loaded = (log.groupBy("source", F.col("file_name").alias("name"))
              .agg(F.count(F.lit(1)).alias("log_rows")))
    border = file_border(log).select("source", "border_time")
    out = (segs.join(loaded, ["source", "name"], "left").join(border, "source", "left")
           .withColumn("log_rows", F.coalesce("log_rows", F.lit(0)).cast("long")))
    state = (F.when(F.col("log_rows") > 0, F.lit("loaded"))
             .when(F.col("border_time").isNull() | (F.col("segment_time") > F.col("border_time")),
                   F.lit("ahead"))
             .otherwise(F.lit("missing")))
    return out.select("source", "name", "segment_time", "length", "log_rows", state.alias("state"))


def poll_observations(log: DataFrame, files: DataFrame, poll_time) -> DataFrame:
    """One monitoring observation per source of the log, as the monitor would record it.

    ``status_code`` is 200 (the tables were readable), the watermark is the latest
    event time, the border the greatest valid loaded segment name, and the newest
    file the valid data segment on disk with the latest time (greatest name on ties).
    """
    marks = log.groupBy("source").agg(
        F.max("event_time").alias("watermark"),
        F.max(F.when(is_valid_segment_name("file_name"), F.col("file_name"))).alias("border_file"))
    segs = data_segments(files).filter(F.col("valid"))
    newest = segs.groupBy("source").agg(
        F.max_by("name", F.struct("segment_time", "name")).alias("newest_file"))
    return (marks.join(newest, "source", "left")
            .select("source", ntz(poll_time).alias("poll_time"),
                    F.lit(200).cast("int").alias("status_code"), "watermark", "border_file",
                    "newest_file"))


def archive_backlog(log: DataFrame, files: DataFrame) -> DataFrame:
    """Per source with sealed segments still on disk: how many, their bytes and the oldest.

    ``backlog_s`` is how far the oldest waiting segment trails the border, a
    measure of how long archiving has not run or failed for the source.
    """
    border = file_border(log).filter(F.col("border_time").isNotNull())
    segs = data_segments(files).filter(F.col("valid"))
    sealed = (segs.join(border.select("source", "border_time"), "source")
              .filter(F.col("segment_time") < F.col("border_time")))
    return (sealed.groupBy("source")
            .agg(F.count(F.lit(1)).alias("segments"), F.sum("length").alias("bytes"),
                 F.min("segment_time").alias("oldest_time"), F.first("border_time").alias("border_time"))
            .withColumn("backlog_s", seconds_between("oldest_time", "border_time"))
            .select("source", "segments", "bytes", "oldest_time", "border_time", "backlog_s"))
