"""Scans of the stored tables with their fixed schemas.

Each reader takes a path (a Parquet file or a folder, partitioned or not) and
applies the fixed schema, so a reader never infers types from the data.  Extra
columns of the event log are dropped here; ``sources.ingest`` is the place
that keeps them.  Partition columns of partitioned folders (``event_date`` for
the log, ``event_month`` for the history) are kept so that day filters prune
partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logwarden.functions.times import date_lit, month_key, ntz, within
from logwarden.schema import (EVENT_LOG_SCHEMA, HISTORY_SCHEMA, LOG_FILES_SCHEMA, POLLS_SCHEMA,
                              PURGE_RULES_SCHEMA)


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of ``key=value`` folders directly below ``path`` (empty for a file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            names.append(name.split("=", 1)[0])
    return sorted(set(names))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, schema: StructType, path: str, **options) -> DataFrame:
    """A file stream over a folder, or over a single Parquet file through its folder."""
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_event_log(spark: SparkSession, path: str, streaming: bool = False,
                   keep_extra: bool = False, **stream_options) -> DataFrame:
    """The event log with its thirteen fixed columns (plus ``event_date`` when partitioned).

    With ``keep_extra`` every further column stored in the table is kept too (the
    fixed ones still get their fixed types); jobs that rewrite the table use it so
    that pass-through columns survive.
    """
    schema = EVENT_LOG_SCHEMA
    if "event_date" in _partition_columns(spark, path):
        schema = StructType(schema.fields + [StructField("event_date", DateType())])
    if streaming:
        return read_stream(spark, schema, path, **stream_options)
    if keep_extra:
        stored = spark.read.option("mergeSchema", "true").parquet(path)
        missing = [f.name for f in schema.fields if f.name not in stored.columns]
        if missing:
            raise ValueError(f"event log at {path} lacks columns {missing}")
        extras = [c for c in stored.columns if c not in schema.fieldNames()]
        fixed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        if "event_date" in schema.fieldNames():
            fixed = fixed[:-1]
            return stored.select(*fixed, *extras, "event_date")
        return stored.select(*fixed, *extras)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, path: str, day: datetime | None = None) -> DataFrame:
    """The audit history; with ``day``, only that day's rows, reading only its month partition."""
    df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if day is not None:
        df = history_day(df, day)
    return df


def history_day(history: DataFrame, day: datetime) -> DataFrame:
    """History rows of one day: a partition filter on ``event_month`` plus the time range."""
    month = day.year * 100 + day.month
    return history.filter((F.col("event_month") == F.lit(month))
                          & within("event_time", day, day + timedelta(days=1)))


def read_log_files(spark: SparkSession, path: str, with_content: bool = False) -> DataFrame:
    """The listing of the log folders; file bytes are read only when asked for."""
    df = spark.read.schema(LOG_FILES_SCHEMA).parquet(path)
    if not with_content:
        df = df.drop("content")
    return df


def read_polls(spark: SparkSession, path: str, streaming: bool = False,
               **stream_options) -> DataFrame:
    """The monitor's polls, as a table or as a stream of appended files."""
    if streaming:
        return read_stream(spark, POLLS_SCHEMA, path, **stream_options)
    return spark.read.schema(POLLS_SCHEMA).parquet(path)


def read_purge_rules(spark: SparkSession, path: str) -> DataFrame:
    """The user-written purge rules."""
    return spark.read.schema(PURGE_RULES_SCHEMA).parquet(path)


def day_filter(df: DataFrame, lo: datetime, hi: datetime, strict: bool = False) -> DataFrame:
    """Rows with ``lo <= event_time < hi`` (``lo < event_time`` when strict).

    When the log is stored partitioned by ``event_date`` the matching date range is
    added as a partition filter, since a time predicate alone does not prune partitions.
    """
    t = F.col("event_time")
    cond = ((t > ntz(lo)) if strict else (t >= ntz(lo))) & (t < ntz(hi))
    if "event_date" in df.columns:
        last = (hi - timedelta(microseconds=1)).date()
        cond = cond & (F.col("event_date") >= date_lit(lo.date())) & (F.col("event_date") <= date_lit(last))
    if "event_month" in df.columns:
        months = sorted({d.year * 100 + d.month for d in _days(lo, hi)})
        cond = cond & F.col("event_month").isin(months)
    return df.filter(cond)


def _days(lo: datetime, hi: datetime):
    d = datetime(lo.year, lo.month, lo.day)
    while d < hi:
        yield d
        d += timedelta(days=1)


def with_event_month(df: DataFrame) -> DataFrame:
    """Adds the ``event_month`` partition key."""
    return df.withColumn("event_month", month_key("event_time"))


def scan_event_log(spark: SparkSession, table: str, streaming: bool = False) -> DataFrame:
    """The event log as a table or a stream (same as ``read_event_log``)."""
    return read_event_log(spark, table, streaming=streaming)


def scan_history(spark: SparkSession, table: str, day: datetime | None = None) -> DataFrame:
    """The audit history, optionally one day of it (same as ``read_history``)."""
    return read_history(spark, table, day)
