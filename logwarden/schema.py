"""Fixed schemas of the stored tables."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

EVENT_LOG_COLUMNS = ["id", "event_time", "user_name", "computer", "application", "connection",
                     "event", "metadata", "data_presentation", "session", "data", "file_name",
                     "source"]

EVENT_LOG_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("user_name", StringType()),
    StructField("computer", StringType()),
    StructField("application", StringType()),
    StructField("connection", LongType()),
    StructField("event", StringType()),
    StructField("metadata", StringType()),
    StructField("data_presentation", StringType()),
    StructField("session", LongType()),
    StructField("data", StringType()),
    StructField("file_name", StringType()),
    StructField("source", StringType()),
])

HISTORY_COLUMNS = ["id", "event_time", "user_name", "user_ad", "computer", "application",
                   "connection", "event", "metadata", "data_presentation", "session", "source",
                   "event_month"]

HISTORY_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("user_name", StringType()),
    StructField("user_ad", StringType()),
    StructField("computer", StringType()),
    StructField("application", StringType()),
    StructField("connection", LongType()),
    StructField("event", StringType()),
    StructField("metadata", StringType()),
    StructField("data_presentation", StringType()),
    StructField("session", LongType()),
    StructField("source", StringType()),
    StructField("event_month", IntegerType()),
])

LOG_FILES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("source", StringType()),
    StructField("name", StringType()),
    StructField("length", LongType()),
    StructField("modification_time", TimestampNTZType()),
    StructField("content", BinaryType()),
])

POLLS_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("poll_time", TimestampNTZType()),
    StructField("status_code", IntegerType()),
    StructField("watermark", TimestampNTZType()),
    StructField("border_file", StringType()),
    StructField("newest_file", StringType()),
])

POLL_DELIVERIES_SCHEMA = StructType(POLLS_SCHEMA.fields + [StructField("delivered_at", TimestampNTZType())])

PURGE_RULES_SCHEMA = StructType([
    StructField("rule_id", LongType()),
    StructField("source", StringType()),
    StructField("predicate", StringType()),
    StructField("enabled", BooleanType()),
    StructField("author", StringType()),
    StructField("created_at", TimestampNTZType()),
])

ALERTS_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("poll_time", TimestampNTZType()),
    StructField("kind", StringType()),
    StructField("level", StringType()),
    StructField("stalled_s", LongType()),
    StructField("text", StringType()),
])
