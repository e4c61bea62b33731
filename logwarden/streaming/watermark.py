"""Each source's latest loaded event time, kept up to date while the log is read as a stream.

The running maximum lives in the streaming aggregation state (checkpointed);
each micro-batch emits the sources whose maximum moved (update mode), and the
sink keeps them per batch.  The current value of a source is the greatest it
was ever updated to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.storage import path_exists
from logwarden.sources.tables import read_event_log
from logwarden.streaming.sinks import write_batch


def start_event_watermark_stream(spark: SparkSession, log_path: str, out_path: str,
                                 checkpoint: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None):
    """Starts the stream; returns the ``StreamingQuery``."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    stream = read_event_log(spark, log_path, streaming=True, **options)
    marks = stream.groupBy("source").agg(F.max("event_time").alias("watermark"))
    writer = (marks.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_watermarks(spark: SparkSession, out_path: str) -> DataFrame:
    """Per source, the latest watermark the stream has written."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "source string, watermark timestamp_ntz")
    return (spark.read.parquet(out_path).groupBy("source")
            .agg(F.max("watermark").alias("watermark")))


def event_watermark_stream(spark: SparkSession, log_path: str, out_path: str,
                           checkpoint: str) -> DataFrame:
    """Runs the stream over everything available, then returns the current watermarks."""
    query = start_event_watermark_stream(spark, log_path, out_path, checkpoint)
    query.awaitTermination()
    return current_watermarks(spark, out_path)
