"""Idempotent micro-batch sinks.

``foreachBatch`` may replay a batch after a failure; writing each batch into
its own ``batch_id=<n>`` partition with dynamic overwrite makes a replay
replace, never duplicate, what the first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows under ``batch_id``, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
