"""Partition-level rewrites of Parquet tables, staged through the shared folder.

Parquet tables have no row delete, so deleting rows rewrites partitions:

1. count total and deleted rows per partition (a partition list, tiny);
2. stage the surviving rows of partly affected partitions in the shared folder;
3. overwrite exactly those partitions from the staged copy (dynamic overwrite);
4. empty wholly deleted partitions.

Unaffected partitions are never touched.  The overwrite is planned in the
table's journal, so the next run redoes one that was stopped midway.  Results that must describe the table
*before* the rewrite are staged first as well, because Spark plans are lazy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import new_workdir
from logwarden.sources.journal import replace_partitions

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to a fresh folder in the shared folder and reads it back.

    This fixes a result before the tables it came from change, and cuts lineage.
    """
    spark = df.sparkSession
    path = new_workdir(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("staged %s at %s", label, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def temporary_stage(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function that stages results like ``materialize``, in a new folder that is removed at the end.

    For steps whose results only the next step needs. Each step's shuffle files are
    released once its result is written, so disk use is that of the largest step.
    """
    folder = new_workdir(spark, label)
    before = spark.conf.get(RELEASE_SHUFFLES, None)

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(*df.columns)

    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield stage
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _value(v) -> str:
    return v.isoformat() if isinstance(v, date) else str(v)


def overwrite_partitions(rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Replaces exactly the partitions present in ``rows`` (dynamic partition overwrite)."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))


def empty_partitions(spark: SparkSession, table_path: str, partition_col: str, values,
                     data_schema, parallel: int = 8) -> None:
    """Replaces each listed partition's files with an empty data set.

    The overwrites are independent small jobs, submitted concurrently.
    """
    def empty(v) -> None:
        (spark.createDataFrame([], data_schema).write.mode("overwrite")
         .parquet(f"{table_path.rstrip('/')}/{partition_col}={_value(v)}"))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(values)))) as pool:
        list(pool.map(empty, values))


def damaged_partitions(table: DataFrame, partition_col: str, doomed) -> tuple[list, list]:
    """(wholly, partly) deleted partitions, from one aggregate per partition (a tiny result)."""
    per_part = (table.groupBy(partition_col)
                .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(doomed, 1)).alias("gone"))
                .filter(F.col("gone") > 0).collect())
    whole = sorted(r[partition_col] for r in per_part if r["gone"] == r["rows"])
    partly = sorted(r[partition_col] for r in per_part if r["gone"] < r["rows"])
    return whole, partly


def delete_rows(spark: SparkSession, table: DataFrame, table_path: str, partition_col: str,
                doomed, label: str, keep_columns: list[str] | None = None,
                damaged: tuple[list, list] | None = None) -> list:
    """Deletes the rows of a partitioned table for which the Column ``doomed`` is true.

    ``doomed`` must never be NULL.  ``table`` may carry helper columns that
    ``doomed`` needs; only ``keep_columns`` (default: all) are written back.
    ``damaged`` gives the (wholly, partly) deleted partitions when the caller
    already knows them; otherwise they are counted from ``table``.
    Returns the list of partitions that changed.
    """
    columns = keep_columns or table.columns
    whole, partly = damaged if damaged is not None else damaged_partitions(table, partition_col, doomed)
    if partly:
        keep = table.filter(F.col(partition_col).isin(partly) & ~doomed)
        replace_partitions(keep.select(*columns), table_path, partition_col, label)
    if whole:
        data_schema = table.select(*columns).drop(partition_col).schema
        empty_partitions(spark, table_path, partition_col, whole, data_schema)
    return sorted(whole + partly)


# On-disk Parquet bytes up to which a staged lookup table is broadcast to every task.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def bounded_broadcast(df: DataFrame, label: str, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """A lookup table, broadcast only when its measured size is within ``limit``.

    The table is staged in the shared folder and its bytes measured; above the
    limit it is returned unhinted, so joins with it shuffle (adaptive execution
    then splits skewed keys).  Without a shared folder the frame is returned
    as it is and adaptive execution decides from runtime sizes.
    """
    spark = df.sparkSession
    try:
        path = new_workdir(spark, label)
    except RuntimeError:
        return df
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(staged) if path_bytes(spark, path) <= limit else staged
