"""Table changes that survive a stop: written down before they start, finished by the next run.

Spark commits the files of an append or an overwrite one by one, so a job that is
stopped in its commit leaves a table half changed.  Every change is therefore
planned in the table's ``_changes`` folder, which readers ignore: the plan names
a complete staged copy of the rows.  Writers call ``finish_changes`` first.  It
completes what an earlier run left open: an overwrite is repeated, and of an
append only the rows that are still missing are written.  One writer at a time
may work on a table.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import new_workdir

log = logging.getLogger(__name__)

FOLDER = "_changes"


@dataclass(frozen=True)
class Change:
    """A planned change: its name, what it does and when it was planned, by the file system's clock."""

    name: str
    plan: dict
    since_ms: int


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> int:
    fs, hpath = _filesystem(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return int(fs.getFileStatus(hpath).getModificationTime())


def plan_change(spark: SparkSession, table: str, **plan) -> Change:
    """Writes a plan down; the change may start once this returns."""
    name = uuid.uuid4().hex
    return Change(name, plan, _write_text(spark, f"{table}/{FOLDER}/{name}.planned", json.dumps(plan)))


def close_change(spark: SparkSession, table: str, change: Change) -> None:
    """Marks a change as complete."""
    _write_text(spark, f"{table}/{FOLDER}/{change.name}.done", "")


def open_changes(spark: SparkSession, table: str) -> list[Change]:
    """Planned changes that were never completed, oldest first."""
    fs, folder = _filesystem(spark, f"{table}/{FOLDER}")
    if not fs.exists(folder):
        return []
    files = {s.getPath().getName(): s for s in fs.listStatus(folder)}
    found = []
    for name, status in files.items():
        stem, _, kind = name.rpartition(".")
        if kind == "planned" and f"{stem}.done" not in files:
            stream = fs.open(status.getPath())
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text:  # a stop while the plan was written: nothing had started
                found.append(Change(stem, json.loads(text), int(status.getModificationTime())))
    return sorted(found, key=lambda c: c.since_ms)


def missing_rows(rows: DataFrame, table: str, change: Change) -> DataFrame:
    """The rows of an append that its unfinished run did not write, repeats counted.

    Only files written since the change was planned can hold its rows.
    """
    written = rows.sparkSession.read.schema(rows.schema).parquet(table).where(
        F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(change.since_ms)))
    return rows.exceptAll(written.select(*rows.columns))


def _append(rows: DataFrame, table: str, partition_by: str | None, order_by: list[str] | None) -> None:
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    writer = rows.write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(table)


def _replace(rows: DataFrame, table: str, partition_by: str, order_by: list[str] | None) -> None:
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(table))


def finish_changes(spark: SparkSession, table: str) -> int:
    """Completes the staged changes that a stopped run left open; returns how many there were."""
    staged = [c for c in open_changes(spark, table) if "staged" in c.plan]
    for change in staged:
        rows = spark.read.parquet(change.plan["staged"])
        layout = change.plan["partition_by"], change.plan["order_by"]
        log.warning("finishing an interrupted %s of %s", change.plan["kind"], table)
        if change.plan["kind"] == "replace":
            _replace(rows, table, *layout)
        else:
            _append(missing_rows(rows, table, change), table, *layout)
        close_change(spark, table, change)
    return len(staged)


def _staged(rows: DataFrame, label: str, partition_by: str | None) -> tuple[DataFrame, str]:
    path = new_workdir(rows.sparkSession, label)
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns), path


def append_rows(rows: DataFrame, table: str, label: str, partition_by: str | None = None,
                order_by: list[str] | None = None) -> DataFrame:
    """Appends rows so that a stop neither loses nor repeats any; returns the rows appended."""
    spark = rows.sparkSession
    staged, path = _staged(rows, label, None)
    change = plan_change(spark, table, kind="append", staged=path, partition_by=partition_by, order_by=order_by)
    _append(staged, table, partition_by, order_by)
    close_change(spark, table, change)
    return staged


def replace_partitions(rows: DataFrame, table: str, partition_by: str, label: str,
                       order_by: list[str] | None = None) -> DataFrame:
    """Replaces exactly the partitions present in ``rows``, from a staged copy that a stop leaves usable."""
    spark = rows.sparkSession
    staged, path = _staged(rows, label, partition_by)
    change = plan_change(spark, table, kind="replace", staged=path, partition_by=partition_by, order_by=order_by)
    _replace(staged, table, partition_by, order_by)
    close_change(spark, table, change)
    return staged
