"""Loading raw event-log files into the stored log table, partitioned by event date.

Every input file is checked on its own against the fixed thirteen-column
schema (names and types, read from the Parquet footer on the executors); a
file that fails is rejected whole.  Accepted files are written in one append,
range-partitioned by time so that each task writes few, time-ordered files per
``event_date`` folder.  Paths of loaded files are recorded in the table's
``_ingested_files`` folder (ignored by readers), so loading the same files
again adds nothing.  The load is planned in the table's journal; if it is stopped
midway, the next run adds the rows still missing.
"""

from __future__ import annotations

import logging
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.schema import EVENT_LOG_COLUMNS, EVENT_LOG_SCHEMA
from logwarden.sources.journal import close_change, finish_changes, missing_rows, open_changes, plan_change
from logwarden.sources.storage import path_exists

log = logging.getLogger(__name__)

MANIFEST = "_ingested_files"

# Order of the rows in the date layout.
LAYOUT = ["event_date", "event_time"]

# Arrow type names accepted for each Spark type of the fixed schema.
_ARROW_TYPES = {
    "bigint": {"int64"},
    "string": {"string", "large_string"},
    "timestamp_ntz": {"timestamp[us]", "timestamp[ms]"},
}


def _local_or_fs(path: str):
    import pyarrow.fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme else path
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs, inner


def _check_files(batches):
    import pyarrow.parquet as pq

    expected = {f.name: f.dataType.simpleString() for f in EVENT_LOG_SCHEMA.fields}
    for pdf in batches:
        problems = []
        for path in pdf["path"]:
            try:
                fs, inner = _local_or_fs(path)
                with fs.open_input_file(inner) as fh:
                    schema = pq.read_schema(fh)
                found = {f.name: str(f.type) for f in schema}
                bad = [n for n, t in expected.items()
                       if n not in found or found[n] not in _ARROW_TYPES[t]]
                problems.append("; ".join(f"{n}: {found.get(n, 'missing')}" for n in bad) or None)
            except Exception as exc:
                problems.append(f"unreadable: {exc}")
        yield pd.DataFrame({"path": pdf["path"], "problem": problems})


def check_event_log_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per file: the schema problem that rejects it, NULL when it is accepted."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    return files.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism))) \
        .mapInPandas(_check_files, "path string, problem string")


def _expand(spark: SparkSession, paths: list[str]) -> list[str]:
    """Lists the Parquet files under the given files or folders."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        status = fs.getFileStatus(hpath)
        if not status.isDirectory():
            out.append(status.getPath().toString())
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            f = it.next().getPath()
            name = f.getName()
            if name.endswith(".parquet") and not name.startswith(("_", ".")):
                out.append(f.toString())
    return sorted(out)


def _rows_of(spark: SparkSession, files: list[str]) -> DataFrame:
    raw = spark.read.option("mergeSchema", "true").parquet(*files)
    extras = [c for c in raw.columns if c not in EVENT_LOG_COLUMNS and c != "event_date"]
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_LOG_SCHEMA.fields],
                      *extras).withColumn("event_date", F.to_date("event_time"))


def _write(rows: DataFrame, files: list[str], table_path: str) -> None:
    """Appends the rows, then records their files as loaded."""
    (rows.repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT)
     .write.mode("append").partitionBy("event_date").parquet(table_path))
    (rows.sparkSession.createDataFrame([(f,) for f in files], "path string")
     .write.mode("append").parquet(f"{table_path.rstrip('/')}/{MANIFEST}"))


def settle(spark: SparkSession, table_path: str) -> None:
    """Completes loads and other changes of the log table that a stopped run left half done."""
    for change in open_changes(spark, table_path):
        if "inputs" in change.plan:
            log.warning("finishing an interrupted load into %s", table_path)
            files = change.plan["inputs"]
            _write(missing_rows(_rows_of(spark, files), table_path, change), files, table_path)
            close_change(spark, table_path, change)
    finish_changes(spark, table_path)


def event_log_ingest(spark: SparkSession, inputs: list[str], table_path: str) -> DataFrame:
    """Loads event-log Parquet files into the stored table; returns the table afterwards.

    Columns beyond the fixed thirteen pass through; ``event_date`` is added.
    """
    settle(spark, table_path)
    files = _expand(spark, inputs)
    manifest_path = f"{table_path.rstrip('/')}/{MANIFEST}"
    todo = files
    if files and path_exists(spark, manifest_path):
        batch = spark.createDataFrame([(f,) for f in files], "path string")
        loaded = spark.read.schema("path string").parquet(manifest_path)
        todo = sorted(r["path"] for r in batch.join(loaded, "path", "left_anti").collect())
    accepted = []
    if todo:
        for row in check_event_log_files(spark, todo).collect():
            if row["problem"] is None:
                accepted.append(row["path"])
            else:
                log.warning("rejected %s: %s", row["path"], row["problem"])
    if accepted:
        change = plan_change(spark, table_path, kind="load", inputs=accepted)
        _write(_rows_of(spark, accepted), accepted, table_path)
        close_change(spark, table_path, change)
    return spark.read.parquet(table_path)
