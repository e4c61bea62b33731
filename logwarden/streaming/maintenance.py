"""Maintenance driven by the polls stream: a cycle runs whenever a source's border advances.

A stateful step per source remembers the last border seen on a successful
poll and emits the polls where it first appears or moves (even backwards).
Every day on which borders advanced then gets one maintenance cycle, in date
order, for the sources that advanced on it, so a micro-batch that spans several
days audits and purges each of them.  A source's clock is its last advancing poll
of the day.  The log
is not loaded meanwhile, so a source is archived and its retention applied in its first cycle
of the batch only.  The cycle results are kept per batch.  Polls that arrive after a later poll of their
source was handled decide nothing; they are kept as late polls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logwarden.config import STATUS_OK
from logwarden.functions.names import segment_time
from logwarden.plans.maintenance import maintenance_cycle
from logwarden.sources.storage import path_exists
from logwarden.sources.tables import read_polls
from logwarden.streaming.sinks import write_batch

ADVANCE_SCHEMA = "source string, poll_time timestamp_ntz, border_time timestamp_ntz, late boolean"
CYCLE_SCHEMA = "source string, step string, rows bigint, as_of timestamp_ntz"
STATE_SCHEMA = "last_us long, seen boolean, border_us long"


def _advance_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last_us, seen, border_us = state.get if state.exists else (None, False, None)
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values("poll_time", kind="stable").drop_duplicates("poll_time")
    times = pdf["poll_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
    borders = pdf["border_time"].to_numpy(dtype="datetime64[us]")
    out = []
    for i in range(len(times)):
        b = None if np.isnat(borders[i]) else int(borders[i].astype(np.int64))
        if last_us is not None and times[i] <= last_us:
            if times[i] < last_us:
                out.append((key[0], times[i], b, True))
            continue
        if not seen or b != border_us:
            out.append((key[0], times[i], b, False))
        seen, border_us, last_us = True, b, int(times[i])
    state.update((last_us, seen, border_us))
    frame = pd.DataFrame(out, columns=["source", "poll_time", "border_time", "late"])
    frame["poll_time"] = pd.to_datetime(frame["poll_time"].astype("int64"), unit="us")
    frame["border_time"] = pd.to_datetime(frame["border_time"].astype("Int64"), unit="us")
    yield frame


def border_advance_stream(polls_stream: DataFrame) -> DataFrame:
    """Successful polls at which a source's border first appears or moves, and ``late`` ones."""
    ok = (polls_stream.filter(F.col("status_code") == F.lit(STATUS_OK))
          .select("source", "poll_time", segment_time("border_file").alias("border_time")))
    return ok.groupBy("source").applyInPandasWithState(
        _advance_step, ADVANCE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_border_triggered_maintenance(spark: SparkSession, root: str, polls_path: str,
                                       archive_dir: str, out_dir: str, checkpoint: str,
                                       depth_days: int = 20, available_now: bool = True):
    """Starts the stream; writes ``cycles``, ``advances`` and ``late_polls`` below ``out_dir``."""
    advances = border_advance_stream(read_polls(spark, polls_path, streaming=True))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        moved = batch.filter("not late").drop("late")
        write_batch(moved, f"{out_dir}/advances", batch_id)
        write_batch(batch.filter("late").drop("late"), f"{out_dir}/late_polls", batch_id)
        clocks = moved.groupBy("source", F.to_date("poll_time").alias("day")).agg(F.max("poll_time").alias("clock"))
        days: dict = {}
        for r in clocks.collect():  # one row for each source and day
            days.setdefault(r["day"], {})[r["source"]] = r["clock"]
        done, settled = [], set()
        for _, sources in sorted(days.items()):
            # The steps look at whole days, so all sources of a day share one cycle.
            cycle = maintenance_cycle(spark, root, archive_dir, as_of=max(sources.values()), depth_days=depth_days,
                                      sources=sorted(sources), settled=settled)
            settled |= set(sources)
            done += [(c["source"], c["step"], c["rows"], sources[c["source"]])
                     for c in cycle.filter(F.col("source").isin(sorted(sources))).collect()]
        if done:
            write_batch(spark.createDataFrame(done, CYCLE_SCHEMA), f"{out_dir}/cycles", batch_id)
        batch.unpersist()

    writer = advances.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def border_triggered_maintenance(spark: SparkSession, root: str, polls_path: str,
                                 archive_dir: str, out_dir: str, checkpoint: str,
                                 depth_days: int = 20) -> DataFrame:
    """Runs the stream over all available polls; returns the cycle results written."""
    start_border_triggered_maintenance(spark, root, polls_path, archive_dir, out_dir, checkpoint,
                                       depth_days).awaitTermination()
    path = f"{out_dir}/cycles"
    if not path_exists(spark, path):
        return spark.createDataFrame([], CYCLE_SCHEMA + ", batch_id bigint")
    return spark.read.parquet(path)
