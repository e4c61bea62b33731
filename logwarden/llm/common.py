"""Helpers shared by the corpus operators: row splitting, numpy hashes and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.sources.storage import materialize


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Runs ``run`` over ``doc_id`` and ``text``; it returns ``doc_id`` and the columns of ``schema``.

    Ids travel as strings, because pandas turns whole numbers next to a null into
    floats, which round those above 2^53.
    """
    out = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, f"doc_id string, {schema}")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def few_rows(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[dict[str, list]]:
    """The rows of Arrow batches as lists by column, at most ``size`` rows at a time.

    A batch may hold thousands of long texts, too many to be Python strings at once. Python
    workers live on for later tasks, so a batch's memory goes back to the system once it is read.
    """
    pool = pa.default_memory_pool()
    for b in batches:
        for at in range(0, b.num_rows, size):
            yield b.slice(at, size).to_pydict()
        del b
        pool.release_unused()


def frames(rows: Iterator[tuple], columns: list[str], size: int = 2000) -> Iterator[pd.DataFrame]:
    """Groups result rows into data frames of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that sums and products of them spread evenly."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + values[k:k + n]
    return mix(out)


def components(edges: DataFrame, label: str) -> DataFrame:
    """Connected components of the links ``(a, b)``: columns ``id`` and ``component`` (its smallest id).

    Alternates two steps that hook every node to the smallest neighbour it knows,
    until the links form stars. Each round is written to the shared folder, so a
    lost executor never repeats earlier rounds. Ids without links are absent.
    """
    def keep(df: DataFrame) -> tuple[DataFrame, tuple]:
        out = materialize(df.where("u <> v").distinct(), label)
        return out, tuple(out.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    links, state = keep(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while state[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lower)
        links, new = keep(small)
        if new == state:
            break
        state = new
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
