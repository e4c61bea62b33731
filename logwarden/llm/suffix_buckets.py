"""Removes byte strings that occur earlier in the corpus, by refining buckets of suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.common import frames, mix
from logwarden.sources.storage import bounded_broadcast, materialize, temporary_stage

GRAM = 32

# Bytes of text that are hashed at once, and of a lookup table that every task may hold.
CHUNK, LOOKUP = 1 << 20, 8 << 20


def joined(texts: pd.Series) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Neighbouring texts as one byte string: the first one's row, the bytes, and where each text starts and the last ends."""
    held, edges, first = [], [0], 0
    for k, text in enumerate(texts, 1):
        held.append(text.encode("utf-8", "surrogatepass"))
        edges.append(edges[-1] + len(held[-1]))
        if edges[-1] >= CHUNK or k == len(texts):
            yield first, b"".join(held), np.array(edges)
            held, edges, first = [], [0], k


def buckets(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the GRAM-byte and of the ``width``-byte string at every offset.

    The first buckets hold single bytes. Each round refines them by the bucket number
    at a later offset, which doubles the length that a bucket agrees on. A number is
    computed from the two it joins, so equal strings get equal numbers in every task
    and no round needs a shuffle.
    """
    now = mix(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
    size, grams = 1, now[:0]
    while size < width:
        step = min(size, width - size)
        if len(now) <= step:
            return grams, now[:0]
        now = now[:-step] * np.uint64(0x9E3779B97F4A7C15) + now[step:]
        now ^= now >> np.uint64(29)
        now *= np.uint64(0xBF58476D1CE4E5B9)
        now ^= now >> np.uint64(32)
        size += step
        if size == GRAM:
            grams = now
    return grams, now


def segments(data: bytes, edges: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Groups neighbouring offsets whose strings share their smallest gram: (gram, whole, text, start, length).

    ``edges`` says where the texts in ``data`` start and end; no string crosses them.
    Equal strings have the same smallest gram, so only segments with a common gram
    can hold equal strings. Segments are at most ``width`` offsets long, so the
    buckets at both ends cover every byte, and ``whole`` tells equal segments.
    """
    grams, full = buckets(data, width)
    n = len(full)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    reach, low, size = width - GRAM + 1, grams, 1
    while size < reach:
        step = min(size, reach - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    last = np.maximum(edges[1:] - width + 1, edges[:-1])  # behind the last whole string of each text
    cuts = np.unique(np.concatenate([np.flatnonzero(low[1:] != low[:-1]) + 1, edges[:-1], last, [0, n]]))
    cuts = cuts[cuts <= n]
    starts, ends = cuts[:-1], cuts[1:]
    text = np.searchsorted(edges, starts, side="right") - 1
    inside = starts + width <= edges[text + 1]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    pieces = -(-(ends - starts) // width)
    if len(pieces) and pieces.max() > 1:
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        limit, text = np.repeat(ends, pieces), np.repeat(text, pieces)
        starts = np.repeat(starts, pieces) + within * width
        ends = np.minimum(starts + width, limit)
    whole = mix(full[starts] * np.uint64(3) + mix(full[ends - 1] + (ends - starts).astype(np.uint64)))
    return low[starts].view(np.int64), whole.view(np.int64), text, starts - edges[text], ends - starts


def _later_places(rows: DataFrame, keys: list[str], place: list[str]) -> DataFrame:
    """The places of every row but the first with the same keys."""
    spot = F.struct(*place)
    heads = rows.groupBy(*keys).agg(F.min(spot).alias("head"), F.max(spot).alias("last")).where("head <> last")
    return rows.join(heads, keys).where(spot != F.col("head")).select(*place)


def without_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Cuts every byte covered by a ``width``-byte string that also starts earlier.

    Texts count as UTF-8 bytes, null as empty. Earlier means a smaller ``doc_id`` (null
    first), or the same document and an earlier start. Strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and the ``kept`` bytes. Rows with the same id and text count as one
    document and give the same result each; other texts of an id are ordered by a hash.

    Only segments of offsets are shuffled, about one for forty bytes, and those whose
    gram occurs once are dropped first. Equal segments are reduced to the first one;
    segments that share a gram but differ are opened into their offsets and compared
    string by string.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc", F.coalesce("doc_id", F.lit(-(1 << 63))))
    # Texts are told apart by their id alone, or by a hash too where an id has several texts.
    several = keyed.groupBy("doc").agg(F.min(F.xxhash64("text")).alias("lo"), F.max(F.xxhash64("text")).alias("hi"))
    several = bounded_broadcast(several.where("lo <> hi").select("doc", F.lit(True).alias("several")), "ids-with-texts")
    keyed = keyed.join(several, "doc", "left").withColumn("print", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            doc, key = b["doc"].to_numpy(), b["print"].to_numpy()
            for first, data, edges in joined(b["text"]):
                gram, whole, text, start, length = segments(data, edges, width)
                yield pd.DataFrame({"gram": gram, "whole": whole, "doc": doc[first + text], "print": key[first + text],
                                    "i": start, "length": length})

    def open_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            doc, key, ranges = b["doc"].to_numpy(), b["print"].to_numpy(), b["ranges"].to_numpy()
            for first, data, edges in joined(b["text"]):
                _, full = buckets(data, width)
                text = np.repeat(np.arange(len(edges) - 1), [len(r) for r in ranges[first:first + len(edges) - 1]])
                start, length = np.divmod(np.concatenate(ranges[first:first + len(edges) - 1]), width + 1)
                text, start = np.repeat(text, length), np.repeat(start, length)
                at = start + np.arange(len(start)) - np.repeat(np.cumsum(length) - length, length)
                yield pd.DataFrame({"string": full[edges[text] + at].view(np.int64), "doc": doc[first + text],
                                    "print": key[first + text], "i": at})

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        """The rows whose key occurs again; only keys are counted, which moves little."""
        keys = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
        return rows.join(bounded_broadcast(keys, f"repeated-{key}s", LOOKUP), key, "left_semi")

    packed = (F.col("i").cast("long") * (width + 1) + F.col("length")).alias("range")
    place = ["doc", "print", "i", "length"]
    with temporary_stage(docs.sparkSession, "repeated-strings") as kept:
        with temporary_stage(docs.sparkSession, "segments") as stage:
            found = stage(keyed.select("doc", "print", "text").mapInPandas(
                find, "gram long, whole long, doc long, print long, i int, length int"), "all")
            found = kept(repeated(found, "gram"), "segments")
        copies = kept(_later_places(found, ["gram", "whole"], place).select("doc", "print", packed), "copies")

        # First segments that differ but share a gram: compare their single strings.
        heads = found.groupBy("gram", "whole").agg(F.min(F.struct(*place)).alias("head"))
        shared = found.groupBy("gram").agg(F.min("whole").alias("lo"), F.max("whole").alias("hi")).where("lo < hi")
        ranges = heads.join(shared.select("gram"), "gram", "left_semi").select("head.*").groupBy("doc", "print").agg(
            F.collect_list(packed).alias("ranges"))
        with temporary_stage(docs.sparkSession, "strings") as stage:
            strings = stage(keyed.join(ranges, ["doc", "print"]).select("doc", "print", "text", "ranges").mapInPandas(
                open_up, "string long, doc long, print long, i int"), "all")
            strings = kept(repeated(strings, "string"), "strings")
        singles = _later_places(strings, ["string"], ["doc", "print", "i"]).withColumn("length", F.lit(1))
        cuts = materialize(copies.union(singles.select("doc", "print", packed)).groupBy("doc", "print").agg(
            F.collect_list("range").alias("cuts")), "string-cuts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for b in batches:
                docs, cuts = b["doc_id"].to_numpy(), b["cuts"].to_numpy()
                for first, joint, edges in joined(b["text"]):
                    _, every = buckets(joint, width)
                    for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), first):
                        data, full = joint[lo:hi], every[lo:max(hi - width + 1, lo)]
                        edge = np.zeros(len(data) + 1, np.int64)
                        if cuts[k] is not None:
                            start, length = np.divmod(cuts[k], width + 1)
                            np.add.at(edge, start, 1)
                            np.add.at(edge, start + length + width - 1, -1)
                        ordered = np.sort(full)
                        if (ordered[1:] == ordered[:-1]).any():  # repeats within the text
                            order = np.argsort(full, kind="stable")
                            again = order[1:][full[order[1:]] == full[order[:-1]]]
                            edge[again] += 1
                            edge[again + width] -= 1
                        gone = np.cumsum(edge[:-1]) > 0
                        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                        yield (docs[k], len(data), int(gone.sum()),
                               int((gone & ~np.r_[False, gone[:-1]]).sum()), hashlib.sha256(left).hexdigest(), left)

        yield from frames(rows(), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"], 500)

    return keyed.join(cuts, ["doc", "print"], "left").select(
        F.col("doc_id").cast("string").alias("doc_id"), "text", "cuts").mapInPandas(
        cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumn("doc_id", F.col("doc_id").cast("long"))
