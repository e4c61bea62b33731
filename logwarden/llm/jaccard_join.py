"""Finds near-duplicate texts by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.common import components, few_rows, mix, window_hashes
from logwarden.sources.storage import bounded_broadcast, materialize

# Shingle frequencies are counted in this many hash buckets: 8 MB, whatever the corpus holds.
BUCKETS = 1 << 20
# Texts with a common prefix shingle are put in order in groups of about this many.
CHAIN = 1000
# Each text carries the parity of its shingles' number in this many hash ranges, as bits.
PARITIES = 1024
# An entry of a prefix carries so many shingles before it at most, which bounds it for long texts.
EARLIER = 64
# A task remembers the hashes of so many words at most.
CACHE_WORDS = 100_000


def shingle_set(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles (the whole sequence if it is shorter)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(known) > CACHE_WORDS:
        known.clear()
    for w in set(words).difference(known):
        known[w] = xxhash.xxh3_64_intdigest(w)
    ids = mix(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    return np.unique(window_hashes(ids, min(width, len(ids))) + np.uint64(min(width, len(ids))))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many texts' shingles fall in each bucket; partial sums are made in the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(BUCKETS, np.int64), {}
        for b in few_rows(batches):
            for t in b["text"]:
                np.add.at(total, _bucket(shingle_set(t, width, known)), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    found = sums.toArrow()  # at most BUCKETS rows, as columns: row objects would take twenty times the memory
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each text's set size, fingerprint, parity bits, rare-first prefix, and how common its prefix is."""
    counts = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for b in few_rows(batches):
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):
                s = shingle_set(text, width, known)
                n = len(s)
                prefix = s[np.lexsort((s, counts.value[_bucket(s)]))][:n - -(-percent * n // 100) + 1]
                odd = np.bincount((s % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
                rows.append((doc, n, xxhash.xxh3_128_digest(s.tobytes()), np.packbits(odd.astype(np.uint8)).view(np.int64),
                             prefix.view(np.int64), int(counts.value[_bucket(prefix)].sum()) // max(1, len(prefix))))
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)],
                                             ["doc_id", "n", "print", "bits", "prefix", "common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, print binary, bits array<long>, prefix array<long>, common long")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int, label: str) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts reach the similarity, each computed once."""
    wanted = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), label + "-ids")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        last, right = None, None
        for p in few_rows(batches):
            fits = []
            for x, y in zip(p["text_a"], p["text_b"]):
                if right is None or y != last:
                    last, right = y, shingle_set(y, width, known)
                left = shingle_set(x, width, known)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                fits.append(shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([pa.array([*compress(p[c], fits)], pa.int64()) for c in ("a", "b")], ["a", "b"])

    return materialize(both.mapInArrow(run, "a long, b long").distinct(), label)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and parity bits of two sets allow the similarity.

    Every bit that differs stands for at least one shingle that only one of the sets has.
    """
    differ = " + ".join(f"bit_count({x}.bits[{i}] ^ {y}.bits[{i}])" for i in range(PARITIES // 64))
    return F.expr(f"100 * least({x}.n, {y}.n) >= {percent} * greatest({x}.n, {y}.n)"
                  f" and {100 + percent} * ({differ}) <= {100 - percent} * ({x}.n + {y}.n)")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts linked by a shingle similarity of at least ``percent`` hundredths.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Only A-Z are lower-cased; a text of fewer than ``width`` words is one
    shingle. Null and empty texts are linked with nothing; a null id stays null.
    Rows that share an id count as one document with several texts.

    Texts with equal sets are merged first. Two others can only be similar if their
    prefixes, ordered rare first, share a shingle. In a first pass each text meets the
    next shorter one with each of its prefix shingles, and one text that many of them
    lead to: the one whose own prefix is most common, as that of a text whose edited copies
    the others are. These pairs grow with the prefixes, not with the square of a group, and
    join large groups of copies. In a second pass all other prefix matches *between* the
    classes found so far are tested by length, position and parity bits inside the join,
    which gives a pair only at the first shingle that both prefixes hold. Only pairs that
    are about similar enough leave it and are verified, so no link between classes is lost.
    """
    profiles = materialize(_profiles(docs, width, percent), "shingle-profiles")
    usable = profiles.where("n > 0 and doc_id is not null")
    sets = usable.groupBy("n", "print").agg(F.min("doc_id").alias("first"))
    same = usable.select("doc_id", "n", "print").join(sets, ["n", "print"]).where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    same = materialize(same, "equal-sets")
    chosen = usable.join(sets.select("n", "print", F.col("first").alias("doc_id")), ["n", "print", "doc_id"],
                         "left_semi").dropDuplicates(["doc_id", "print"])
    chosen = materialize(chosen.select("doc_id", "n", "bits", "prefix", "common"), "distinct-sets")
    entries = chosen.select("doc_id", "n", "common", F.posexplode("prefix").alias("at", "gram"))

    shared = entries.groupBy("gram").agg(F.min(F.struct(-F.col("common"), "doc_id")).alias("head"),
                                         F.count("*").alias("c")).where("c > 1")
    placed = entries.join(shared, "gram").withColumn("part", F.expr(f"pmod(xxhash64(doc_id), ceil(c / {CHAIN}))"))
    chain = Window.partitionBy("gram", "part").orderBy("n", "doc_id")
    near = placed.select("doc_id", "head", F.lag("doc_id").over(chain).alias("before"))
    led = (near.groupBy("doc_id").agg(F.min("head").alias("head")).select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b"))
           .union(near.select("doc_id", "before").where("before is not null"))
           .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    side = chosen.select("doc_id", "n", "bits")
    tried = materialize(led.distinct().join(side.alias("x"), F.col("a") == F.col("x.doc_id"))
                        .join(side.alias("y"), F.col("b") == F.col("y.doc_id"))
                        .where(_may_link("x", "y", percent)).select("a", "b").distinct(), "neighbour-pairs")
    first = _verified(tried, docs, width, percent, "neighbour-links")

    found = components(first, "neighbour-classes")
    placed = entries.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    open_ = (placed.join(mixed.select("gram"), "gram", "left_semi").drop("common")
             .join(chosen.select("doc_id", "bits", "prefix"), "doc_id")
             .withColumn("earlier", F.expr(f"slice(prefix, 1, least(at, {EARLIER}))")).drop("prefix"))
    open_ = materialize(open_, "open-prefixes")
    x, y = open_.alias("x"), open_.alias("y")
    # At the first shingle that both hold, what they share is among the rest of either set.
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
                   & ((100 + percent) * rest >= percent * (F.col("x.n") + F.col("y.n"))) & _may_link("x", "y", percent)
                   & ~F.arrays_overlap("x.earlier", "y.earlier")).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    pairs = materialize(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "class-pairs")
    second = _verified(pairs, docs, width, percent, "class-links")

    classes = components(same.union(first).union(second), "near-duplicates").withColumnRenamed("id", "doc_id")
    return (profiles.select("doc_id", F.col("n").alias("n_shingles")).join(classes, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_class(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each class only the row of the smallest id stays.

    Repeated rows of an id count as copies: one of them stays. Rows with a null id stay.
    """
    heads = near_duplicate_classes(docs, width, percent).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
