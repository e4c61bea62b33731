"""Scores toxicity by comparing two Kneser-Ney language models, of toxic and of ordinary texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.common import few_rows, mix
from logwarden.sources.storage import bounded_broadcast, materialize

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 2.0
WINDOW = 4
# Log-likelihood ratios nearer to neutral than this are left out of the models (pruning of backoff models).
PRUNED = 1.5
# The four weights are fitted on about this many labelled texts at most, chosen by a hash of the text.
MAX_LABELLED = 20_000
# The constant weight where no labelled text is left to fit the weights: no text counts as toxic.
UNLEARNT = -4.0
# Bits of the map of known expressions that every task holds: 8 MB, whatever the corpus holds.
BITS = 1 << 26
CACHE_WORDS = 100_000
PAIRS_AT_ONCE = 400_000
CONTEXT = np.uint64(0x5851F42D4C957F2D)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _hashes(text: str | None, known: dict[str, int]) -> np.ndarray:
    """A 64-bit number for each word of a text, led by one for the start of the text."""
    found = words(text)
    if len(known) > CACHE_WORDS:
        known.clear()
    for w in set(found).difference(known):
        known[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(known.__getitem__, found), np.uint64, len(found)) if found else np.zeros(0, np.uint64)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _before(word: np.ndarray) -> np.ndarray:
    return np.r_[np.zeros(min(len(word), 1), np.uint64), word[:-1]]


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a pair of words, summed within the task."""
    known: dict[str, int] = {}
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0

    def total() -> pd.DataFrame:
        a, b, toxic = (np.concatenate(x) for x in zip(*held))
        _, at, of = np.unique(_pair_keys(a, b), return_index=True, return_inverse=True)
        t = np.bincount(of, toxic).astype(np.int64)
        return pd.DataFrame({"a": a[at].view(np.int64), "b": b[at].view(np.int64), "o": np.bincount(of) - t, "t": t})

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            b = _hashes(text, known)
            a = _before(b)
            _, at = np.unique(_pair_keys(a, b), return_index=True)
            held.append((a[at], b[at], np.full(len(at), float(toxic))))
            size += len(at)
            if size >= PAIRS_AT_ONCE:
                yield total()
                held, size = [], 0
    if size:
        yield total()


def _count_pairs_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in _count_pairs(map(pd.DataFrame, few_rows(batches))):
        yield pa.RecordBatch.from_arrays([pa.array(counts[c]) for c in counts], [*counts])


@dataclass(frozen=True)
class Models:
    """What the two models say: a table of log-likelihood ratios in the cluster, and four weights.

    ``ratios`` holds (key, kind, ratio) of words (0), of contexts' backoff weights (1) and of
    pairs of words (2). ``bits`` marks the keys that occur.
    """

    ratios: DataFrame
    bits: np.ndarray
    weights: np.ndarray


def _log_ratios(counts: DataFrame) -> DataFrame:
    """The ratios (key, kind, ratio) of both models from the counts of word pairs (a, b, o, t).

    P(w | a) is the discounted share of w after a, plus the discounted mass times P(w). P(w)
    is the discounted share of contexts that w follows, plus the discounted mass times
    its share in both classes together. Every ratio is taken relative to that of unseen words.
    """
    part = "struct({kind} as kind, {key} as key, {x} as x, {o} as o, {t} as t, {fo} as fo, {ft} as ft)"
    d, none = f"{DISCOUNT}D", "0D"
    spread = ", ".join([
        part.format(kind=0, key="b", x="0L", o="if(o > 0, 1D, 0D)", t="if(t > 0, 1D, 0D)", fo=none, ft=none),
        part.format(kind=1, key="a", x="0L", o="double(o)", t="double(t)", fo=f"least(o, {d})", ft=f"least(t, {d})"),
        f"if(greatest(o, t) > {d}, {part.format(kind=2, key='b', x='a', o='double(o)', t='double(t)', fo=none, ft=none)}, null)"])
    sums = counts.selectExpr(f"inline(array_compact(array({spread})))").groupBy("kind", "key", "x").agg(
        *(F.sum(c).alias(c) for c in ("o", "t", "fo", "ft")))
    sums = materialize(sums, "toxicity-counts")

    single = sums.where("kind = 0")
    no, nt, fo, ft = (float(v or 0) for v in single.agg(
        F.sum("o"), F.sum("t"), F.sum(F.least("o", F.lit(DISCOUNT))), F.sum(F.least("t", F.lit(DISCOUNT)))).first())
    if not no or not nt:  # one class only: nothing to compare
        return materialize(sums.where("false").selectExpr("key", "kind", "0D as ratio"), "toxicity-ratios")
    unseen = float(np.log(ft / nt) - np.log(fo / no))
    shared = f"(o + t) / {no + nt}D"
    single = single.selectExpr("key as b", f"greatest(o - {d}, 0D) / {no}D + {fo / no}D * {shared} as po",
                               f"greatest(t - {d}, 0D) / {nt}D + {ft / nt}D * {shared} as pt")
    contexts = sums.where("kind = 1").selectExpr("key as a", "o as no", "t as nt", "if(o > 0, fo / o, 1D) as wo", "if(t > 0, ft / t, 1D) as wt")
    pairs = (sums.where("kind = 2").selectExpr("x as a", "key as b", "o", "t").join(single, "b").join(contexts, "a")
             .selectExpr("a", "b", f"ln(pt / po) - {unseen}D as word", "ln(wt / wo) as weight",
                         f"ln((if(nt > 0, greatest(t - {d}, 0D) / nt, 0D) + wt * pt) / (if(no > 0, greatest(o - {d}, 0D) / no, 0D) + wo * po))"
                         f" - {unseen}D as ratio"))

    @F.pandas_udf("long")
    def pair_key(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_pair_keys(a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64)).view(np.int64))

    kept = (single.selectExpr("b as key", "0 as kind", f"ln(pt / po) - {unseen}D as ratio").where(f"abs(ratio) > {PRUNED}")
            .union(contexts.selectExpr(f"a ^ {CONTEXT}L as key", "1 as kind", "ln(wt / wo) as ratio").where(f"abs(ratio) > {PRUNED}"))
            .union(pairs.where(f"abs(ratio - word - weight) > {PRUNED}").select(pair_key("a", "b").alias("key"), F.lit(2), "ratio")))
    return materialize(kept, "toxicity-ratios")


def _bit_map(ratios: DataFrame) -> np.ndarray:
    """One bit for each remainder of a key by BITS, in 64-bit words; at most BITS / 64 rows reach the driver."""
    rows = (ratios.selectExpr(f"shiftright(key & {BITS - 1}L, 6) as at", "shiftleft(1L, cast(key & 63L as int)) as bit")
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())  # as columns: row objects take far more memory
    out = np.zeros(BITS // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _print(text: str = "text") -> Column:
    return F.xxhash64(text)


def _features(texts: DataFrame, ratios: DataFrame, bits: np.ndarray) -> DataFrame:
    """Measures of every distinct text that holds a known expression: ``print``, ``mean``, ``top``, ``next``.

    These are the mean log-likelihood ratio of a word, and the two highest means over
    separate short windows. Texts with no row have zeros. A task names the known
    expressions of its texts, with some false ones that share a bit; the join with the
    ratios drops those.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    kinds = {"print": pa.int64(), "n": pa.int32(), "at": pa.list_(pa.int32()), "keys": pa.list_(pa.int64())}

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in few_rows(batches):
            rows = []
            for key, text in zip(batch["print"], batch["text"]):
                word = _hashes(text, known)
                before = _before(word)
                keys = np.concatenate([word, before ^ CONTEXT, _pair_keys(before, word)])
                slot = keys & np.uint64(BITS - 1)
                at = np.flatnonzero((shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                if len(at):
                    rows.append((key, len(word), (at % len(word)).astype(np.int32), keys[at].view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds.values())], [*kinds])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, n, at, kind, ratio in zip(*(batch[c] for c in ("print", "n", "at", "kind", "ratio"))):
                values = np.bincount(at[kind < 2], ratio[kind < 2], n) if (kind < 2).any() else np.zeros(n)
                values[at[kind == 2]] = ratio[kind == 2]  # a known pair needs no backoff
                rows.append((key, *window_measures(values)))
            yield pd.DataFrame(rows, columns=["print", "mean", "top", "next"])

    named = texts.select(_print().alias("print"), "text").mapInArrow(name, "print long, n int, at array<int>, keys array<long>")
    once = named.groupBy("print").agg(F.first(F.struct("n", "at", "keys")).alias("x")).select("print", "x.*")
    found = once.select("print", "n", F.inline(F.arrays_zip("at", "keys"))).withColumnRenamed("keys", "key").join(ratios, "key")
    return found.groupBy("print").agg(F.first("n").alias("n"), F.collect_list(F.struct("at", "kind", "ratio")).alias("found")).select(
        "print", "n", *(F.col(f"found.{c}").alias(c) for c in ("at", "kind", "ratio"))).mapInPandas(
        measure, "print long, mean double, top double, next double")


def window_measures(values: np.ndarray) -> tuple[float, float, float]:
    """The mean of all values, and the two highest means over separate windows of WINDOW values."""
    sums = np.convolve(values, np.ones(WINDOW), "full")[:len(values)] / WINDOW
    at = int(sums.argmax())
    rest = np.r_[sums[:max(at - WINDOW + 1, 0)], sums[at + WINDOW:]]
    return float(values.mean()), float(sums[at]), float(rest.max()) if len(rest) else 0.0


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(labelled: DataFrame, most: int = MAX_LABELLED) -> Models:
    """Learns from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of all distinct texts.

    Three quarters of them give the counts; about ``most`` of the others at most set the
    weights that turn log-likelihood ratios into a probability. A pair of words counts
    once for each text. Copies of a text count as one, toxic if one of them is. Counts and
    ratios stay in the cluster, whatever their number. Without texts of both classes no
    ratio is known, and every text gets the same score, below 0.5 if there are no toxic ones.
    """
    known = labelled.where("text is not null and toxic is not null").withColumn("print", _print())
    firsts = known.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    texts = known.select("print", "doc_id", "text").join(bounded_broadcast(firsts, "labelled-texts"), ["print", "doc_id"])
    counts = texts.where("pmod(print, 4) <> 0").select("text", "toxic").mapInArrow(_count_pairs_of_rows, "a long, b long, o long, t long")
    ratios = _log_ratios(counts.groupBy("a", "b").agg(F.sum("o").alias("o"), F.sum("t").alias("t")))
    bits = _bit_map(ratios)

    others = firsts.where("pmod(print, 4) = 0")
    one_in = max(1, -(-others.count() // most))
    chosen = f"pmod(print, 4) = 0 and pmod(shiftright(print, 2), {one_in}) = 0"
    measures = others.where(chosen).select("print", "toxic").join(
        _features(texts.where(chosen), ratios, bits), "print", "left").fillna(0.0).toPandas()
    weights = np.array([UNLEARNT, 0.0, 0.0, 0.0])
    if len(measures):
        x = np.c_[np.ones(len(measures)), measures[["mean", "top", "next"]].to_numpy(float)]
        weights = _logistic(x, measures["toxic"].to_numpy(float))
    return Models(ratios, bits, weights)


def _scores(docs: DataFrame, models: Models) -> tuple[DataFrame, float]:
    """(print, score) of texts with a known expression, and the score of all others."""
    w = [float(v) for v in models.weights]
    total = w[0] + w[1] * F.col("mean") + w[2] * F.col("top") + w[3] * F.col("next")
    score = 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))
    ratios = bounded_broadcast(models.ratios, "toxicity-lookup")
    measures = _features(docs.where("text is not null").select("text"), ratios, models.bits)
    return measures.select(F.col("print").alias("_print"), score.alias("_score")), float(1 / (1 + np.exp(-w[0])))


def toxicity_scores(docs: DataFrame, models: Models) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on) to every row.

    Whole texts are scored; null and empty ones get the score of a text without
    evidence. Columns of these two names are replaced, all others stay.
    """
    scores, neutral = _scores(docs, models)
    return (docs.withColumn("_print", _print()).join(bounded_broadcast(scores, "toxicity-scores"), "_print", "left")
            .withColumn("score", F.coalesce("_score", F.lit(neutral))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop("_print", "_score"))


def without_toxic_texts(docs: DataFrame, models: Models) -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns as they are."""
    scores, neutral = _scores(docs, models)
    return (docs.withColumn("_print", _print()).join(bounded_broadcast(scores, "toxicity-scores"), "_print", "left")
            .where(F.coalesce("_score", F.lit(neutral)) < 0.5).drop("_print", "_score"))
