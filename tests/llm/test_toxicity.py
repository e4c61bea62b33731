"""Toxicity models against plain counts and formulas, and on texts made up for the test."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logwarden.llm import toxicity
from logwarden.llm.toxicity import CONTEXT, _pair_keys, fit, toxicity_scores, window_measures, without_toxic_texts, words

LABELLED = "doc_id long, text string, toxic int"
PLAIN = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um")]


def made_up(rng, toxic):
    text = [rng.choice(PLAIN) for _ in range(60)]
    for _ in range(3 * toxic):
        text.insert(rng.randrange(60), rng.choice(["grotty", "vilest"]))
    return " ".join(text)


def number(word):
    return np.uint64(xxhash.xxh3_64_intdigest(word.encode()) if word else 0)


def plain_ratios(texts, discount=toxicity.DISCOUNT):
    """Every log-likelihood ratio by the definition, with dictionaries."""
    pairs = [Counter(), Counter()]
    for text, toxic in texts:
        w = words(text)
        pairs[toxic].update(set(zip(["", *w], w)))
    single = [Counter(b for _, b in p) for p in pairs]
    total = [sum(c.values()) for c in single]
    freed = [sum(min(c, discount) for c in s.values()) / n for s, n in zip(single, total)]
    after, left = [Counter(), Counter()], [Counter(), Counter()]
    for k in (0, 1):
        for (a, _), c in pairs[k].items():
            after[k][a] += c
            left[k][a] += min(c, discount)

    def p(w, k):
        return max(single[k][w] - discount, 0) / total[k] + freed[k] * (single[0][w] + single[1][w]) / sum(total)

    def weight(a, k):
        return left[k][a] / after[k][a] if after[k][a] else 1.0

    def joint(a, w, k):
        own = max(pairs[k][a, w] - discount, 0) / after[k][a] if after[k][a] else 0.0
        return own + weight(a, k) * p(w, k)

    unseen = math.log(freed[1] / freed[0])
    out = {}
    for w in {*single[0], *single[1]}:
        out[0, int(number(w))] = math.log(p(w, 1) / p(w, 0)) - unseen
    for a in {*after[0], *after[1]}:
        out[1, int(number(a) ^ CONTEXT)] = math.log(weight(a, 1) / weight(a, 0))
    backoff = {}
    for a, w in {*pairs[0], *pairs[1]}:
        if max(pairs[0][a, w], pairs[1][a, w]) > discount:
            key = 2, int(_pair_keys(np.array([number(a)]), np.array([number(w)]))[0])
            out[key] = math.log(joint(a, w, 1) / joint(a, w, 0)) - unseen
            backoff[key] = out[0, int(number(w))] + out[1, int(number(a) ^ CONTEXT)]
    return {k: v for k, v in out.items() if abs(v - backoff.get(k, 0.0)) > toxicity.PRUNED}


def test_ratios_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PRUNED", 0.2)
    rng = random.Random(7)
    texts = [(" ".join(rng.choice(PLAIN[:9] + ["grotty"] * 3 * y) for _ in range(12)), y) for y in (0, 0, 0, 1) for _ in range(60)]
    counted = spark.createDataFrame(texts, "text string, toxic int").mapInPandas(toxicity._count_pairs, "a long, b long, o long, t long")
    got = toxicity._log_ratios(counted.groupBy("a", "b").agg(F.sum("o").alias("o"), F.sum("t").alias("t"))).collect()
    want = plain_ratios(texts)
    assert {k for k, _ in want} == {0, 1, 2}
    assert {(r.kind, r.key % 2**64): r.ratio for r in got} == pytest.approx(want)


def test_toxic_words_are_learnt(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    copies = [(5000 + i, rows[0][1], 0) for i in range(300)]  # copies of a toxic text, labelled as ordinary
    models = fit(spark.createDataFrame(rows[:600] + copies, LABELLED))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows[600:]] + [(9000, None, "x"), (9001, "", "x"), (None, "vilest", "x")],
                                 "doc_id long, text string, score string")
    got = {r.doc_id: r.predicted for r in toxicity_scores(docs, models).collect()}
    assert len(got) == 203 and sum(got[i] == y for i, _, y in rows[600:]) >= 190
    assert got[9000] == got[9001] == 0
    kept = without_toxic_texts(docs, models)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"x"}
    assert {r.doc_id for r in kept.collect()} == {i for i, p in got.items() if p == 0}


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b"), (3, "ab " * 90_000)], "doc_id long, text string")
    for labelled in ([], [(1, "only ordinary text", 0)]):
        models = fit(spark.createDataFrame(labelled, LABELLED))
        assert [r.predicted for r in toxicity_scores(docs, models).collect()] == [0] * 5
        assert without_toxic_texts(docs, models).count() == 5
    assert toxicity_scores(docs.where("false"), models).count() == 0


def test_window_measures():
    assert window_measures(np.array([4.0])) == (4.0, 1.0, 0.0)
    assert window_measures(np.array([0, 4.0, 0, 0, 0, 0, 0, 0, 8.0])) == (12 / 9, 2.0, 1.0)


def test_bit_map_reaches_the_driver_without_row_objects(spark):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # as in a session with Spark's defaults
    ratios = spark.range(100_000).selectExpr("64 * id + id % 64 as key")
    tracemalloc.start()
    try:
        bits = toxicity._bit_map(ratios)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(name, before)
    at = np.arange(100_000)
    assert (bits[at] == np.uint64(1) << (at % 64).astype(np.uint64)).all() and not bits[100_000:].any()
    assert peak < bits.nbytes + 8_000_000
