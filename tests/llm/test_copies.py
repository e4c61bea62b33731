"""Repeated strings, passages and near-duplicate texts against brute-force versions."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from logwarden.llm import jaccard_join
from logwarden.llm.common import few_rows
from logwarden.llm.jaccard_join import near_duplicate_classes, one_of_each_class
from logwarden.llm.sentence_spans import without_repeated_spans
from logwarden.llm.suffix_buckets import without_repeated_strings
from logwarden.session import shared_dir

SCHEMA = "doc_id long, text string, n long, print string"


def corpus() -> list[tuple]:
    """Texts made up for the test: copies, edited copies, shared passages, periodic and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", ".\n"]) for _ in range(n))

    passage, base = prose(60), prose(150).split(" ")
    texts = [None, "", " \n", "one", "One", "ab " * 200, "a" * 450, prose(400)]
    texts += [prose(30) + ". " + passage + ". " + prose(40) for _ in range(6)]
    for k in range(25):
        edited = list(base)
        for _ in range(k % 7):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    return [(i * 3, t, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


def test_repeated_strings_equal_brute_force(spark, rows):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        want[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    got = without_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_repeated_strings_leave_no_staged_segments(spark):
    rng = random.Random(8)
    docs = [(i, "".join(rng.choices("abcdefgh ", k=20000))) for i in range(20)]  # random letters, made up for the test
    folder = Path(shared_dir(spark).removeprefix("file:"))
    held = set(folder.rglob("*.parquet"))
    assert without_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).count() == 20
    assert sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - held) < 100_000


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_classes_equal_brute_force(spark, rows, width, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        sets[doc] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {d: new if c == old else c for d, c in label.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_classes(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), label[d]) for d in sets}


def test_texts_just_too_different_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, verified, verify = random.Random(6), [], jaccard_join._verified
    base = [f"w{i}" for i in range(150)]
    texts = []
    for k in range(150):  # edited copies of one text, made up for the test: those with one edit link, others just do not
        words = list(base)
        for at in rng.sample(range(10, 140, 5), 3 if k % 10 else 1):
            words[at] = f"x{k}-{at}"
        texts.append((k, " ".join(words)))

    def counted(pairs, *rest):
        verified.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    got = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k if k % 10 else 0 for k in range(150)}
    assert sum(verified) < 4 * len(texts)


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 1, "x"), (2, text, 1, "x"), (2, text, 1, "x"), (3, "other", 1, "x"),
                                  (None, text, 1, "x"), (4, None, 1, "x")], SCHEMA)
    got = one_of_each_class(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 3, 4]


def test_shared_passage_stays_in_its_first_document(spark):
    passage = " ".join(f"This is sentence {w} of a passage that many share." for w in ("one", "two", "three", "four"))
    docs = spark.createDataFrame([(2, "Second begins. " + passage + " Second ends.", 1, "x"),
                                  (1, "First begins. " + passage, 1, "x"), (3, None, 1, "x"), (4, "", 1, "x"),
                                  (None, "Alone.", 1, "x")], SCHEMA)
    got = {r.doc_id: (r.text, r.n_cut) for r in without_repeated_spans(docs).collect()}
    assert got == {1: ("First begins. " + passage, 0), 2: ("Second begins. Second ends.", 4), 3: (None, 0),
                   4: ("", 0), None: ("Alone.", 0)}


def test_a_filter_on_the_result_cuts_no_text_twice(spark):
    docs = spark.createDataFrame([(1, "One. Two.", 1, "x")], SCHEMA)
    left = without_repeated_spans(docs).where("n_cut = 0 or trim(text) <> ''").select(docs.columns)
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.text for r in left.collect()] == ["One. Two."]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "One. Two.", "a"), (2, "One. Two.", "b")], "doc_id long, text string, cuts string")
    assert {r.cuts for r in without_repeated_spans(docs).collect()} == {"a", "b"}


def test_long_sentences_and_short_last_ones_are_cut(spark):
    long = " ".join(f"word{i}" for i in range(55)) + ". "
    ending = " ".join(f"item{i}" for i in range(24)) + ". Then it ends. "
    docs = spark.createDataFrame([(1, "One begins. " + long + "One goes on. " + ending + "One closes.", 1, "x"),
                                  (2, "Two begins. " + long + "Two goes on. " + ending + "Two closes.", 1, "x")], SCHEMA)
    got = {r.doc_id: (r.text, r.n_sentences, r.n_cut) for r in without_repeated_spans(docs).collect()}
    assert got[1][1:] == (6, 0)
    assert got[2] == ("Two begins. Two goes on. Two closes.", 6, 3)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert without_repeated_strings(none).count() == 0
    assert near_duplicate_classes(none).count() == 0
    assert without_repeated_spans(none).count() == 0


def test_workers_hold_few_texts_and_words():
    batches = (pa.RecordBatch.from_pydict({"doc_id": [*range(1200)], "text": [f"text {i} " * 99 for i in range(1200)]}) for _ in range(2))
    before, sizes = pa.total_allocated_bytes(), []
    for rows in few_rows(batches):
        sizes.append(len(rows["text"]))
    assert sizes == 2 * [500, 500, 200]
    assert rows["doc_id"][-1] == 1199 and pa.total_allocated_bytes() == before

    known = {}
    for k in range(200):
        found = jaccard_join.shingle_set(" ".join(f"w{k}x{i}" for i in range(1000)), 5, known)
        assert len(found) == 996 and len(known) <= 102_000
    assert np.array_equal(found, jaccard_join.shingle_set(" ".join(f"W199x{i}" for i in range(1000)), 5, {}))
