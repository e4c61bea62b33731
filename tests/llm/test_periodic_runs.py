"""Periodic runs against a search over all periods, and the texts that remain."""

import random

import numpy as np
import pytest

from logwarden.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def every_run(words, least=24, times=3):
    found = {}
    for p in range(1, len(words) // times + 1):
        i = p
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - i + p >= max(least, times * p):
                found.setdefault((i - p, end - i + p), p)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,times", [(24, 3), (10, 4), (3, 3)])
def test_runs_equal_a_search_over_all_periods(least, times):
    rng = random.Random(least)
    for _ in range(800):
        n, kinds = rng.randint(0, 160), rng.choice([1, 2, 3, 6])
        words = [rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n > 5 else 0):
            start, p = rng.randrange(n), rng.randint(1, 40)
            for j in range(start + p, min(n, start + rng.randint(1, 6) * p + rng.randint(0, 9))):
                words[j] = words[j - p]
        got = find_runs(np.array(words, np.int64), least, times)
        assert [tuple(r) for r in got.tolist()] == every_run(words, least, times)


def test_texts_keep_the_first_period(spark):
    menu = "Home About Contact Imprint"
    rows = [(1, "Welcome. " + (menu + "\n") * 8 + "The end.", "x"), (2, "no repeats here", "x"), (3, None, "x"), (4, "", "x"),
            (None, "a " * 30, "x"), (9007199254740993, "b b " * 24 + "c", "x"), (2, "no repeats here", "x")]
    got = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs)), r.strongest and tuple(r.strongest))
           for r in periodic_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    assert got == {(1, f"Welcome. {menu} The end.", ((1, 32, 4),), (1, 32, 4)), (2, "no repeats here", (), None), (3, "", (), None),
                   (4, "", (), None), (None, "a", ((0, 30, 1),), (0, 30, 1)),
                   (9007199254740993, "b b c", ((0, 24, 1),), (0, 24, 1))}


def test_one_very_long_text_and_equal_neighbours(spark):
    texts = ["w " * 400_000, "x y z " * 9, "x y z " * 9]
    got = periodic_runs(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs]) for r in sorted(got)] == [(0, [(0, 400_000, 1)]), (1, [(0, 27, 3)]), (2, [(0, 27, 3)])]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
