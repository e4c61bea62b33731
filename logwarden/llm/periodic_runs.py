"""Finds stretches of a text in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logwarden.llm.common import mix

# Texts are searched together until they hold this many words.
WORDS_AT_ONCE = 200_000


def _diagonals(place: np.ndarray, grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, lag) of the unbroken diagonals on which each gram equals its nearest earlier occurrence.

    A diagonal is open while one position after the other matches at the same lag.
    It ends at the first position that does not. Lags above ``width`` are left out.
    """
    order = np.argsort(grams, kind="stable")
    lag = np.zeros(len(place), np.int64)
    lag[order[1:]] = np.where(grams[order[1:]] == grams[order[:-1]], place[order[1:]] - place[order[:-1]], 0)
    near = (lag > 0) & (lag <= width)
    place, lag = place[near], lag[near]
    breaks = np.flatnonzero((place[1:] != place[:-1] + 1) | (lag[1:] != lag[:-1])) + 1
    opens, ends = np.r_[:min(len(place), 1), breaks], np.r_[breaks, len(place)][:len(breaks) + min(len(place), 1)]
    return place[opens], place[ends - 1], lag[opens]


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs in a sequence of word numbers, by start, then period.

    A run repeats its smallest period at least ``times`` times (3 or more) over at least
    ``least`` words. Its words match those one period before, which gives a diagonal of
    matches. Following every earlier occurrence of every word would take time that grows
    with the square of a frequent word's count. So a position counts as a match only if
    the ``width`` words from it on occurred before, for widths that double. A run of
    period p <= width holds such matches, and within it the nearest earlier occurrence
    lies exactly one period back; so one lag for each position finds every run.
    """
    if times < 3:
        raise ValueError("a run repeats its period three times at least")
    place, grams, out = np.arange(len(words)), words, []
    width, lowest, shortest = 1, 0, least * (times - 1) // times
    while True:
        again = np.bincount(grams)[grams] > 1  # what occurs once here does so in all longer strings
        place, grams = place[again], grams[again]
        if not len(place):
            break
        if 2 * width > shortest:
            first, last, lag = _diagonals(place, grams, width)
            length = last - first + width + lag
            good = (lag > lowest) & (length >= np.maximum(least, times * lag))
            out.append(np.c_[first - lag, length, lag][good])
            lowest = width
        number = np.full(len(words) + width, -1)
        number[place] = grams
        after = number[place + width]
        place, pairs = place[after >= 0], (grams * (grams.max() + 1) + after)[after >= 0]
        grams, width = pd.factorize(mix(pairs))[0], 2 * width  # mixing keeps pairs apart and spreads them evenly
    runs = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]], least: int, times: int) -> Iterator[np.ndarray]:
    """The runs of each text. All are searched as one sequence, with a different mark after each."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers = np.empty(int(sizes.sum()) + len(texts), np.int64)
    marks = starts + sizes
    is_word = np.ones(len(numbers), bool)
    is_word[marks] = False
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [w for t in texts for w in t]
    numbers[is_word], known = pd.factorize(flat)
    numbers[marks] = len(known) + np.arange(len(texts))
    runs = find_runs(numbers, least, times)
    edges = np.searchsorted(runs[:, 0], np.r_[starts, len(numbers)])
    for k, start in enumerate(starts):
        yield runs[edges[k]:edges[k + 1]] - [start, 0, 0]


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space. A run is a stretch in which every word equals
    the one ``period`` words before; it cannot be made longer, has no smaller period, and
    lasts at least ``least`` words and ``times`` periods. Returns one row for each row of
    ``docs``: ``doc_id``, ``runs`` (start, length and period in words, by start, then period),
    ``strongest`` (the run with most periods, then the earliest, then the shortest period;
    null without runs) and ``collapsed``, the remaining words joined by single spaces. Null
    and empty texts have no runs and collapse to an empty text. Other columns are not kept.
    """
    run_type = "struct<start: long, length: long, period: long>"

    def search(held: list[tuple]) -> pd.DataFrame:
        rows = []
        for (doc, words), runs in zip(held, _searched([w for _, w in held], least, times)):
            best = None
            if len(runs):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
                words = [w for w, over in zip(words, np.cumsum(edge)) if not over]
                runs = runs.tolist()
                best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
            rows.append((doc, [dict(zip(("start", "length", "period"), r)) for r in runs],
                         best and dict(zip(("start", "length", "period"), best)), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["doc_id", "runs", "strongest", "collapsed"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for b in batches:
            for doc, text in zip(b["doc_id"], b["text"]):
                held.append((doc, (text or "").encode("utf-8", "surrogatepass").split()))
                size += len(held[-1][1])
                if size >= WORDS_AT_ONCE:
                    yield search(held)
                    held, size = [], 0
        if held:
            yield search(held)

    # Ids travel as text: next to a null, pandas would turn whole numbers into floating-point ones.
    kind = dict(docs.dtypes)["doc_id"]
    return docs.selectExpr("cast(doc_id as string) doc_id", "text").mapInPandas(
        run, f"doc_id string, runs array<{run_type}>, strongest {run_type}, collapsed string").selectExpr(
        f"cast(doc_id as {kind}) doc_id", "runs", "strongest", "collapsed")
