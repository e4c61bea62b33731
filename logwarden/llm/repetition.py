"""Quality rules on repetition: characters inside repeated word n-grams and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from logwarden.llm.common import frames, map_texts, mix, window_hashes

# Largest share of a text's word characters that may lie in repeats of n-grams of each length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "base_failed", "kept", "line_share", "ngram_share"]
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, line_share double, ngram_share double")


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, n), -1)
    return np.cumsum(edge[:n]) > 0


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of COLUMNS without ``doc_id``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lengths = np.fromiter((len(w) if w.isascii() else len(w.decode("utf-8", "surrogatepass")) for w in words),
                          np.int64, n)
    chars = int(lengths.sum())
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        parts = line.encode("utf-8", "surrogatepass").split()
        if parts:
            if line in seen:
                dup_lines += 1
                dup_chars += sum(len(p.decode("utf-8", "surrogatepass")) for p in parts)
            seen.add(line)
    ids = mix(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n))
    repeat_words, worst, fine = 0, 0.0, True
    for width, limit in NGRAM_LIMITS.items():
        grams = window_hashes(ids, width)
        if not len(grams):
            break
        _, first, inverse, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
        if len(first) == len(grams):
            break  # longer n-grams cannot repeat either
        if width == 5:
            repeat_words = int(_covered(np.flatnonzero(counts[inverse] > 1), width, n).sum())
        later = np.ones(len(grams), bool)
        later[first] = False
        share = float(lengths[_covered(np.flatnonzero(later), width, n)].sum()) / chars
        worst = max(worst, share)
        fine = fine and share <= limit
    failed = n < 10 or 100 * repeat_words > 20 * n
    line_share = dup_chars / chars if chars else 0.0
    return (n, chars, symbols, dup_lines, repeat_words, failed,
            not failed and fine and line_share <= LINE_LIMIT, line_share, worst)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measures repetition in every whole text and decides whether to keep it.

    Words are runs of characters other than ASCII white space. Rolling hashes of
    each n-gram length find repeats; a text is kept if it has ten words, at most a
    fifth of its words lie in 5-word windows found twice, and the characters in
    later copies of n-grams and lines stay under NGRAM_LIMITS and LINE_LIMIT.
    Null and empty texts have no words and are not kept. Every row gives one row,
    repeated rows too; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from frames(((i, *measure(t)) for b in batches for i, t in zip(b["doc_id"], b["text"])), COLUMNS)

    return map_texts(docs, run, SCHEMA)
