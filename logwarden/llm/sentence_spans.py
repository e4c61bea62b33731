"""Removes passages that repeat across documents, found by runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.common import few_rows
from logwarden.sources.storage import materialize

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
WORD = re.compile(r"\S+")


def sentences(text: str | None) -> list[str]:
    """The sentences and lines of a text; joined, they give the text again."""
    return [s for s in SENTENCE.findall(text or "") if s]


def pieces(text: str | None, words: int) -> tuple[list[str], list[int]]:
    """The sentences of a text, and the number of the sentence that each piece belongs to.

    A sentence of at least twice ``words`` words is a passage of its own: it gives
    pieces of ``words`` words, counted from its start, and one of the rest.
    """
    parts, owners = [], []
    for n, sentence in enumerate(sentences(text)):
        starts = [0]
        if len(sentence) >= 4 * words - 1:
            begins = [m.start() for m in WORD.finditer(sentence)]
            if len(begins) >= 2 * words:
                starts += begins[words::words]
        parts += [sentence[i:j] for i, j in zip(starts, [*starts[1:], len(sentence)])]
        owners += [n] * len(starts)
    return parts, owners


def spans(parts: list[str], least: int, words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first, end) of the shortest runs of ``least`` pieces and ``words`` words from and up to each piece.

    Together they cover every passage that is long enough, whatever stands around it.
    """
    split = [p.lower().split() for p in parts]
    filled = [i for i, s in enumerate(split) if s]
    sizes = np.cumsum([0, *(len(split[i]) for i in filled)])
    places = np.arange(len(filled) + 1)
    ends = np.maximum(places + least, np.searchsorted(sizes, sizes + words))
    firsts = np.minimum(places - least, np.searchsorted(sizes, sizes - words, "right") - 1)
    runs = {(k, end) for k, end in enumerate(ends.tolist()) if end <= len(filled)}
    runs.update((k, end) for end, k in enumerate(firsts.tolist()) if k >= 0)
    texts = [" ".join(split[i]) for i in filled]
    for k, end in sorted(runs):
        run = "\n".join(texts[k:end])
        yield xxhash.xxh3_64_intdigest(run.encode("utf-8", "surrogatepass")) - (1 << 63), filled[k], filled[end - 1] + 1


def without_repeated_spans(docs: DataFrame, least: int = 2, words: int = 20) -> DataFrame:
    """Cuts every sentence covered by a run of sentences that already occurs earlier.

    A run has at least ``least`` sentences and ``words`` words; case and spacing do not
    matter. Sentences of twice ``words`` words count as several and can be cut in part.
    The first occurrence (smallest ``doc_id``, then position) stays. Returns the input's
    columns with the remaining ``text``, ``n_sentences``, and ``n_cut``, the sentences
    that lost text. Null texts stay null. Rows with the same id and
    text are one document: they lose the same sentences, and both stay.
    """
    keyed = docs.withColumns({"_print": F.xxhash64("text"), "_doc": F.coalesce("doc_id", F.lit(-(1 << 63)))})

    kinds = {"hash": pa.int64(), "_doc": pa.int64(), "_print": pa.int64(), "i": pa.int32(), "end": pa.int32()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_rows(batches):
            rows = [(h, d, p, i, end) for d, p, t in zip(b["_doc"], b["_print"], b["text"])
                    for h, i, end in spans(pieces(t, words)[0], least, words)]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds.values())], [*kinds])

    runs = materialize(keyed.select("_doc", "_print", "text").mapInArrow(
        find, "hash long, _doc long, _print long, i int, end int"), "sentence-runs")
    place = F.struct("_doc", "_print", "i")
    heads = runs.groupBy("hash").agg(F.min(place).alias("head"), F.max(place).alias("last")).where("head <> last")
    cuts = (runs.join(heads, "hash").where(place != F.col("head")).groupBy("_doc", "_print")
            .agg(F.collect_set(F.struct("i", "end")).alias("_cuts")))

    @F.pandas_udf("text string, n_sentences int, n_cut int")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, found):
            parts, owners = pieces(text, words)
            gone = np.zeros(len(parts), bool)
            for r in ranges if ranges is not None else ():
                gone[r["i"]:r["end"]] = True
            rows.append((None if text is None else "".join(p for p, g in zip(parts, gone) if not g),
                         len(set(owners)), len({n for n, g in zip(owners, gone) if g})))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_cut"])

    # Marked so that a later filter on the result does not cut every text a second time, in workers of its own.
    cut = cut.asNondeterministic()
    left = keyed.join(cuts, ["_doc", "_print"], "left").withColumn("_cut", cut("text", "_cuts"))
    return left.withColumns({c: F.col(f"_cut.{c}") for c in ("text", "n_sentences", "n_cut")}).select(
        *docs.columns, *(c for c in ("n_sentences", "n_cut") if c not in docs.columns))
