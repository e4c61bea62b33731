"""Byte-level BPE: encodes texts by a table of ranks and decodes the ids again."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logwarden.llm.common import frames, map_texts

LETTER, NUMBER, SPACE, BLANK, OTHER = range(5)
# Code points with the Unicode property White_Space, without the plain space.
WHITE_SPACE = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHE_ENTRIES = 300_000


def codepoint_classes() -> np.ndarray:
    """The class of every code point: letter, number, plain space, other white space, anything else."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = BLANK
    table[32] = SPACE
    return table


def boundaries(text: str, classes: np.ndarray) -> np.ndarray:
    """Start offsets (in code points) of the pieces of ``text``, and its length at the end.

    The splitting automaton remembers at most three code points, so composing the
    transition functions of any longer stretch gives a constant function. The scan
    over the text therefore reduces to comparing the class array with shifted
    copies of itself:

    * a piece starts where the class changes, but a single plain space before
      other characters belongs to their piece;
    * the last character of white space before a word leaves its run;
    * an apostrophe alone between a piece and one of the endings s, t, re, ve, m,
      ll, d forms a piece with that ending.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes)
    if not n:
        return np.zeros(1, np.int64)
    kind = classes[codes]
    white = (kind == SPACE) | (kind == BLANK)
    run = np.where(white, BLANK, kind)
    start = np.ones(n + 1, bool)
    start[1:n] = run[1:] != run[:-1]
    before_word = white[:-1] & ~white[1:]
    start[:n - 1] |= before_word
    start[1:n] &= ~(before_word & (kind[:-1] == SPACE))
    for i in np.flatnonzero((codes[:-1] == 39) & (kind[1:] == LETTER) & start[:n - 1]):
        ending = text[i + 1:i + 3]
        size = 1 if ending[0] in "stmd" else 2 if ending in ("re", "ve", "ll") else 0
        if size:
            start[i + 1] = False
            start[i + 1 + size] = True
    return np.flatnonzero(start)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges the neighbouring parts of lowest rank, leftmost first, until none can merge."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if middle < 0 or middle >= n or ends[middle] != end:
            continue  # one of the two parts has merged meanwhile
        ends[i], ends[middle] = end, -1
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if (p := before[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
            heapq.heappush(heap, (r, p, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return out


class Codec:
    """Encoder and decoder for one file of ranks (a base64 token and its rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.classes = codepoint_classes()
        self.cache: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        cuts = boundaries(text, self.classes).tolist()
        ids: list[int] = []
        cache = self.cache
        for a, b in zip(cuts, cuts[1:]):
            piece = text[a:b]
            found = cache.get(piece)
            if found is None:
                found = merge(piece.encode("utf-8", "surrogatepass"), self.ranks)
                if len(piece) <= 64:
                    if len(cache) >= CACHE_ENTRIES:
                        cache.clear()
                    cache[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> tuple[bytes, np.ndarray]:
        """The bytes of the ids, and the byte offset at which each id ends."""
        parts = [self.tokens[i] for i in ids]
        return b"".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))


def byte_pair_ids(docs: DataFrame, ranks_path: str | None = None, digest: bool = False) -> DataFrame:
    """Encodes every whole text (null as empty) and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, and ``ids`` with each id's end offset in bytes
    (``ends``) and the ``decoded`` bytes; with ``digest``, SHA-256 of the ids as
    little-endian 32-bit integers and of the decoded bytes instead. One row for
    every input row. ``ranks_path`` must be readable on every executor and
    defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digest else ["ids", "ends", "decoded"])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

        def rows():
            for b in batches:
                for i, text in zip(b["doc_id"], b["text"]):
                    ids = codec.encode(text or "")
                    decoded, ends = codec.decode(ids)
                    if digest:
                        yield (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                               hashlib.sha256(decoded).hexdigest())
                    else:
                        yield i, len(ids), ids, ends, decoded

        yield from frames(rows(), names, 200)

    kinds = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, ends array<long>, decoded binary"
    return map_texts(docs, run, f"n_tokens long, {kinds}")
