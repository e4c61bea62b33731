"""Packs tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwarden.llm.common import few_rows

CAPACITY = 2048
END_ID = 1
# A piece of n tokens costs LINEAR * n + n * n: the dense layers, then attention within the piece.
LINEAR = 6 * 1024
FULL = np.iinfo(np.int64).max
BLOCK_TOKENS = 4_000_000
CACHE_WORDS = 300_000
CHARS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 1000
# New words are handed to the tokenizer in groups, because each result it returns costs time.
WORDS_AT_ONCE = 200
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def balance(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths: (document, start, length, sequence, offset) for each piece.

    Whole sequences are cut off long documents first. The rests go, in descending
    order, to the sequence of lowest cost that has room for them; a rest that fits
    nowhere is cut over the sequences with most room. There are as few sequences as the
    tokens allow, so a block is padded by less than one sequence.
    """
    out, rests, made = [], [], 0
    for i, n in enumerate(lengths):
        full = n // capacity
        out += [(i, k * capacity, capacity, made + k, 0) for k in range(full)]
        made += full
        if n % capacity:
            rests.append((n % capacity, i, full * capacity))
    rests.sort(key=lambda r: (-r[0], r[1]))
    total = sum(r[0] for r in rests)
    count = -(-total // capacity)
    # Sequences by the room they have left: a heap of (cost, sequence, used) for each size, and its lowest cost.
    heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
    least = np.full(capacity + 1, FULL)

    def put(room: int, item: tuple[int, int, int]) -> None:
        if room:
            heapq.heappush(heaps[room], item)
            least[room] = heaps[room][0][0]

    for s in range(count):  # the last sequence is only as long as needed
        put(capacity if s < count - 1 else total - (count - 1) * capacity, (0, s, 0))
    for n, i, start in rests:
        while n:
            room = n + int(least[n:].argmin())
            if least[room] == FULL:  # no sequence has room for all of it
                room = int(np.flatnonzero(least < FULL)[-1])
            cost, s, used = heapq.heappop(heaps[room])
            least[room] = heaps[room][0][0] if heaps[room] else FULL
            size = min(n, room)
            out.append((i, start, size, made + s, used))
            put(room - size, (cost + LINEAR * size + size * size, s, used + size))
            start += size
            n -= size
    return out


class _Table:
    """The token ids of many strings, in flat arrays."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def add(self, names: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(names, range(len(self.sizes), len(self.sizes) + len(names))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(names), np.int64)])

    def most_used(self, count: int) -> _Table:
        """A table of the ``count`` strings that were used most."""
        at = np.sort(np.argsort(-self.uses, kind="stable")[:count])
        chosen = np.zeros(len(self.uses), bool)
        chosen[at] = True
        out = _Table()
        out.add(list(compress(self.numbers, chosen)), self.joined(at), self.sizes[at])
        out.uses = self.uses[at]
        return out

    def find(self, names: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, names), np.int64, len(names))

    def joined(self, at: np.ndarray) -> np.ndarray:
        """The ids of the strings with these numbers, one after the other."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Encodes texts from the ids of their words.

    The tokenizer drops white space and never joins characters across it, so each word is
    encoded once and remembered; beyond CACHE_WORDS words, the half used most stays. It never joins a word with the
    punctuation after it either, and ignores case. Lower-case ASCII letters pass its
    normaliser and splitter as they are, so such words go straight to its merges, many at
    a time: the marked last token of each tells them apart.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.words = _Table()

    def _learn(self, new: list[str]) -> None:
        cores = [w.rstrip(punctuation) for w in new]
        # The dotted capital I ends in a combining dot once lower-cased, which joins the punctuation after it.
        cores = [c if c[-1:].lower().isalnum() else w for c, w in zip(cores, new)]
        ends = [w[len(c):] for c, w in zip(cores, new)]
        cores = [c.lower() if c.isascii() else c for c in cores]
        unknown = set(cores).union(ends).difference(self.words.numbers)
        plain = [w for w in unknown if w.isascii() and w.isalpha()]
        groups = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        found = self.merges.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in found)])
        self.words.add(plain, ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        others = list(unknown.difference(plain))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.words.add(others, np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())), sizes)
        rest = [i for i, w in enumerate(new) if w not in self.words.numbers]
        at = np.stack([self.words.find([cores[i] for i in rest]), self.words.find([ends[i] for i in rest])], axis=1)
        self.words.add([new[i] for i in rest], self.words.joined(at.ravel()), self.words.sizes[at].sum(axis=1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, followed by END_ID."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words.numbers) > CACHE_WORDS:
            self.words = self.words.most_used(CACHE_WORDS // 2)
        new = set().union(*split).difference(self.words.numbers)
        if new:
            self._learn(list(new))
        out = []
        for words in split:
            at = self.words.find(words)
            self.words.uses[at] += 1
            out.append(np.append(self.words.joined(at), np.uint32(END_ID)))
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Packs all documents into sequences of at most CAPACITY tokens; one row for each piece.

    A document is its ids followed by END_ID; null and empty texts are END_ID alone.
    Each task packs the documents it reads in blocks of BLOCK_TOKENS, so nothing is
    shuffled and memory stays bounded. ``sequence_id`` joins the partition's number
    and a counter; ``docs`` should come from stored files, whose partitions are the
    same when a task is run again. Repeated rows are packed as often as they occur.
    ``with_ids`` adds each piece's ``ids``. ``tokenizer_path`` must be readable on
    every executor; it defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    names = COLUMNS + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        base = TaskContext.get().partitionId() << 36
        held: list[tuple] = []
        size = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal base
            placed = balance([len(ids) for _, ids in held])
            for at in range(0, len(placed), ROWS_AT_ONCE):
                rows, pieces = [], []
                for i, start, n, s, offset in placed[at:at + ROWS_AT_ONCE]:
                    doc, ids = held[i]
                    pieces.append(ids[start:start + n])
                    rows.append((doc, start, n, zlib.crc32(pieces[-1].tobytes()), len(ids), base + s, offset))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, names)
            base += max((p[3] for p in placed), default=-1) + 1

        for few in few_rows(batches):
            ids, texts = few["doc_id"], [t or "" for t in few["text"]]
            # Texts are encoded together until they hold CHARS_AT_ONCE characters.
            part = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                for i, tokens in zip(at, encoder.encode([texts[i] for i in at])):
                    held.append((ids[i], tokens))
                    size += len(tokens)
                    if size >= BLOCK_TOKENS:
                        yield from block()
                        held.clear()
                        size = 0
        yield from block()

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<long>" * with_ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
