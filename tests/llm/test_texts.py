"""Operators that judge, encode or pack single texts."""

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from logwarden.llm import packing
from logwarden.llm.byte_pairs import Codec, byte_pair_ids
from logwarden.llm.licenses import full_texts, license_notices
from logwarden.llm.packing import LINEAR, WordEncoder, balance, packed_sequences
from logwarden.llm.repetition import measure, repetition_rules
from logwarden.llm.secret_scan import secret_findings, train_forest, without_secrets

SCHEMA = "doc_id long, text string, score string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (3, " \n", "x"), (None, "Word's  end\n\n 12é!", "x"), (4, "ab" * 30_000, "x")]


def test_byte_pairs_equal_the_tokenizer_library(spark):
    codec = Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["'", "s", "re", "e", "ll", " ", "  ", "\n", "é", "1", "²", "!", "\x1c", "中", "🙂", "d", "the"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert codec.encode(text) == own.encode_ordinary(text), repr(text)
    got = byte_pair_ids(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for _, t, _ in ODD)


def test_packing_places_every_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(["Tree", "runs,", "naïve", "x1"]) for _ in range(rng.choice([0, 5, 700, 3000]))), "x")
            for i in range(60)] + [(99, None, "x")]
    got = packed_sequences(spark.createDataFrame(docs, SCHEMA).coalesce(2), with_ids=True).toPandas()
    for doc, text, _ in docs:
        pieces = got[got.doc_id == doc].sort_values("start")
        ids = np.concatenate([np.asarray(x, "<u4") for x in pieces.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
        assert pieces.ids_crc32.tolist() == [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in pieces.ids]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 2048
    assert got.sequence_id.nunique() <= got.length.sum() / 2048 + 2


def test_words_are_encoded_as_the_tokenizer_does():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    parts = [*"abXs'-_=<&*.,!9 \n\t", "'re", "\u0301", "\u0338", "é", "İ", "Σ", "²", "\x01", "\xa0", "中", "🙂", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_a_full_word_table_keeps_the_words_used_most(monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 100)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k in range(20):
        text = "often " * 5 + " ".join(f"Once{k}x{i}," for i in range(30))
        assert encoder.encode([text])[0].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert len(encoder.words.numbers) <= 100 + 3 * 31
    learnt = []
    monkeypatch.setattr(encoder, "_learn", lambda new, learn=encoder._learn: (learnt.extend(new), learn(new)))
    for k in range(20, 30):
        encoder.encode(["often " + " ".join(f"Once{k}x{i}," for i in range(30))])
    assert len(learnt) == 300 and "often" not in learnt


def test_plain_words_skip_the_normaliser():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, seen = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            seen.extend(words)
            return whole.encode_batch_fast(words, **options)

    encoder.tokenizer = Recorder()
    text = "Runs runs, runs*** naïve tree&&& x1"
    assert encoder.encode([text])[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
    assert sorted(seen) == ["", "&&&", "***", ",", "naïve", "x1"]


def test_documents_go_to_the_cheapest_sequence_with_room():
    rng = random.Random(9)
    for _ in range(60):
        lengths = [rng.choice([1, 3, 17, 40, rng.randint(1, 250)]) for _ in range(rng.randint(0, 80))]
        pieces = balance(lengths, 100)
        whole = max((s for *_, s, _ in pieces), default=-1) + 1
        assert whole == sum(-(-n // 100) for n in [sum(lengths)])
        held: dict[int, list[int]] = {}
        room = {s: 100 for s in range(whole)}
        if whole:
            room[whole - 1] = sum(lengths) - 100 * (whole - 1)
        cut = {(i, start) for i, start, *_ in pieces}
        for i, start, n, s, offset in pieces:
            if n == 100 and s < sum(x // 100 for x in lengths):  # a whole sequence cut off a long document
                held[s] = [n]
                continue
            open_ = {k: sum(LINEAR * x + x * x for x in held.get(k, [])) for k in room
                     if k >= sum(x // 100 for x in lengths) and room[k] - sum(held.get(k, [])) >= lengths[i] - start}
            if open_:  # no document is cut while a sequence has room for it
                assert n == lengths[i] - start and open_[s] == min(open_.values())
            assert offset == sum(held.setdefault(s, []))
            held[s].append(n)
        assert len(cut) == len(pieces) and {k: sum(v) for k, v in held.items()} == room


def test_repetition_measures(spark):
    words = [f"w{i}" for i in range(40)]
    assert measure(" ".join(words))[:7] == (40, 110, 0, 0, 0, False, True)
    twice = measure(" ".join(words[:10] + words[:10]) + "\n#a b\n#a b")
    assert twice[:6] == (24, 46, 2, 1, 20, True) and not twice[6]
    got = repetition_rules(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(got) == len(ODD) and not any(r.kept for r in got)


def test_secrets_are_masked_and_hashes_stay(spark):
    # Credentials made up for the test.
    secret = "0a1b9c8d7e6f5a4b3c2d1e0f9a8b7c6d5e4f3a2b"
    docs = spark.createDataFrame([(1, f'set token = "{secret}" here', "x"), (2, "see src/main/resources/index now", "x"),
                                  (3, None, "x"), (4, "", "x")], SCHEMA)
    forest = train_forest(spark)
    got = {r.doc_id: (r.text, r.n_secrets) for r in without_secrets(docs, forest).collect()}
    assert got == {1: ('set token = "[SECRET]" here', 1), 2: ("see src/main/resources/index now", 0), 3: (None, 0), 4: ("", 0)}
    assert secret_findings(docs, forest).count() == 2


def test_short_passwords_and_rows_without_an_id_are_masked(spark):
    # Credentials made up for the test.
    key = "0a1b9c8d7e6f5a4b3c2d1e0f9a8b7c6d5e4f3a2b"
    docs = spark.createDataFrame([
        (1, 'password = "Tr0ub4dor&3" and again Tr0ub4dor&3', "x"), (2, "open postgres://app:w1nt3r!@db.local/main now", "x"),
        (3, "The password: required. A secret: the sauce.", "x"), (4, "password = os.getenv('PW')", "x"),
        (None, f"token = {key}", "x"), (None, "nothing here", "x")], SCHEMA)
    got = {(r.doc_id, r.text, r.n_secrets) for r in without_secrets(docs, train_forest(spark)).collect()}
    assert got == {
        (1, 'password = "[SECRET]" and again [SECRET]', 1), (2, "open postgres://app:[SECRET]@db.local/main now", 1),
        (3, "The password: required. A secret: the sauce.", 0), (4, "password = os.getenv('PW')", 0),
        (None, "token = [SECRET]", 1), (None, "nothing here", 0)}


def test_licence_notices(spark):
    docs = spark.createDataFrame([(1, "Intro.\nlicensed under the APACHE license version 2.0\nEnd.", "x"), (2, "The license of a driver.", "x"),
                                  (3, None, "x")], SCHEMA)
    assert [(r.doc_id, r.license, r.line) for r in license_notices(docs).collect()] == [(1, "Apache-2.0", 1)]


def test_full_licences_and_notices_within_prose(spark):
    texts = {name: t for name, (t,) in full_texts().items()}
    docs = [(i, f"A library.\n\nCopyright (c) Some Author\n\n{texts[name]}\nint main;", "x") for i, name in enumerate(sorted(texts))]
    prose = "We wrote this tool for our own use over many years, and it is now released under the MIT License, so that all can use it."
    got = license_notices(spark.createDataFrame([*docs, (99, prose, "x")], SCHEMA)).collect()
    assert [(r.doc_id, r.license) for r in sorted(got, key=lambda r: r.doc_id)] == [*enumerate(sorted(texts)), (99, "MIT")]
    assert next(r.notice for r in got if r.doc_id == 99) == "released under the MIT License"
