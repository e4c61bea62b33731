"""Document ids next to nulls: whole numbers above 2^53 keep their last digit."""

from __future__ import annotations

import pytest

from logwarden.llm.byte_pairs import byte_pair_ids
from logwarden.llm.jaccard_join import near_duplicate_classes
from logwarden.llm.licenses import license_notices
from logwarden.llm.packing import packed_sequences
from logwarden.llm.repetition import repetition_rules
from logwarden.llm.suffix_buckets import without_repeated_strings

BIG = 9007199254740993
NOTICE = "Licensed under the Apache License, Version 2.0"


@pytest.mark.parametrize("operator", [byte_pair_ids, near_duplicate_classes, license_notices, packed_sequences, repetition_rules,
                                      without_repeated_strings])
def test_large_ids_next_to_nulls(spark, operator):
    docs = spark.createDataFrame([(None, NOTICE), (BIG, NOTICE), (3, NOTICE)], "doc_id long, text string").coalesce(1)
    got = operator(docs)
    assert dict(got.dtypes)["doc_id"] == "bigint"
    assert {r.doc_id for r in got.collect()} == {None, BIG, 3}
    assert operator(docs.limit(0)).count() == 0
