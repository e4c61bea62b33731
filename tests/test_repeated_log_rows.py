"""Finding log rows that were stored more than once."""

from datetime import datetime

from logwarden.operators.activity import duplicate_log_rows, split_possible_copies
from logwarden.schema import EVENT_LOG_SCHEMA


def test_only_possible_copies_are_compared_as_whole_rows(spark):
    # Rows made up for the test; in the last two, the same text stands in different columns, next to a null.
    blank = dict.fromkeys(EVENT_LOG_SCHEMA.names) | {"source": "a", "event_time": datetime(2025, 11, 3)}
    rows = [blank | {"id": i} for i in (1, 2, 2, 2, 3)] + [blank | {"id": 4, "metadata": "x"}, blank | {"id": 4, "data": "x"}]
    log = spark.createDataFrame([tuple(r.values()) for r in rows], EVENT_LOG_SCHEMA)
    possible, others = split_possible_copies(log)
    assert {1, 3} <= {r.id for r in others.collect()}
    assert possible.where("id = 2").count() == 3 and possible.count() + others.count() == 7
    assert [(r.id, r.copies) for r in duplicate_log_rows(log).collect()] == [(2, 3)]
