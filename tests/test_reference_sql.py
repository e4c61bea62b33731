"""Every report with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from logwarden.plans import loading, reports, streams
from tests.oracle import SQL_DIR, assert_same

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _job(name):
    return next(getattr(m, name) for m in (reports, loading, streams) if hasattr(m, name))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf01, name):
    df = _job(name)(spark, sf01)
    assert_same(df, sf01, (SQL_DIR / f"{name}.sql").read_text())


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = _job(name)(spark, odd)
    assert_same(df, odd, (SQL_DIR / f"{name}.sql").read_text())
