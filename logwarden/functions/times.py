"""Time bounds of the audit and purge windows, as literals Catalyst can push down.

All stored times are wall-clock ``TIMESTAMP_NTZ`` values.  Window bounds are
computed once on the driver from the job's explicit ``as_of`` and enter plans
as ``TIMESTAMP_NTZ`` literals, so range predicates on the raw column reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz(value: datetime | date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def date_lit(value: date | datetime) -> Column:
    """A ``DATE`` literal."""
    return F.expr(f"DATE '{value:%Y-%m-%d}'")


def today(as_of: datetime) -> datetime:
    """Start of the day of ``as_of``."""
    return datetime(as_of.year, as_of.month, as_of.day)


def audit_day(as_of: datetime, offset_s: int = 0) -> datetime:
    """Start of the audited day: the day before ``as_of + offset_s``."""
    return today(as_of + timedelta(seconds=offset_s)) - timedelta(days=1)


def start_of_day(ts: Column | str) -> Column:
    """Midnight of a timestamp's day, still ``TIMESTAMP_NTZ``."""
    return F.to_date(ts).cast("timestamp_ntz")


def month_key(ts: Column | str) -> Column:
    """``yyyymm`` of a timestamp as an int, the history partition key."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def not_empty(s: Column | str) -> Column:
    """True for a non-empty string; whitespace counts as content, NULL stays NULL."""
    return F.length(s) > 0


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time, independent of time zone."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), ts)


def within(ts: Column | str, lo: datetime, hi: datetime) -> Column:
    """``lo <= ts < hi`` with literal bounds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def strictly_within(ts: Column | str, lo: datetime, hi: datetime) -> Column:
    """``lo < ts < hi`` with literal bounds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts > ntz(lo)) & (ts < ntz(hi))


def shift_time(ts: Column | str, unit: str, n: int) -> Column:
    """``ts`` moved by ``n`` units (``DAY``, ``HOUR``, ``SECOND``...), staying wall-clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add(unit, F.lit(n), ts)


def shifted_now(as_of: datetime, offset_s: int = 0) -> Column:
    """The job clock plus the audit offset, as a literal (row times are never shifted)."""
    return ntz(as_of + timedelta(seconds=offset_s))
