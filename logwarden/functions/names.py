"""Segment file names: their time, validity, stems and the retention cutoff.

A segment name is valid when it has exactly one '.', an extension starting
with ``lgp`` or ``lgx`` (lower case) and a real ``yyyyMMddHHmm`` time in its
first twelve characters; seconds in the name are ignored.  A trailing newline
(as returned by some stores) is part of the extension and harmless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.config import CUTOFF_SUFFIX, FAR_FUTURE

# Twelve digits first, exactly one dot, an extension that starts lgp or lgx.
VALID_NAME_PATTERN = r"^[0-9]{12}[^.]*[.]lg[px][^.]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_segment_name(name: Column | str) -> Column:
    """True when the name is a well-formed segment name with a real time."""
    return F.coalesce(segment_time(name).isNotNull(), F.lit(False))


def segment_time(name: Column | str) -> Column:
    """The time a valid segment name covers, else NULL."""
    name = _col(name)

    def part(start: int, length: int) -> Column:
        return F.substring(name, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                      part(11, 2), F.lit(0))
    return F.when(name.rlike(VALID_NAME_PATTERN), parsed)


def segment_time_or_sentinel(name: Column | str) -> Column:
    """The segment time, or 3999-12-31 00:00:00 for names that do not parse."""
    return F.coalesce(segment_time(name), F.expr(f"TIMESTAMP_NTZ '{FAR_FUTURE:%Y-%m-%d %H:%M:%S}'"))


def segment_stem(name: Column | str) -> Column:
    """The name less its last four characters (``.lgp`` or ``.lgx``)."""
    name = _col(name)
    return F.substring(name, F.lit(1), F.greatest(F.length(name) - 4, F.lit(0)))


def retention_cutoff(border_time: Column | str, depth_days: int) -> Column:
    """Segment name below which log rows expire: the border's date minus the depth, at 23:00."""
    border_time = _col(border_time)
    return F.concat(F.date_format(F.date_sub(F.to_date(border_time), depth_days), "yyyyMMdd"),
                    F.lit(CUTOFF_SUFFIX))


def segment_names(source: Column | str, name: Column | str) -> Column:
    """Struct of a segment's ``stem``, its ``index_name`` (``<stem>.lgx``) and ``archive_name``."""
    source = _col(source)
    stem = segment_stem(name)
    return F.struct(stem.alias("stem"), F.concat(stem, F.lit(".lgx")).alias("index_name"),
                    F.concat(source, F.lit("_"), stem, F.lit(".zip")).alias("archive_name"))
