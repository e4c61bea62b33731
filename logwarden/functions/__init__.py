"""Scalar Column expressions shared by the operators; all run JVM-side."""

from logwarden.functions.names import (is_valid_segment_name, retention_cutoff, segment_names,
                                       segment_stem, segment_time, segment_time_or_sentinel)
from logwarden.functions.times import (audit_day, epoch_seconds, month_key, not_empty, ntz,
                                       seconds_between, shift_time, shifted_now, start_of_day,
                                       today)

__all__ = [
    "audit_day", "epoch_seconds", "is_valid_segment_name", "month_key", "not_empty", "ntz",
    "retention_cutoff", "seconds_between", "segment_names", "segment_stem", "segment_time",
    "segment_time_or_sentinel", "shift_time", "shifted_now", "start_of_day", "today",
]
