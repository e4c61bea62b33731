"""Readers and writers of the stored tables (event log, audit history, file listings, polls)."""

from logwarden.sources.tables import (read_event_log, read_history, read_log_files, read_polls,
                                      read_purge_rules, scan_event_log, scan_history)

__all__ = ["read_event_log", "read_history", "read_log_files", "read_polls", "read_purge_rules",
           "scan_event_log", "scan_history"]
