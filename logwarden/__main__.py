"""Command line: run one job or report over a deployment folder.

    python -m logwarden REPORT ROOT [--as-of 2025-12-17T12:00:00] [--out PATH] [--show N]
    python -m logwarden --list

Reports print their first rows, or are written as Parquet with ``--out``.
Table jobs (``daily_change_audit``, ``retention_cleanup``, ...) change ROOT's tables.
Archives go to ``--archive-dir`` (default ``ROOT/archive``).  The border-triggered
maintenance keeps its results and its progress below ``ROOT/triggered``, so a later
run handles new polls only.
The clock is ``--as-of`` when given, else the current UTC time.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from logwarden.plans import (archiving, audit_jobs, cleanup, loading, maintenance, object_index, polling,
                             reports, streams)
from logwarden.plans.layout import Tables
from logwarden.session import build_session
from logwarden.streaming.maintenance import border_triggered_maintenance

TABLE_JOBS = {
    "daily_change_audit": audit_jobs.daily_change_audit,
    "audit_day_replace": audit_jobs.audit_day_replace,
    "history_backfill": audit_jobs.history_backfill,
    "audit_catch_up": audit_jobs.audit_catch_up,
    "double_audit_repair": audit_jobs.double_audit_repair,
    "archive_object_index": object_index.archive_object_index,
    "history_layout_rewrite": audit_jobs.history_layout_rewrite,
    "retention_cleanup": cleanup.retention_cleanup,
    "purge_rule_cleanup": cleanup.purge_rule_cleanup,
    "duplicate_row_cleanup": cleanup.duplicate_row_cleanup,
    "poll_collection": polling.poll_collection,
    "record_alerts": polling.record_alerts,
    "event_log_ingest": loading.event_log_ingest,
}

# Jobs that also write archives: called with the session, ROOT and the archive folder.
ARCHIVE_JOBS = {
    "segment_archiving": archiving.segment_archiving,
    "rollover_archiving": archiving.rollover_archiving,
    "directory_archiving": archiving.directory_archiving,
    "maintenance_cycle": maintenance.maintenance_cycle,
    "rollover_maintenance": maintenance.rollover_maintenance,
    "border_triggered_maintenance": lambda spark, root, archive_dir: border_triggered_maintenance(
        spark, root, Tables(root).polls_path, archive_dir, f"{root}/triggered/output", f"{root}/triggered/checkpoint"),
}


def _catalogue() -> dict:
    jobs = {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_")}
    jobs.update({name: fn for name, fn in inspect.getmembers(streams, inspect.isfunction)
                 if fn.__module__ == streams.__name__ and not name.startswith("_")})
    jobs.update(TABLE_JOBS)
    jobs.update(ARCHIVE_JOBS)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logwarden", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--archive-dir", dest="archive_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalogue = _catalogue()
    if args.list or not args.job:
        print("\n".join(sorted(catalogue)))
        return
    spark = build_session()
    as_of = (datetime.fromisoformat(args.as_of) if args.as_of
             else datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0))
    spark.conf.set("spark.logwarden.asOf", as_of.isoformat())
    places = [args.archive_dir or f"{args.root}/archive"] if args.job in ARCHIVE_JOBS else []
    df = catalogue[args.job](spark, args.root, *places)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
