"""Read-only reports over a deployment's tables, each a function of (spark, root).

``root`` is the folder holding the deployment's tables (see ``layout.Tables``).
Time-dependent reports take ``as_of`` (default: ``layout.resolve_as_of``); the
audit day is the day before ``as_of + offset_s``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.times import audit_day
from logwarden.operators import activity, attribution, audit, monitor, people, purge, retention, segments, tuning
from logwarden.plans.layout import Tables, resolve_as_of
from logwarden.sources.tables import history_day

# --- the audited day -------------------------------------------------------------------


def previous_day_rows(spark: SparkSession, root: str, as_of: datetime | None = None,
                      offset_s: int = 0) -> DataFrame:
    """Every log row of the audited day, any event."""
    return audit.previous_day(Tables(root).event_log(spark), resolve_as_of(spark, as_of), offset_s)


def changes_yesterday(spark: SparkSession, root: str, as_of: datetime | None = None,
                      offset_s: int = 0) -> DataFrame:
    """The audited day's data changes that name a changed object."""
    return audit.changes_yesterday(Tables(root).event_log(spark), resolve_as_of(spark, as_of),
                                   offset_s)


def user_identities(spark: SparkSession, root: str, as_of: datetime | None = None,
                    offset_s: int = 0) -> DataFrame:
    """Distinct login identities per user over the audited day and the day before."""
    return audit.user_identities(Tables(root).event_log(spark), resolve_as_of(spark, as_of),
                                 offset_s)


def changes_with_identity(spark: SparkSession, root: str, as_of: datetime | None = None,
                          offset_s: int = 0) -> DataFrame:
    """The audited day's changes with login identities, without consulting the history."""
    return audit.changes_with_identity(Tables(root).event_log(spark),
                                       resolve_as_of(spark, as_of), offset_s)


def audit_gate(spark: SparkSession, root: str, as_of: datetime | None = None,
               offset_s: int = 0) -> DataFrame:
    """Per source, whether the audited day is still open in the history."""
    t = Tables(root)
    return audit.audit_gate(t.event_log(spark), t.history(spark), resolve_as_of(spark, as_of),
                            offset_s)


def day_probe(spark: SparkSession, root: str, as_of: datetime | None = None,
              offset_s: int = 0) -> DataFrame:
    """Per source with rows on the audited day, that day."""
    return audit.day_probe(Tables(root).event_log(spark), resolve_as_of(spark, as_of), offset_s)


def change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the log with the login its user made last before it."""
    return attribution.change_attribution(Tables(root).event_log(spark))


def unidentified_changes(spark: SparkSession, root: str, as_of: datetime | None = None,
                         offset_s: int = 0) -> DataFrame:
    """Per user, the audited day's changes that no login identity covers."""
    return audit.unidentified_changes(Tables(root).event_log(spark),
                                      resolve_as_of(spark, as_of), offset_s)


def top_change_users(spark: SparkSession, root: str, as_of: datetime | None = None,
                     offset_s: int = 0, k: int = 10) -> DataFrame:
    """Per source, the ``k`` users with the most changes on the audited day."""
    return audit.top_change_users(Tables(root).event_log(spark), resolve_as_of(spark, as_of),
                                  offset_s, k)


def history_day_scan(spark: SparkSession, root: str, as_of: datetime | None = None,
                     offset_s: int = 0) -> DataFrame:
    """History rows of the audited day, reading only that day's month partition."""
    day = audit_day(resolve_as_of(spark, as_of), offset_s)
    return history_day(Tables(root).history(spark), day)


def history_missing_days(spark: SparkSession, root: str, as_of: datetime | None = None,
                         offset_s: int = 0) -> DataFrame:
    """Days up to the audited day with auditable changes but no history at all."""
    t = Tables(root)
    day = audit_day(resolve_as_of(spark, as_of), offset_s)
    return activity.history_missing_days(t.event_log(spark), t.history(spark), day)


def audit_coverage_daily(spark: SparkSession, root: str, as_of: datetime | None = None,
                         offset_s: int = 0) -> DataFrame:
    """Per source and day up to the audited day: changes, audited changes and status."""
    t = Tables(root)
    day = audit_day(resolve_as_of(spark, as_of), offset_s)
    return activity.audit_coverage_daily(t.event_log(spark), t.history(spark), day)


# --- activity --------------------------------------------------------------------------


def change_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per source, day and user: distinct data changes and changed objects."""
    return activity.change_activity_daily(Tables(root).event_log(spark))


def daily_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per source, day and event name: rows and distinct users."""
    return activity.daily_event_volume(Tables(root).event_log(spark))


def daily_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: approximate distinct users."""
    return activity.daily_distinct_users_approx(Tables(root).event_log(spark))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: span, events, users and data changes."""
    return activity.session_summary(Tables(root).event_log(spark))


def identity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per user and login identity: first and last use."""
    return activity.identity_timeline(Tables(root).event_log(spark))


def identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Users who logged in under two or more identities."""
    return activity.identity_conflicts(Tables(root).event_log(spark))


def duplicate_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows stored more than once."""
    return activity.duplicate_log_rows(Tables(root).event_log(spark))


def late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows outside the period of their segment."""
    return activity.late_log_rows(Tables(root).event_log(spark))


def object_change_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per audited object: how often and by whom it changed."""
    return activity.object_change_trail(Tables(root).history(spark))


def identity_change_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per login identity: audited changes and user names."""
    return activity.identity_change_activity(Tables(root).history(spark))


# --- segments --------------------------------------------------------------------------


def file_border(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the greatest loaded segment name and its time."""
    return segments.file_border(Tables(root).event_log(spark))


def event_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the latest event time loaded."""
    return segments.event_watermark(Tables(root).event_log(spark))


def segment_times(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file with the time its name covers."""
    return segments.segment_times(Tables(root).log_files(spark))


def data_segments(spark: SparkSession, root: str) -> DataFrame:
    """The listed files that are log data segments."""
    return segments.data_segments(Tables(root).log_files(spark))


def newest_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the newest data segment on disk."""
    return segments.newest_segment(Tables(root).log_files(spark))


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per source, whether files on disk run ahead of the loaded log."""
    t = Tables(root)
    return segments.ingest_lag(t.event_log(spark), t.log_files(spark))


def sealed_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments older than their source's border, ready to archive."""
    t = Tables(root)
    return segments.sealed_segments(t.event_log(spark), t.log_files(spark))


def superseded_segments(spark: SparkSession, root: str) -> DataFrame:
    """For lagging sources, segments older than the newest file on disk."""
    t = Tables(root)
    return segments.superseded_segments(t.event_log(spark), t.log_files(spark))


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Archive name and members of every sealed segment."""
    t = Tables(root)
    files = t.log_files(spark)
    return segments.archive_manifest(segments.sealed_segments(t.event_log(spark), files), files)


def archive_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per source: sealed segments still waiting on disk for archiving."""
    t = Tables(root)
    return segments.archive_backlog(t.event_log(spark), t.log_files(spark))


def orphan_index_files(spark: SparkSession, root: str) -> DataFrame:
    """Index files whose data segment is gone."""
    return segments.orphan_index_files(Tables(root).log_files(spark))


def malformed_segment_names(spark: SparkSession, root: str) -> DataFrame:
    """Segment-like files whose names do not parse."""
    return segments.malformed_segment_names(Tables(root).log_files(spark))


def segment_bytes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: segment files and bytes on disk."""
    return segments.segment_bytes_daily(Tables(root).log_files(spark))


def segment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each source's sequence of segments on disk."""
    return segments.segment_gaps(Tables(root).log_files(spark))


def segment_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per segment on disk: loaded rows and load state."""
    t = Tables(root)
    return segments.segment_load_status(t.event_log(spark), t.log_files(spark))


# --- retention and purge ---------------------------------------------------------------


def retention_cutoffs(spark: SparkSession, root: str, depth_days: int = 20) -> DataFrame:
    """Per source, the segment-name cutoff of retention."""
    return retention.retention_cutoffs(Tables(root).event_log(spark), depth_days)


def expired_rows(spark: SparkSession, root: str, depth_days: int = 20) -> DataFrame:
    """Log rows retention would delete."""
    return retention.expired_rows(Tables(root).event_log(spark), depth_days)


def retention_survivors(spark: SparkSession, root: str, depth_days: int = 20) -> DataFrame:
    """The log after retention."""
    return retention.retention_survivors(Tables(root).event_log(spark), depth_days)


def retention_preview(spark: SparkSession, root: str, depth_days: int = 20) -> DataFrame:
    """Per source and day, rows and rows retention would delete."""
    return retention.retention_preview(Tables(root).event_log(spark), depth_days)


def retention_forecast(spark: SparkSession, root: str, depth_days: int = 20,
                       days: int = 7) -> DataFrame:
    """Per source and day ahead, rows retention deletes if the border moves a day a day."""
    return retention.retention_forecast(Tables(root).event_log(spark), depth_days, days)


def _rules(spark: SparkSession, t: Tables) -> list[purge.Rule]:
    return purge.load_rules(spark, t.purge_rules(spark))


def _working_rules(spark: SparkSession, t: Tables, as_of: datetime) -> list[purge.Rule]:
    return purge.without_failing(t.event_log(spark), _rules(spark, t), as_of)


def rule_matches(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Log rows of the purge window that an enabled rule deletes."""
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    return purge.rule_matches(t.event_log(spark), _working_rules(spark, t, as_of), as_of)


def purge_rule_check(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Per rule: validity and the rows it alone would delete."""
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    return purge.purge_rule_check(spark, t.event_log(spark), _working_rules(spark, t, as_of), as_of)


def purge_rule_impact_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per applied rule, source and day: the log rows the rule alone would match."""
    t = Tables(root)
    return purge.purge_rule_impact_daily(spark, t.event_log(spark), _rules(spark, t))


def purge_survivors(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """The log after the purge rules."""
    t = Tables(root)
    as_of = resolve_as_of(spark, as_of)
    return purge.purge_survivors(t.event_log(spark), _working_rules(spark, t, as_of), as_of)


# --- monitor ---------------------------------------------------------------------------


def border_advances(spark: SparkSession, root: str) -> DataFrame:
    """Polls where a source's loaded-file border appears or moves."""
    return monitor.border_advances(Tables(root).polls(spark))


def stall_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per successful poll, the polls since the watermark last changed."""
    return monitor.stall_runs(Tables(root).polls(spark))


def restart_decisions(spark: SparkSession, root: str, wait_s: int = 60,
                      max_restarts: int = 5) -> DataFrame:
    """Polls at which the stalled exporter is restarted."""
    return monitor.restart_decisions(Tables(root).polls(spark), wait_s, max_restarts)


def rollover_decisions(spark: SparkSession, root: str, wait_s: int = 60,
                       max_restarts: int = 5) -> DataFrame:
    """Restart or roll over, on every escalated poll."""
    return monitor.rollover_decisions(Tables(root).polls(spark), wait_s, max_restarts)


def stall_alerts(spark: SparkSession, root: str, wait_s: int = 60,
                 max_restarts: int = 5) -> DataFrame:
    """Stall PROBLEM and OK alerts."""
    return monitor.stall_alerts(Tables(root).polls(spark), wait_s, max_restarts)


def availability_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Availability PROBLEM and OK alerts."""
    return monitor.availability_alerts(Tables(root).polls(spark))


def monitor_state_snapshot(spark: SparkSession, root: str, wait_s: int = 60,
                           max_restarts: int = 5) -> DataFrame:
    """Per source, the monitor's state after its last poll."""
    return monitor.monitor_state_snapshot(Tables(root).polls(spark), wait_s, max_restarts)


def stall_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each stretch of unchanged watermarks."""
    return monitor.stall_episodes(Tables(root).polls(spark))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each stretch of failed polls."""
    return monitor.outage_episodes(Tables(root).polls(spark))


def poll_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: polls and the share that succeeded."""
    return monitor.poll_availability_daily(Tables(root).polls(spark))


def alert_digest_daily(spark: SparkSession, root: str, wait_s: int = 60,
                       max_restarts: int = 5) -> DataFrame:
    """Per source, day, kind and level: alert counts."""
    return monitor.alert_digest_daily(Tables(root).polls(spark), wait_s, max_restarts)


def freshness_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: median, p95 and maximum lag of the loaded data."""
    return monitor.freshness_lag_quantiles(Tables(root).polls(spark))


def freshness_alerts(spark: SparkSession, root: str, wait_s: int = 60,
                     max_restarts: int = 5) -> DataFrame:
    """All stall and availability alerts (the batch form of the streaming monitor)."""
    return monitor.freshness_alerts(Tables(root).polls(spark), wait_s, max_restarts)


def monitor_actions(spark: SparkSession, root: str, wait_s: int = 60,
                    max_restarts: int = 5) -> DataFrame:
    """Restarts and escalation decisions (the batch form of the decisions stream)."""
    return monitor.monitor_actions(Tables(root).polls(spark), wait_s, max_restarts)


def monitor_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Restarts, alerts and alert delays that other monitor settings would have caused."""
    return tuning.monitor_tuning(Tables(root).polls(spark))


# --- persons and sessions ----------------------------------------------------------------


def identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per user with a login: the person behind it, across all sources."""
    return people.identity_groups(Tables(root).event_log(spark))


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: the most sessions open at once, for planning licences."""
    return people.concurrent_sessions(Tables(root).event_log(spark))
