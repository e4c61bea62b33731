"""User-written purge rules: yesterday's log rows that match any enabled rule are deleted.

A rule is a Spark SQL boolean expression over the log's column names,
optionally limited to one source.  Rules are checked one by one against the
log's schema on the driver (the rules table is configuration, a handful of
rows; no log data is involved), and the valid ones are combined into a single
predicate evaluated in one pass over the purge window:

    in_window AND OR_r (in_scope_r AND coalesce(rule_r, false))

Each rule is parenthesised by construction, so a top-level ``OR`` inside a rule
never reaches outside the window, and a NULL result keeps the row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from logwarden.functions.times import strictly_within, today
from logwarden.schema import EVENT_LOG_SCHEMA
from logwarden.sources.tables import day_filter

# Quoted SQL text ('...', "...") and comments are removed before looking for a bare USER keyword.
_QUOTED = re.compile(r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.|\"\")*\"|--[^\n]*|/\*.*?\*/", re.DOTALL)
_BARE_USER = re.compile(r"(?i)(?<![.`\w])user(?![`\w])")


@dataclass(frozen=True)
class Rule:
    """One purge rule after validation."""

    rule_id: int
    source: str | None
    predicate: str
    enabled: bool
    valid: bool
    error: str | None

    @property
    def applied(self) -> bool:
        return self.enabled and self.valid


def _first_line(exc: Exception) -> str:
    return next((line.strip() for line in str(exc).splitlines() if line.strip()), type(exc).__name__)


def _enclosed(predicate: str) -> str:
    """The predicate as it is evaluated; the line break ends a trailing comment."""
    return f"({predicate}\n)"


def check_predicate(spark: SparkSession, predicate: str | None) -> str | None:
    """Why a predicate cannot be used as a rule, or None when it can.

    The predicate is analysed against an empty frame with the log's schema, so a
    syntax error, a missing column or a non-boolean result is caught without
    touching data.  The predicate must be sound both alone and in the parentheses it
    is evaluated in.  A bare ``user`` is rejected: Spark reads it as the current
    OS user rather than as a column.
    """
    if predicate is None or not predicate.strip():
        return "empty predicate"
    if _BARE_USER.search(_QUOTED.sub("''", predicate)):
        return "bare USER refers to the session user, not a column"
    probe = spark.createDataFrame([], EVENT_LOG_SCHEMA)
    try:
        typed = probe.select(F.expr(predicate).alias("r"))
        if typed.schema["r"].dataType != BooleanType():
            return f"not a boolean expression: {typed.schema['r'].dataType.simpleString()}"
        probe.filter(F.expr(_enclosed(predicate))).schema
    except (ParseException, AnalysisException) as exc:
        return _first_line(exc)
    return None


def load_rules(spark: SparkSession, rules: DataFrame) -> list[Rule]:
    """Validates every rule of a rules table (a small configuration table)."""
    out = []
    for row in rules.select("rule_id", "source", "predicate", "enabled").collect():
        error = check_predicate(spark, row["predicate"])
        out.append(Rule(int(row["rule_id"]), row["source"], row["predicate"] or "",
                        bool(row["enabled"]), error is None, error))
    return sorted(out, key=lambda r: r.rule_id)


def rules_from_text(spark: SparkSession, predicates: list[str] | tuple[str, ...]) -> list[Rule]:
    """Rules given as plain predicates (all sources, all enabled)."""
    out = []
    for i, text in enumerate(predicates, start=1):
        error = check_predicate(spark, text)
        out.append(Rule(i, None, text, True, error is None, error))
    return out


def rule_hit(rule: Rule) -> Column:
    """True when the rule applies to the row's source and its predicate is true."""
    hit = F.coalesce(F.expr(_enclosed(rule.predicate)), F.lit(False))
    if rule.source is not None:
        hit = (F.col("source") == F.lit(rule.source)) & hit
    return hit


def purge_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """The purge window: strictly after the start of yesterday, strictly before today."""
    end = today(as_of)
    return end - timedelta(days=1), end


def match_condition(rules: list[Rule], as_of: datetime,
                    sources: list[str] | None = None) -> Column:
    """In the purge window and hit by some applied rule (of ``sources`` if given); never NULL."""
    applied = [rule_hit(r) for r in rules if r.applied]
    if not applied:
        return F.lit(False)
    lo, hi = purge_bounds(as_of)
    window = F.coalesce(strictly_within("event_time", lo, hi), F.lit(False))
    if sources is not None:
        window = window & F.coalesce(F.col("source").isin(list(sources)), F.lit(False))
    return window & reduce(lambda a, b: a | b, applied)


def _window_rows(log: DataFrame, as_of: datetime) -> DataFrame:
    lo, hi = purge_bounds(as_of)
    return day_filter(log, lo, hi, strict=True)


def _failure(log: DataFrame, rules: list[Rule], as_of: datetime) -> str | None:
    """Why the applied rules cannot be evaluated over the purge window, or None when they can.

    Only errors of evaluation count.  A job that fails for another reason, such as lost
    executors or files, says nothing about the rules, so its error is raised.
    """
    hits = [F.count_if(rule_hit(r)).alias(f"r{i}") for i, r in enumerate(rules) if r.applied]
    if not hits:
        return None
    try:
        _window_rows(log, as_of).agg(*hits).collect()
    except (PySparkException, Py4JJavaError) as exc:
        if not _is_data_error(exc):
            raise
        return _first_line(exc)
    return None


# First two characters of the SQL states of data errors (casts, arithmetic, invalid input) and of invalid expressions.
DATA_ERRORS = ("22", "42")


def _is_data_error(exc: Exception) -> bool:
    """Whether an error, or a cause of it, is one that an expression's evaluation raises."""
    state = exc.getSqlState() if isinstance(exc, PySparkException) else None
    cause = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    while cause is not None and not (state or "").startswith(DATA_ERRORS):
        try:
            state = cause.getSqlState()
        except (Py4JError, TypeError):  # no exception of Spark's own
            state = None
        cause = cause.getCause()
    return (state or "").startswith(DATA_ERRORS)


def without_failing(log: DataFrame, rules: list[Rule], as_of: datetime) -> list[Rule]:
    """The rules, with those that fail on the purge window's rows marked invalid.

    A sound expression can still fail on a value, such as a cast of text that is no
    number.  All rules are tried in one pass over the window; only when that fails is
    each tried alone, so one bad rule never stops the others.
    """
    if _failure(log, rules, as_of) is None:
        return rules
    errors = [_failure(log, [r], as_of) for r in rules]
    return [r if e is None else replace(r, valid=False, error=e) for r, e in zip(rules, errors)]


def rule_matches(log: DataFrame, rules: list[Rule], as_of: datetime,
                 sources: list[str] | None = None) -> DataFrame:
    """Log rows the rules delete, once per stored copy."""
    return _window_rows(log, as_of).filter(match_condition(rules, as_of, sources))


def purge_survivors(log: DataFrame, rules: list[Rule], as_of: datetime) -> DataFrame:
    """The log after the purge: every row that does not match."""
    return log.filter(~match_condition(rules, as_of))


def apply_purge_rules(log: DataFrame, rules: list[Rule], as_of: datetime) -> DataFrame:
    """Pure form of the rule delete: the surviving rows."""
    return purge_survivors(log, rules, as_of)


def purge_rule_check(spark: SparkSession, log: DataFrame, rules: list[Rule],
                     as_of: datetime) -> DataFrame:
    """Per rule: valid, applied, and how many window rows it alone would delete.

    All applied rules are counted in one aggregation over the purge window.
    """
    applied = [r for r in rules if r.applied]
    meta = spark.createDataFrame([(r.rule_id, r.valid, r.applied) for r in rules],
                                 "rule_id bigint, valid boolean, applied boolean")
    if not applied:
        return meta.withColumn("matched", F.lit(None).cast("bigint"))
    aggs = [F.count(F.when(rule_hit(r), 1)).alias(f"r{r.rule_id}") for r in applied]
    totals = _window_rows(log, as_of).agg(*aggs)
    per_rule = totals.unpivot([], [f"r{r.rule_id}" for r in applied], "rule", "matched").select(
        F.substring("rule", 2, 64).cast("bigint").alias("rule_id"), F.col("matched").cast("bigint"))
    return meta.join(per_rule, "rule_id", "left").select("rule_id", "valid", "applied", "matched")


def purge_counts(log: DataFrame, rules: list[Rule], as_of: datetime,
                 sources: list[str] | None = None) -> DataFrame:
    """Per source of the log: rows before, deleted and after the purge.

    Rows before come from a scan of the ``source`` column alone; deleted rows
    from the purge window only, so the rule columns are read for one day.
    """
    before = log.groupBy("source").agg(F.count(F.lit(1)).alias("rows_before"))
    deleted = (rule_matches(log, rules, as_of, sources).groupBy("source")
               .agg(F.count(F.lit(1)).alias("rows_deleted")))
    return (before.join(deleted, "source", "left")
            .select("source", "rows_before",
                    F.coalesce("rows_deleted", F.lit(0)).cast("bigint").alias("rows_deleted"))
            .withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted")))


def purge_rule_impact_daily(spark: SparkSession, log: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per applied rule, source and day of the whole log: the rows the rule alone would match.

    Lets rule authors see what a rule would have deleted on every past day, not
    only yesterday.  All applied rules are counted in one pass over the log,
    grouped by (source, day) with partial aggregation, then unpivoted.
    """
    applied = [r for r in rules if r.applied]
    schema = "rule_id bigint, source string, event_date date, matched bigint"
    if not applied:
        return spark.createDataFrame([], schema)
    aggs = [F.count(F.when(rule_hit(r), 1)).alias(f"r{r.rule_id}") for r in applied]
    per_day = log.groupBy("source", F.to_date("event_time").alias("event_date")).agg(*aggs)
    long = per_day.unpivot(["source", "event_date"], [f"r{r.rule_id}" for r in applied],
                           "rule", "matched")
    return (long.filter(F.col("matched") > 0)
            .select(F.substring("rule", 2, 64).cast("bigint").alias("rule_id"), "source",
                    "event_date", F.col("matched").cast("bigint")))
