"""Where the stored tables of one deployment live, and the job clock."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwarden.config import DEFAULT_AS_OF
from logwarden.sources import tables


@dataclass(frozen=True)
class Tables:
    """The tables of a deployment, each ``<root>/<name>.parquet`` (a file or a folder).

    ``places`` gives single tables a path of their own.  Jobs take a root folder or
    such a ``Tables``, so they can read one table in place and write another elsewhere.
    """

    root: str | Tables
    places: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if name in self.places:
            return self.places[name]
        if isinstance(self.root, Tables):
            return self.root.path(name)
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def event_log_path(self) -> str:
        return self.path("event_log")

    @property
    def history_path(self) -> str:
        return self.path("history")

    @property
    def log_files_path(self) -> str:
        return self.path("log_files")

    @property
    def polls_path(self) -> str:
        return self.path("polls")

    @property
    def purge_rules_path(self) -> str:
        return self.path("purge_rules")

    @property
    def alerts_path(self) -> str:
        return self.path("alerts")

    def event_log(self, spark: SparkSession) -> DataFrame:
        return tables.read_event_log(spark, self.event_log_path)

    def history(self, spark: SparkSession) -> DataFrame:
        return tables.read_history(spark, self.history_path)

    def log_files(self, spark: SparkSession, with_content: bool = False) -> DataFrame:
        return tables.read_log_files(spark, self.log_files_path, with_content)

    def polls(self, spark: SparkSession) -> DataFrame:
        return tables.read_polls(spark, self.polls_path)

    def purge_rules(self, spark: SparkSession) -> DataFrame:
        return tables.read_purge_rules(spark, self.purge_rules_path)


def resolve_as_of(spark: SparkSession, as_of: datetime | None) -> datetime:
    """The job clock: the argument, else ``spark.logwarden.asOf``, else the fixed default."""
    if as_of is not None:
        return as_of
    conf = spark.conf.get("spark.logwarden.asOf", None)
    return datetime.fromisoformat(conf) if conf else DEFAULT_AS_OF
