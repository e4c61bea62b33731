"""Event names, fixed literals and the policy that parameterises every job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Event names of the application's log that carry meaning for the jobs:
# session authentication, data change, transaction start, transaction commit.
AUTH_EVENT = "Сеанс.Аутентификация"
CHANGE_EVENT = "Данные.Изменение"
BEGIN_EVENT = "Транзакция.Начало"
COMMIT_EVENT = "Транзакция.Фиксация"

# Name of the shared catalogue file that every log directory holds once.
CATALOGUE_FILE = "1Cv8.lgf"

# Time given to segment names that cannot be read as a time.
FAR_FUTURE = datetime(3999, 12, 31, 0, 0, 0)

# Suffix of the retention cutoff: the cutoff day's 23:00 hourly segment name.
CUTOFF_SUFFIX = "230000.lgp"

# Default purge rule: transaction start/commit rows that name no object.
DEFAULT_PURGE_RULE = f"metadata = '' and (event = '{BEGIN_EVENT}' or event = '{COMMIT_EVENT}')"

# Successful reply status of the log store.
STATUS_OK = 200

# Clock of the jobs when neither an argument nor ``spark.logwarden.asOf`` gives one,
# so that every report is reproducible.
DEFAULT_AS_OF = datetime(2025, 12, 17, 12, 0, 0)


@dataclass(frozen=True)
class Policy:
    """Parameters of the maintenance and monitoring jobs.

    ``as_of`` is the job's clock; it is always explicit so that reruns are
    deterministic.  ``offset_s`` shifts the audit day (not the purge day).
    """

    as_of: datetime
    offset_s: int = 0
    depth_days: int = 20
    wait_s: int = 60
    max_restarts: int = 5
    poll_s: int = 60
    rules: tuple[str, ...] = field(default_factory=lambda: (DEFAULT_PURGE_RULE,))
