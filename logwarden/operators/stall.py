"""The stall state machine of the freshness monitor, on plain numpy arrays.

One function walks the polls that follow a source's last watermark change and
says where the monitor restarts the exporter, where it raises the alert and
from where every poll escalates.  The batch operators run it per stall run in
``applyInPandas``; the streaming monitor runs it per source and micro-batch in
``applyInPandasWithState``.  Both therefore take identical decisions.

Transitions, for a successful poll whose watermark did not change:

* not waiting: start waiting, ``since`` = poll time;
* waiting less than ``wait`` since ``since``: nothing;
* restarts left: restart the exporter (``restarts += 1``) and stop waiting;
* otherwise: alert (the first time only) and escalate, on every such poll.

A watermark change clears all of it.  Waiting periods are found with a binary
search, so a stall of any length costs at most ``max_restarts + 1`` searches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class StallState:
    """Monitor state between polls; times are integer microseconds."""

    waiting: bool = False
    since: int | None = None
    restarts: int = 0
    alerted: bool = False


@dataclass
class StallOutcome:
    """Decisions for one stretch of unchanged polls (indices into its time array)."""

    restarts: list[tuple[int, int]]
    problem_at: int | None
    escalate_from: int | None


def walk_stall(times: np.ndarray, state: StallState, wait: int,
               max_restarts: int) -> StallOutcome:
    """Applies the transitions to ``times`` (sorted, all unchanged polls) and updates ``state``."""
    n = len(times)
    pos = 0
    restarts: list[tuple[int, int]] = []
    problem_at = None
    escalate_from = None
    while True:
        if state.alerted:
            escalate_from = pos if pos < n else None
            break
        if not state.waiting:
            if pos >= n:
                break
            state.waiting = True
            state.since = int(times[pos])
            pos += 1
        j = max(pos, int(np.searchsorted(times, state.since + wait, side="left")))
        if j >= n:
            break
        if state.restarts < max_restarts:
            state.restarts += 1
            state.waiting = False
            restarts.append((j, state.restarts))
            pos = j + 1
        else:
            state.alerted = True
            problem_at = j
            escalate_from = j
            break
    return StallOutcome(restarts, problem_at, escalate_from)
