"""One clock reading and one id per run, shared by lineage columns and the audit row."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    started: datetime = field(default_factory=_now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def batch_id(self) -> str:
        return self.started.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def micros(run: RunContext) -> int:
    """The run's start in microseconds since 1970, as stored in ``_loaded_at``."""
    return (run.started - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def version_tag(run: RunContext) -> str:
    """Sortable folder tag of a run: start time to the microsecond, then the run id."""
    return run.started.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "_" + run.run_id[:8]
