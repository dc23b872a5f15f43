"""Metadata that identifies a pipeline run."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from strata.functions.sql import to_utc


@dataclass(frozen=True)
class Run:
    """The ID and timestamp recorded on everything a run writes."""

    id: str
    at: datetime

    @classmethod
    def start(
        cls, run_id: str | None = None, started_at: datetime | None = None
    ) -> "Run":
        """Start a run, defaulting to a new ID and the current time. A scheduler may set either."""
        started_at = to_utc(started_at) if started_at else datetime.now(timezone.utc)
        return cls(
            run_id or f"{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}", started_at
        )
