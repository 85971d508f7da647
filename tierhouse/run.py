"""Metadata and options for a single job run."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

DEFAULT_LOOKBACK_DAYS = 3

# The date that the predefined queries use as "today" unless the caller overrides it.
REPORT_DATE = date(2024, 6, 30)


@dataclass(frozen=True)
class RunContext:
    """Metadata and options shared by all table loads in a run.

    Attributes:
        run_id: The identifier written to the rows that the run loads.
        loaded_at: The run's timezone-naive load timestamp. Defaults to the current UTC time.
        lookback_days: Days before a table's high-water mark to reprocess for late-arriving rows.
        full_refresh: Rebuild tables from all of their input instead of loading incrementally.
        horizon: Cutoff date. Later rows are loaded but do not advance the high-water mark. Without
            a cutoff, one row dated years in the future makes all later runs skip valid data.
        live_clock: True if `loaded_at` was omitted. Each streaming micro-batch then gets its own
            load timestamp.
    """

    run_id: str = field(default_factory=lambda: uuid4().hex)
    loaded_at: datetime | None = None
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    full_refresh: bool = False
    horizon: date | None = None
    live_clock: bool = False

    def __post_init__(self) -> None:
        if self.loaded_at is None:
            object.__setattr__(
                self, "loaded_at", datetime.now(UTC).replace(tzinfo=None)
            )
            object.__setattr__(self, "live_clock", True)
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )
