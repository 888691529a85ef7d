"""User-configurable settings for a job run."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Infrastructure services covered by the tracked and nightly reports by default.
TRACKED_APPLICATIONS = ("DNS", "DHCP", "Radius", "LDAP", "Kerberos")

# An hourly series must exceed this many points (about two months) to be forecast.
HOURLY_LENGTH_THRESHOLD = 1400

RETENTION_DAYS = 90


def _today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Settings:
    """Settings for a single run.

    Attributes:
        run_date: The date recorded on all outputs of the run.
        tracked_applications: The applications that tracked reports cover, matched exactly.
        horizon: Number of points to forecast and to hold out. Defaults to the schedule's value.
        length_gate: Point count that a series must exceed. Defaults to the schedule's value.
        cut_off: Epoch milliseconds; flows at or after this time are excluded.
        retention_days: Number of days of history to retain in the flow store.
        write_outputs: If false, only scores and run times are written.
        override_forecast: Overwrite the forecast table even if it contains a newer run.
        override_scores: Overwrite the score table instead of appending to its history.
        resume: Skip reports that have already completed for ``run_date``.
    """

    run_date: date = field(default_factory=_today)
    tracked_applications: tuple[str, ...] = TRACKED_APPLICATIONS
    horizon: int | None = None
    length_gate: int | None = None
    cut_off: int | None = None
    retention_days: int = RETENTION_DAYS
    write_outputs: bool = True
    override_forecast: bool = False
    override_scores: bool = False
    resume: bool = False

    def __post_init__(self) -> None:
        if self.horizon is not None and self.horizon < 1:
            raise ValueError("horizon must be at least 1")
        if self.length_gate is not None and self.length_gate < 0:
            raise ValueError("length_gate must not be negative")
        if self.retention_days < 1:
            raise ValueError("retention_days must be at least 1")

    @property
    def combination_gate(self) -> int:
        """Row count threshold that a combination must exceed to be included."""
        return HOURLY_LENGTH_THRESHOLD if self.length_gate is None else self.length_gate
