"""Business settings shared by ingestion, the marts and the analyses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds for a valid session."""

    max_power_kw: float = 30.0
    max_stay_hours: float = 72.0


@dataclass(frozen=True)
class Thresholds:
    """Service-level thresholds.

    A request is met when at least the ``request_met`` fraction of its energy is delivered. A car
    overstays when it is left plugged in for more than ``overstay_hours`` after charging.
    """

    request_met: float = 0.95
    overstay_hours: float = 2.0
