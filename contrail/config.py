"""Parameters and names shared by every layer."""

from __future__ import annotations

from dataclasses import dataclass

# The eight columns every delivered departure file must carry, in Bronze order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "flight_id",
    "origin",
    "dest",
    "scheduled_dep",
    "actual_dep",
    "delay_min",
    "status",
    "pax_count",
)

# Status values the transforms compare against.
CANCELLED = "CANCELLED"

# Text joining origin and destination in a route label (U+2192 with spaces).
ROUTE_ARROW = " → "


@dataclass(frozen=True)
class FlightParams:
    """Tunable limits of the job.

    ``on_time_delay_threshold_minutes`` is used by every layer: Silver's delay flag
    and bucket, and Gold's on-time count.
    """

    max_null_rate: float = 0.01
    min_silver_to_bronze_row_ratio: float = 0.95
    max_gold_freshness_minutes: float = 60.0
    z_score_threshold: float = 3.0
    on_time_delay_threshold_minutes: int = 15
    long_delay_minutes: int = 60
    timestamp_pattern: str = "yyyy-MM-dd HH:mm:ss"

    @property
    def max_row_difference_rate(self) -> float:
        # Kept as the double 1 - ratio (0.050000000000000044 for 0.95), as logged.
        return 1 - self.min_silver_to_bronze_row_ratio


@dataclass(frozen=True)
class TableNames:
    """Names of the stored tables."""

    bronze: str = "bronze_flights"
    silver: str = "silver_flights"
    daily: str = "gold_daily_route_performance"
    hourly: str = "gold_hourly_volume"
    quality_log: str = "quality_log"
