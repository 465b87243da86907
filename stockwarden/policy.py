"""Dates, thresholds and sentinel values that configure the data quality rules."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Policy:
    """Parameters shared by flags, detectors and repairs to keep them consistent."""

    # Business date range, both ends inclusive.
    window_start: date = date(2025, 12, 1)
    window_end: date = date(2026, 6, 30)

    # Criteria for identifying unreliable scanners.
    old_firmware: str = "v1.1.0"
    slow_latency_ms: int = 500
    degraded_latency_ms: int = 400
    high_failure_count: int = 5

    # Processing lag settings, in hours.
    extreme_lag_hours: float = 24.0
    late_lag_hours: float = 48.0
    longest_buffer_hours: float = 72.0
    smeared_lag_hours: float = 155.5
    fallback_lag_hours: float = 1.5

    # Near-duplicate window: a retry follows the original event by less than this interval.
    echo_seconds: float = 1.0

    # Quantity settings and thresholds.
    case_size: int = 24
    smallest_delivery: int = 10
    ghost_margin: int = 500
    void_return_units: int = 100
    void_return_stock: int = 5
    fat_finger_units: int = 999_999
    outlier_deviations: float = 3.0

    # Tax multiplier, and the ratio threshold for detecting tax-inflated values.
    tax_factor: float = 1.18
    tax_suspicion_factor: float = 1.10

    # A demand spike counts as masked when its sales are below this fraction of the monthly mean.
    masked_share: float = 0.70

    # Placeholder for an unknown source, and the mapping from legacy to current product ids.
    missing_source: str = "MISSING_SOURCE"
    product_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"PROD_001_OLD_SKU": "PROD_001"}
    )

    # Bounding box for valid node coordinates.
    latitude_range: tuple[float, float] = (8.4, 37.6)
    longitude_range: tuple[float, float] = (68.0, 97.5)

    # When false, a unit suffix or decimal comma is flagged only if the value also fails to parse.
    flag_repaired_text: bool = True
    # When false, only lowercase supplier formats assign a product to a format cohort.
    ignore_format_case: bool = True

    def __post_init__(self) -> None:
        if self.window_end < self.window_start:
            raise ValueError("window_end lies before window_start")
        if self.longest_buffer_hours < self.late_lag_hours:
            raise ValueError("longest_buffer_hours is below late_lag_hours")
        if self.outlier_deviations <= 0:
            raise ValueError("outlier_deviations must be positive")
        chained_ids = set(self.product_aliases) & set(self.product_aliases.values())
        if chained_ids:
            raise ValueError(
                f"aliases must lead straight to a current id: {sorted(chained_ids)}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Policy:
        """Read a policy from a TOML file whose keys override the defaults."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )


DEFAULT_POLICY = Policy()
