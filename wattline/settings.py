"""Physical ranges, column names and defaults shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six measured or derived quantities of a reading, in their canonical order.
MEASUREMENTS = ("voltage", "current", "power_factor", "frequency", "active_power", "energy")

# Physically plausible, inclusive ranges per measurement: volts, amperes,
# unitless power factor, hertz, watts and kWh per sampling interval.
VALID_RANGES = {
    "voltage": (180.0, 270.0),
    "current": (0.0, 40.0),
    "power_factor": (0.30, 1.0),
    "frequency": (47.0, 53.0),
    "active_power": (0.0, 10000.0),
    "energy": (0.0, 10.0),
}

# Columns a readings input must carry to be cleaned.
REQUIRED_COLUMNS = ("timestamp",) + MEASUREMENTS

# The 17 forecasting features, in training order.
FEATURES = (
    "hour", "day", "month", "day_of_week", "is_weekend",
    "hour_sin", "hour_cos", "month_sin", "month_cos",
    "lag_1", "lag_2", "lag_3", "lag_24",
    "rolling_mean_3", "rolling_std_3", "rolling_mean_24", "rolling_std_24",
)

# Device id given to readings that arrive without one.
DEFAULT_DEVICE_ID = "ENERGY_NODE_01"


@dataclass(frozen=True)
class Settings:
    """Tunable parameters; every operator takes one, defaulting to these values."""

    interval_minutes: int = 60
    target: str = "active_power"
    split_date: str = "2025-09-01"
    test_fraction: float = 0.2
    selection_metric: str = "rmse"
    seed: int = 42
    lags: tuple[int, ...] = (1, 2, 3, 24)
    rolling_windows: tuple[int, ...] = (3, 24)
    anomaly_features: tuple[str, ...] = ("active_power", "current", "voltage", "power_factor")
    contamination: float = 0.02
    tariff_per_kwh: float = 8.0
    power_tolerance: float = 0.02
    ranges: dict = field(default_factory=lambda: dict(VALID_RANGES))
    # Rows per window partition for look-back features; a partition also carries
    # the few rows of look-back it needs from the chunk before it.
    chunk_rows: int = 16384

    @property
    def interval_hours(self) -> float:
        return self.interval_minutes / 60.0


DEFAULTS = Settings()
