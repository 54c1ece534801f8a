"""Run configuration. Dates are passed explicitly; no job reads the system clock."""

from dataclasses import dataclass
from datetime import date

from macrotide.vocabulary import CADENCES

MODES = ("incremental", "overwrite", "full")
SPREAD_SOURCES = ("mean_7day", "business_day")


def _require_one_of(name: str, value: object, allowed_values: tuple[str, ...]) -> None:
    if value not in allowed_values:
        raise ValueError(
            f"{name} must be one of {', '.join(allowed_values)}, not {value!r}"
        )


@dataclass(frozen=True)
class SignalSettings:
    """Tunable parameters of the signal rules.

    Attributes:
        season_window: Number of months over which rate changes are measured.
        season_gate: Minimum rate change, in percentage points, required for a season reading.
        phase_window: Number of months over which equity price and credit spread changes are measured.
        phase_confirm: Number of consecutive identical readings required to switch the credit phase.
        vulnerability_min: Minimum number of vulnerability flags for an economy to count as exposed.
        breakdown_min: Minimum number of breakdown flags that triggers the defensive stance.
        recovery_min: Minimum number of recovery flags that ends the defensive stance.
        memory_months: Lookback window for exposure, in months, including the current month.
        require_t1: Whether the trigger also requires the credit phase to be risk-off.
        spread_source: Whether the term spread averages the policy rate over all days
            (``mean_7day``) or only over days with a ten-year yield observation (``business_day``).
    """

    season_window: int = 6
    season_gate: float = 0.25
    phase_window: int = 6
    phase_confirm: int = 2
    vulnerability_min: int = 2
    breakdown_min: int = 2
    recovery_min: int = 2
    memory_months: int = 24
    require_t1: bool = False
    spread_source: str = "mean_7day"

    def __post_init__(self) -> None:
        for name in ("season_window", "phase_window", "memory_months"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        _require_one_of("spread_source", self.spread_source, SPREAD_SOURCES)


@dataclass(frozen=True)
class Timeline:
    """Start dates of the warehouse's calendars.

    Attributes:
        panel_start: First month of the monthly panel. Earlier data is not used to warm up its rolling windows.
        display_start: First regime month shown on dashboards.
        history_start: First observation date shown on dashboards, and the base date for rebased values.
    """

    panel_start: date = date(1985, 1, 1)
    display_start: date = date(1987, 1, 1)
    history_start: date = date(2003, 1, 1)

    def __post_init__(self) -> None:
        if self.panel_start.day != 1:
            raise ValueError("panel_start must be the first day of a month")


@dataclass(frozen=True)
class RunOptions:
    """Options that control what an ingestion run fetches.

    Attributes:
        run_date: Logical date of the run, used in place of the current date.
        cadence: Fetch only targets with this cadence, or all targets if ``None``.
        mode: ``incremental`` fetches the lookback window for series with no batch on the run date,
            ``overwrite`` fetches it for every series, and ``full`` fetches every series' full history.
        lookback_months: Length of the lookback window, in months.
        endpoint: Statistics provider endpoint, recorded in the batch manifests.
        price_endpoint: Equity price provider endpoint, recorded in the batch manifests.
    """

    run_date: date
    cadence: str | None = None
    mode: str = "incremental"
    lookback_months: int = 24
    endpoint: str | None = None
    price_endpoint: str | None = None

    def __post_init__(self) -> None:
        if self.cadence is not None:
            _require_one_of("cadence", self.cadence, CADENCES)
        _require_one_of("mode", self.mode, MODES)


DEFAULT_SIGNALS = SignalSettings()
DEFAULT_TIMELINE = Timeline()
