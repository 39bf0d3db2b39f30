"""Study configuration: date ranges, exposure measures and job parameters."""

from dataclasses import dataclass
from datetime import date

# The five published exposure scores, in reporting order.
MEASURES = ("ability", "observed", "applicability", "task_share", "rating")

# The only score that predates the event. It also determines the sign of the composite index.
ANCHOR_MEASURE = "ability"


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Months are given by their first day; ranges are inclusive."""

    # Series pairs are fitted on the months strictly before this date.
    cutoff: date = date(2020, 3, 1)
    # The primary event, a later monitored event, and the pre/post window length in years.
    event: date = date(2022, 11, 30)
    second_event: date = date(2025, 2, 24)
    window_years: int = 1
    # Start of the monthly panels. Models that need remote shares end at `share_panel_end`.
    panel_start: date = date(2021, 1, 1)
    share_panel_end: date = date(2026, 5, 1)
    # Start of the rebased indices, and the late window used to measure long-run change.
    index_start: date = date(2022, 1, 1)
    late_start: date = date(2026, 3, 1)
    late_end: date = date(2026, 6, 1)
    # Sectors are classified as office work based on their remote share over these months.
    office_start: date = date(2021, 1, 1)
    office_end: date = date(2021, 12, 1)
    # Exclusive end of historical data. Refreshes treat later data as new; forecasts predict it.
    history_end: date = date(2026, 1, 1)
    # The earlier release used for comparison includes only rows received before this date.
    release_date: date = date(2024, 1, 1)
    # Fallback sector for occupations that match no rule.
    default_sector: str = "Management"
    # Forecasts are trained on this many recent months, using log changes below this threshold.
    # Larger changes are mostly outages and data entry errors.
    forecast_origins: int = 24
    largest_change: float = 0.25
    # Columns per sheet in a wide export, and files per streaming micro-batch.
    series_per_sheet: int = 1000
    files_per_batch: int = 32
    # Keyed streaming state is hash-bucketed; the bucket count grows once buckets exceed this size.
    rows_per_bucket: int = 100_000

    def __post_init__(self) -> None:
        size_fields = ("series_per_sheet", "files_per_batch", "rows_per_bucket")
        for name in ("window_years", "forecast_origins", *size_fields):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )

    @property
    def event_month(self) -> date:
        """The event month: every index's base period and every model's omitted reference month."""
        return self.event.replace(day=1)
