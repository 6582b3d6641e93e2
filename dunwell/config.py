"""Run parameters shared by every report.

A run is described by one frozen ReportConfig: the local reporting period, the
clock, the labels stamped on output and the thresholds the business rules use.
The defaults describe the January 2026 month-end run; pass another config to
report on another period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class ReportConfig:
    # Local reporting period, both ends inclusive (local = UTC + utc_offset_hours).
    start_date: date = date(2026, 1, 1)
    end_date: date = date(2026, 1, 31)
    # Local "today" used by ageing and neglect rules, and the run clock (UTC).
    today: date = date(2026, 7, 2)
    now_utc: datetime = datetime(2026, 7, 2, 0, 0, 0)
    # Instant (UTC, not shifted) at which versioned tables are read for month end.
    snapshot_at: datetime | None = None
    utc_offset_hours: int = 8
    country: str = "Testland"
    country_code: str = "TL"
    # Label of the in-house collection team.
    house_label: str = "HOUSE"
    # Folded stage values that count as closed.
    closed_stages: tuple[str, ...] = ("closed", "pending close review", "pending paid review")
    outsourcing_stage: str = "outsourcing"
    # Call owners that are dialer users: exact folded names, and substrings.
    dialer_names: tuple[str, ...] = ("system admin",)
    dialer_patterns: tuple[str, ...] = ("#", "ssis")
    # Commission owners that credit a payment to the house team.
    house_owner_patterns: tuple[str, ...] = ("#",)
    settlement_ratio: Decimal = Decimal("1.5")
    idle_short_days: int = 3
    idle_long_days: int = 30
    new_load_days: int = 2
    never_days: int = 999
    # Dialer talk-time report: one portfolio label, UTC half-open placement window.
    dialer_portfolio: str = "harbor card ph"
    dialer_start: datetime = datetime(2026, 1, 1)
    dialer_end: datetime = datetime(2026, 1, 8)
    predictive_mode: int = 8
    site_id: int = 1
    direction: int = 2
    valid_connect_after: datetime = datetime(2020, 1, 1)
    # First run time of the call log, for the late-rows rerun report.
    late_cutoff: datetime = datetime(2026, 2, 1, 6, 0, 0)
    promise_window_days: int = 14
    top_n: int = 100
    # Month ends read by the stage trend: first month and number of months.
    trend_first_month: date = date(2025, 7, 1)
    trend_months: int = 12

    @property
    def snapshot_instant(self) -> datetime:
        """Month-end instant: end_date at 23:59:59 unless set explicitly."""
        if self.snapshot_at is not None:
            return self.snapshot_at
        return datetime.combine(self.end_date, time(23, 59, 59))

    @property
    def period_start_utc(self) -> datetime:
        """First stored (UTC) instant whose local date is start_date."""
        return datetime.combine(self.start_date, time()) - timedelta(hours=self.utc_offset_hours)

    @property
    def period_end_utc(self) -> datetime:
        """First stored (UTC) instant whose local date is after end_date."""
        return datetime.combine(self.end_date + timedelta(days=1), time()) - timedelta(
            hours=self.utc_offset_hours
        )

    @property
    def reporting_month(self) -> date:
        return self.start_date.replace(day=1)
