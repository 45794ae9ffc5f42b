"""Business parameters shared by the reports.

Every report takes a ``ReportConfig``; the defaults describe the platform the
tables come from. Nothing here names a data location.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Status codes of a tenant and their display names.
STATUS_NAMES = {
    0: "integration",
    5: "preparing launch",
    1: "active",
    2: "suspended",
    3: "archived",
    4: "deleted",
    6: "returned to sales",
}

ONBOARDING = (0, 5)          # integration and preparing launch
INTEGRATION_CLASS = (0, 5, 6)  # not yet (or no longer) live
LIVE = (1, 2)                # active or suspended
LOST = (3, 4)                # archived or deleted


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the daily reports.

    ``as_of`` is the first day that is *not* reported (the calendar stops the
    day before). Business days are days at ``day_offset_hours`` from UTC.
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    day_offset_hours: int = 3
    manager_history_start: dt.date = dt.date(2022, 10, 1)
    unassigned: str = "Unassigned"
    open_end: dt.date = dt.date(2099, 12, 31)
    pilot_days: int = 30
    top_band_limit: int = 999_999_999
    # 31 Dec to 8 Jan are not counted as onboarding days.
    holiday_month_days: tuple = field(default=((12, 31), (1, 1), (1, 2), (1, 3), (1, 4),
                                               (1, 5), (1, 6), (1, 7), (1, 8)))
    # Folder written by ``publish_marts`` for this ``as_of`` (``.../as_of=<date>``); when
    # given, reports read the published ledger from it instead of rebuilding it.
    hub_dir: str | None = None
    # When set, hub marts are written as tables bucketed (and sorted) by tenant into this
    # many buckets, instead of being checkpointed: windows by tenant then read them
    # without a shuffle. The tables are registered in the session catalog.
    hub_buckets: int | None = None

    def with_as_of(self, as_of: dt.date | str) -> "ReportConfig":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return ReportConfig(**{**self.__dict__, "as_of": as_of})

    def with_hub_buckets(self, buckets: int | None) -> "ReportConfig":
        return ReportConfig(**{**self.__dict__, "hub_buckets": buckets})

    def with_hub_dir(self, hub_dir: str | None) -> "ReportConfig":
        return ReportConfig(**{**self.__dict__, "hub_dir": hub_dir})


DEFAULT = ReportConfig()


@dataclass(frozen=True)
class ReferralRule:
    """Payout to a referral partner for months ``month_from..month_to`` after launch
    (the launch month is 1): ``fee * (1 - tax) * bonus``."""

    month_from: int
    month_to: int
    tax: float
    bonus: float


@dataclass(frozen=True)
class SalesBonusRule:
    """Commission rates of the four sales roles for one lead type, paid for ``days``
    days from the first paid day."""

    lead_type: str
    days: int
    manager_rate: float
    lead_rate: float
    telemarketing_rate: float
    telemarketing_lead_rate: float


# Business parameters of the payout reports. They are agreements, not data, and
# are meant to be replaced by the caller; these defaults are illustrative.
DEFAULT_REFERRAL_RULES = (ReferralRule(1, 12, 0.2, 0.1), ReferralRule(13, 10_000, 0.2, 0.05))
DEFAULT_SALES_RULES = (
    SalesBonusRule("traffic", 90, 0.05, 0.01, 0.0, 0.0),
    SalesBonusRule("sales", 90, 0.05, 0.01, 0.0, 0.0),
    SalesBonusRule("partner", 90, 0.05, 0.01, 0.0, 0.0),
    SalesBonusRule("tm", 90, 0.05, 0.01, 0.02, 0.005),
)
TELEMARKETING_PAID_FROM = "2023-12-01"
