"""Settings that the ledger model fixes: calendar bounds, the as-of date and rule thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerConfig:
    """What the risk model and the calendar assume.

    calendar_start / calendar_end bound the date dimension and the monthly snapshot.
    as_of is the day the risk labels describe; risk looks back from its month.
    century_pivot: a two-digit year at or above it is 19YY, below it 20YY.
    """

    calendar_start: dt.date = dt.date(1993, 1, 1)
    calendar_end: dt.date = dt.date(1998, 12, 31)
    as_of: dt.date = dt.date(1998, 12, 31)
    century_pivot: int = 69
    warning_months: int = 3
    dormant_months: int = 6
    declining_months: int = 3
    tier_very_high: int = 100_000
    tier_high: int = 50_000
    tier_medium: int = 20_000

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of.replace(day=1)

    @property
    def first_month(self) -> dt.date:
        return self.calendar_start.replace(day=1)

    @property
    def last_month(self) -> dt.date:
        return self.calendar_end.replace(day=1)


DEFAULT_CONFIG = LedgerConfig()
