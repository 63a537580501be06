"""Date helpers for jobs. All dates derive from the run date, never from the system clock."""

from __future__ import annotations

import re
from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class RunCalendar:
    """Reference dates for a run. Runs start in the morning, so the previous day is the last closed."""

    run_date: date

    @property
    def last_closed_day(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def month_start(self) -> date:
        """First day of the month containing the last closed day."""
        return self.last_closed_day.replace(day=1)

    @property
    def month_end(self) -> date:
        """Last day of the month containing the last closed day."""
        closed_day = self.last_closed_day
        return closed_day.replace(day=monthrange(closed_day.year, closed_day.month)[1])

    @property
    def days_remaining(self) -> int:
        """Days left to forecast; 0 on the first of a month, which closes the previous month."""
        return (self.month_end - self.last_closed_day).days

    @property
    def previous_month(self) -> str:
        """The ``yyyyMM`` key of the month preceding the run date's month."""
        return month_of(months_before(self.run_date, 1))


def month_of(day: date) -> str:
    """Return the ``yyyyMM`` booking month key for ``day``."""
    return f"{day.year:04d}{day.month:02d}"


def months_before(day: date, n_months: int) -> date:
    """Return the first day of the month ``n_months`` before the month containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - n_months, 12)
    return date(year, month + 1, 1)


def checked_month(month: str) -> str:
    """Return ``month`` if it is a valid ``yyyyMM`` key; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as yyyyMM, got {month!r}")
    return month


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def days_of_month(month: str) -> list[date]:
    """Return all dates in a ``yyyyMM`` month."""
    start = date(*divmod(int(checked_month(month)), 100), 1)
    return days_between(
        start, start.replace(day=monthrange(start.year, start.month)[1])
    )


def months_between(start: str, end: str) -> list[str]:
    """Return all ``yyyyMM`` keys from ``start`` to ``end``, inclusive."""
    days = days_between(days_of_month(start)[0], days_of_month(end)[0])
    return [month_of(day) for day in days if day.day == 1]
