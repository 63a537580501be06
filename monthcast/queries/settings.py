"""Settings for the built-in queries. All date ranges are derived from the run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time

from monthcast.operators.smoothing import Weights
from monthcast.periods import days_of_month, month_of, months_before, months_between


@dataclass(frozen=True)
class Settings:
    """The run date and the lookback of each period, in months before the run month.

    Late-arriving facts and cancellations keep changing a month for ``settling_months``, so
    deflators, studies and holdout tests end at the *settled* month instead of the previous month.
    """

    run_date: date
    settling_months: int = 2
    segment_history_months: int = 4
    municipal_history_months: int = 9
    weights: Weights = Weights(alpha=0.3, beta=0.05, gamma=0.1)
    load_finished_at: time = time(7, 30, 5, 900_000)

    def __post_init__(self) -> None:
        if not 1 <= self.settling_months <= self.municipal_history_months:
            raise ValueError(
                "the settled month must be a closed month within the history"
            )

    def month(self, months_ago: int) -> str:
        """Return the ``yyyyMM`` key for ``months_ago`` months before the run month."""
        return month_of(months_before(self.run_date, months_ago))

    @property
    def open_month(self) -> str:
        return self.month(0)

    @property
    def previous_month(self) -> str:
        return self.month(1)

    @property
    def settled_month(self) -> str:
        return self.month(self.settling_months)

    @property
    def closed_months(self) -> list[str]:
        return months_between(
            self.month(self.municipal_history_months), self.previous_month
        )

    @property
    def study_months(self) -> tuple[str, str]:
        """The first and last booking month of the model study."""
        return self.month(self.municipal_history_months), self.settled_month

    @property
    def settled_days(self) -> tuple[date, date]:
        """The first and last day of the study period."""
        return self.municipal_history_start, days_of_month(self.settled_month)[-1]

    @property
    def segment_history_start(self) -> date:
        return months_before(self.run_date, self.segment_history_months)

    @property
    def municipal_history_start(self) -> date:
        return months_before(self.run_date, self.municipal_history_months)

    @property
    def holdout_start(self) -> date:
        return months_before(self.run_date, self.settling_months)

    @property
    def holdout_days(self) -> int:
        return len(days_of_month(self.settled_month))


# Default query settings. The matching DuckDB SQL queries hard-code these values.
DEFAULTS = Settings(run_date=date(2023, 10, 16))
