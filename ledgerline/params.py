"""Run parameters of a contract analysis: the reporting date and the month window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


def _shift_months(d: date, months: int) -> date:
    idx = d.year * 12 + (d.month - 1) + months
    return date(idx // 12, idx % 12 + 1, 1)


@dataclass(frozen=True)
class ReportWindow:
    """Whole billing months ending with the month of ``as_of``.

    ``months`` runs from 1 to 36.  The current month is taken whole, not cut at ``as_of``.
    All values are computed once on the driver and enter plans as literals, so the month
    filter reaches the Parquet scan.
    """

    as_of: date
    months: int = 6

    def __post_init__(self) -> None:
        if not 1 <= int(self.months) <= 36:
            raise ValueError(f"months must be between 1 and 36, got {self.months}")

    @property
    def last_month(self) -> date:
        return date(self.as_of.year, self.as_of.month, 1)

    @property
    def first_month(self) -> date:
        return _shift_months(self.last_month, 1 - self.months)

    @property
    def query_date(self) -> str:
        return self.as_of.strftime("%d/%m/%Y")

    @property
    def period(self) -> str:
        return f"{self.first_month.strftime('%m/%Y')} a {self.last_month.strftime('%m/%Y')}"


# The reporting run the jobs use when no window is given.
DEFAULT_WINDOW = ReportWindow(as_of=date(2025, 9, 15), months=6)
