"""Inclusive date ranges for the warehouse calendar, report windows and months to refresh."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from wardhouse.functions.dates import timestamp_literal


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive.

    Its predicates compare a column directly with literals, so they are pushed down to the Parquet scan.
    """

    first: date
    last: date

    def since(self, cutoff: datetime) -> Period:
        """Return this period restricted to days that start at or after ``cutoff``."""
        first_full_day = (
            cutoff.date()
            if cutoff.time() == time.min
            else cutoff.date() + timedelta(days=1)
        )
        return Period(max(first_full_day, self.first), self.last)

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        start_month = self.first.replace(day=1)
        month_count = (
            (self.last.year - start_month.year) * 12
            + self.last.month
            - start_month.month
            + 1
        )
        return [add_months(start_month, offset) for offset in range(month_count)]

    @property
    def slices(self) -> list[str]:
        """The names of the monthly table slices that cover the period."""
        return [month_slice(month) for month in self.months]

    def holds_key(self, column: str) -> Column:
        """Return a predicate that checks whether a yyyyMMdd date key column is within the period."""
        return col(column).between(to_date_key(self.first), to_date_key(self.last))

    def holds_time(self, column: str) -> Column:
        """Return a predicate that checks whether a timestamp column is within the period."""
        start = datetime.combine(self.first, time.min)
        end = datetime.combine(self.last, time.max)
        return col(column).between(timestamp_literal(start), timestamp_literal(end))


def to_date_key(day: date) -> int:
    """Convert ``day`` to a yyyyMMdd integer date key."""
    return day.year * 10000 + day.month * 100 + day.day


def month_slice(day: date) -> str:
    """Return the yyyyMM name of the monthly slice that contains ``day``."""
    return str(to_date_key(day) // 100)


def slice_month(name: str) -> date:
    """Parse a yyyyMM slice name into the first day of that month."""
    return date(*divmod(int(name), 100), 1)


def add_months[When: date](value: When, months: int) -> When:
    """Shift by whole months, keeping any time of day and clamping to the end of a shorter month."""
    year, month_index = divmod(value.year * 12 + value.month - 1 + months, 12)
    return value.replace(
        year=year,
        month=month_index + 1,
        day=min(value.day, monthrange(year, month_index + 1)[1]),
    )
