"""Calendar helpers: report months, month-to-date bounds and recurrence steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_of(col: Column | str) -> Column:
    """The ``yyyy-MM`` label of a date."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month; rejects a month outside 1-12 or a year before 2000."""
    if not isinstance(year, int) or not isinstance(month, int):
        raise ValueError("year and month must be integers")
    if year < 2000 or not 1 <= month <= 12:
        raise ValueError(f"invalid period {year}-{month}: year must be >= 2000 and month 1 to 12")
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def step_due(due: Column, frequency: Column) -> Column:
    """The next due date after ``due`` for a recurrence; null for one-time or unknown ones.

    Weekly adds 7 days; monthly, quarterly and yearly add 1, 3 and 12 calendar months,
    clamped to the last day of the month (``add_months`` clamps).
    """
    return (
        F.when(frequency == "weekly", F.date_add(due, 7))
        .when(frequency == "monthly", F.add_months(due, 1))
        .when(frequency == "quarterly", F.add_months(due, 3))
        .when(frequency == "yearly", F.add_months(due, 12))
    )
