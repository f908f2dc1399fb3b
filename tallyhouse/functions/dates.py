"""Date helpers and filters for reporting periods.

Each predicate compares the column directly with literals to allow predicate pushdown and partition pruning,
which ``year(column) == 2024`` would prevent.
"""

import calendar
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import column


def add_months(day: date, months: int) -> date:
    """Add ``months`` (which may be negative) to a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_start(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return date(day.year, day.month, 1)


def at_hour(day: date, hour: int = 0) -> datetime:
    """Return the datetime at the start of ``hour`` on ``day``."""
    return datetime.combine(day, time(hour))


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def since(col_name: str, as_of: date, months: int) -> Column:
    """Check whether a timestamp is at or after midnight ``months`` before ``as_of``. There is no upper bound."""
    return F.col(col_name) >= timestamp_literal(add_months(as_of, -months))


def in_month_range(col_name: str, start: date, months: int) -> Column:
    """Check whether a timestamp is in ``[start, start + months)``."""
    return (F.col(col_name) >= timestamp_literal(start)) & (
        F.col(col_name) < timestamp_literal(add_months(start, months))
    )


def between(col_name: str, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp is in ``[start, end)``. None leaves that side unbounded."""
    condition = (
        F.col(col_name) >= timestamp_literal(start)
        if start
        else F.col(col_name).isNotNull()
    )
    return condition & (F.col(col_name) < timestamp_literal(end)) if end else condition


def month_overlaps_period(
    col_name: str, start: date | None, end: date | None
) -> Column:
    """Check whether a month, given by its first day, overlaps ``[start, end)``. Bounds work as in ``between``."""
    condition = (
        F.col(col_name) >= month_start(start) if start else F.col(col_name).isNotNull()
    )
    return (
        condition
        & (
            F.col(col_name)
            <= (timestamp_literal(end) - F.expr("interval 1 microsecond")).cast("date")
        )
        if end
        else condition
    )


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, independent of time zone."""
    return F.trunc(column(timestamp).cast("date"), "month")


def first_run_after(event_time: Column | str, hour: int = 0) -> Column:
    """Return the first run date after ``event_time`` for a job scheduled daily at ``hour``."""
    return F.date_add(
        (column(event_time) - F.expr(f"interval {hour} hours")).cast("date"), 1
    )


def expiry_date(day: Column | str, months: int) -> Column:
    """Return the first run date for which ``day < add_months(run_date, -months)``."""
    day = column(day).cast("date")
    # Month-end clamping can make the add_months round trip fall short; add a day in that case.
    earliest = F.add_months(F.date_add(day, 1), months)
    return F.date_add(earliest, (F.add_months(earliest, -months) <= day).cast("int"))


def timestamp_at_hour(day: Column | str, hour: int = 0) -> Column:
    """Convert a date column to a timestamp at the start of ``hour``."""
    return column(day).cast("timestamp_ntz") + F.expr(f"interval {hour} hours")
