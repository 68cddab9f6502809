"""Date arithmetic for Monday-to-Sunday weeks, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.config import DayRange


def week_ending(day: Column | str) -> Column:
    """Return the Sunday that ends the week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def sunday_of(day: date) -> date:
    """Return the week-ending Sunday for a Python date. See :func:`week_ending`."""
    return day + timedelta(days=6 - day.weekday())


def week_offset(run_date: Column | str, week_end_date: Column | str) -> Column:
    """Return the days from the Sunday ``week_end_date`` to the run's week-ending Sunday, a multiple of seven."""
    return days_between(week_end_date, week_ending(run_date))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def is_in_day_range(day: str, day_range: DayRange, run_date: date) -> Column:
    """Return whether a date column is within a run's range. The bounds are literals, so scans can prune on them."""
    return F.col(day).between(
        day_range.first_day(run_date), day_range.last_day(run_date)
    )


def explode_weeks(start: Column | str, end: Column | str) -> Column:
    """Generate one row per Sunday, from the week of ``start`` to the week of ``end``."""
    return F.explode(
        F.sequence(week_ending(start), week_ending(end), F.expr("INTERVAL 7 DAYS"))
    )
