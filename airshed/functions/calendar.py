"""UTC calendar parts of epoch milliseconds, as Spark column expressions.

The UTC date is ``floor(epoch_ms / 86400000)`` days after 1970-01-01, computed
with integer arithmetic so the session time zone never matters.  Weekday and
month names are the full English names in upper case.  Two week rules exist:

* US weeks run Sunday to Saturday, week 1 contains 1 January, and the
  week-based year is the year of the week's Saturday.
* ISO 8601 weeks start on Monday; week 1 contains the first Thursday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Days of 400 years, and the days of 0001-01-01 and 9999-12-31 since 1970-01-01.
_CYCLE_DAYS = 146_097
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896

# Full English day and month names, upper case, as the profiles print them.
WEEKDAY_NAMES = ["SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY"]
MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY",
               "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch_ms: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, rounded down (also for negative epochs)."""
    ms, day = _col(epoch_ms), F.lit(MS_PER_DAY)
    return F.call_function("div", ms, day) - F.when(ms % day < 0, 1).otherwise(0)


def utc_date(epoch_ms: Column | str) -> Column:
    """UTC calendar date of an epoch in milliseconds.

    The calendar repeats every 400 years. A day outside the years 1 to 9999, which a date can't
    hold, becomes the same day of the cycle that ends with 9999. Its weekday, month and week are
    right, and it never falls into a year that has real readings.
    """
    day = epoch_day(epoch_ms)
    held = F.when(day.between(_FIRST_DAY, _LAST_DAY), day).otherwise(
        F.pmod(day - (_LAST_DAY + 1), F.lit(_CYCLE_DAYS)) + (_LAST_DAY + 1 - _CYCLE_DAYS))
    return F.date_from_unix_date(held.cast("int"))


def weekday_name(d: Column | str) -> Column:
    """MONDAY to SUNDAY; ``dayofweek`` is 1 for Sunday."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(d)))


def month_name(d: Column | str) -> Column:
    """JANUARY to DECEMBER."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def _us_saturday(d: Column) -> Column:
    return F.date_add(d, F.lit(7) - F.dayofweek(d))


def us_week(d: Column | str) -> Column:
    """US week number, 1 to 53, of the week-based year."""
    sat = _us_saturday(_col(d))
    return (F.call_function("div", F.dayofyear(sat) - 1, F.lit(7)) + 1).cast("int")


def us_week_year(d: Column | str) -> Column:
    """US week-based year: the calendar year of the week's Saturday."""
    return F.year(_us_saturday(_col(d)))


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_col(d))


def iso_week_year(d: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def year_start_ms(year: int) -> int:
    """Epoch milliseconds of 00:00 UTC on 1 January of ``year``."""
    return (_dt.date(year, 1, 1) - _dt.date(1970, 1, 1)).days * MS_PER_DAY


def year_range_ms(year: int) -> tuple[int, int]:
    """Half-open epoch range ``[start, end)`` of a UTC calendar year.

    Filtering on this range, rather than on ``year(date)``, lets the filter
    reach a Parquet scan of a stored readings table.
    """
    return year_start_ms(year), year_start_ms(year + 1)


def with_calendar(readings, epoch_col: str = "epoch_ms"):
    """Adds ``date`` and ``year`` columns computed from the epoch."""
    return readings.withColumn("date", utc_date(epoch_col)).withColumn("year", F.year("date"))
