"""Ages measured against a reporting date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean length of a Gregorian year in days, the unit of elapsed ages.
DAYS_PER_YEAR = 365.2425


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(as_of: str | _dt.date | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.to_date(F.lit(str(as_of)))


def parse_date(c: Column | str) -> Column:
    """Birth date as a DATE; bad text raises under ANSI mode."""
    return F.to_date(_col(c))


def age_calendar_years(c: Column | str, as_of=None) -> Column:
    """Year boundaries crossed between the birth date and ``as_of``; the birthday is ignored."""
    return F.year(_date(as_of)) - F.year(_col(c))


def age_elapsed_years(c: Column | str, as_of=None) -> Column:
    """Whole elapsed years of 365.2425 days, floored; future birth dates give negative ages."""
    return F.floor(F.datediff(_date(as_of), _col(c)) / F.lit(DAYS_PER_YEAR)).cast("int")


def car_age(c: Column | str, as_of=None) -> Column:
    """Reporting year minus the car's model year."""
    return F.year(_date(as_of)) - _col(c)
