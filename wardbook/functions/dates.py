"""Column expressions for date parts and ages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Ages are measured in mean Julian years. Ages outside AGE_RANGE are treated as data entry errors.
DAYS_PER_YEAR = 365.25
AGE_RANGE = (0, 120)


def month_of(date_col: Column | str) -> Column:
    """Return the calendar month as 'yyyy-MM'."""
    return F.date_format(date_col, "yyyy-MM")


def weekday_of(date_col: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(date_col, "EEEE")


def hour_of(time_col: Column | str) -> Column:
    """Extract the hour (0-23) from an 'HH:mm:ss' string."""
    return F.substring(time_col, 1, 2).try_cast("int")


def age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in years to one decimal place, negative for a future birth date."""
    return F.round(F.datediff(F.lit(as_of), birth_date) / DAYS_PER_YEAR, 1)


def mask_outside(value: Column, lower: float, upper: float) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(lower, upper), value)


def plausible_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age used in reports, or null if it is outside `AGE_RANGE`."""
    return mask_outside(age_on(birth_date, as_of), *AGE_RANGE)
