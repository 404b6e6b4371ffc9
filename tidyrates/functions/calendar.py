"""Calendar fields derived from a date column.

Weekdays are numbered as in many SQL dialects, Sunday = 1 to Saturday = 7, which
is what Spark's ``dayofweek`` returns.  Weeks start on Sunday and the week holding
1 January is week 1, so a year can reach week 54; this is not the ISO week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday, used as the origin when counting business days.
_MONDAY = date(1970, 1, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d) -> Column:
    """Full English month name with an initial capital, such as ``July``."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d) -> Column:
    """Full English weekday name, such as ``Wednesday``."""
    return F.date_format(_col(d), "EEEE")


def weekday_num(d) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def sunday_week_of_year(d) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1 (1..54)."""
    d = _col(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + first_weekday - 2) / 7).cast("int") + 1


def year_month(d) -> Column:
    """``yyyy-MM`` label of the month, such as ``2024-07``."""
    return F.date_format(_col(d), "yyyy-MM")


def _weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday days in [origin, d) for the fixed Monday origin."""
    days = F.datediff(d, F.lit(_MONDAY))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    return weeks * 5 + F.least(rest, F.lit(5))


def business_days_between(start, end) -> Column:
    """Monday-to-Friday days ``d`` with ``start < d <= end``; no holiday calendar."""
    start, end = _col(start), _col(end)
    return (
        _weekdays_before(F.date_add(end, 1)) - _weekdays_before(F.date_add(start, 1))
    ).cast("int")
