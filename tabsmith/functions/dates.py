"""Date expressions for listings and the daily panel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates used by the listing features: the as-of day of the export and the day
# that stands in for a missing review.
AS_OF_DATE = "2019-07-08"
MISSING_REVIEW_DATE = "2011-03-28"

_DAY_PATTERN = r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_day(c: str | Column) -> Column:
    """Read text as a ``yyyy-MM-dd`` calendar day after trimming white space.

    Anything else (other layouts, impossible days such as 2019-02-30, empty or
    blank text) gives NULL instead of an error.
    """
    return F.regexp_extract(_col(c), _DAY_PATTERN, 1).try_cast("date")


def date_year(c: str | Column) -> Column:
    """Year of a review day written as text; NULL when unreadable."""
    return F.year(parse_day(c))


def _date_lit(d: str | _dt.date) -> Column:
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def days_since(
    day: str | Column,
    as_of: str | _dt.date = AS_OF_DATE,
    fill: str | _dt.date = MISSING_REVIEW_DATE,
) -> Column:
    """Whole days from ``day`` (a date column) to ``as_of``; missing days use ``fill``.

    Negative when the day lies after the as-of day.
    """
    return F.datediff(_date_lit(as_of), F.coalesce(_col(day), _date_lit(fill)))


def months_since(days: str | Column, days_per_month: float = 30.0) -> Column:
    """Days divided by 30 with the fraction kept (not calendar months)."""
    return _col(days).cast("double") / F.lit(float(days_per_month))


def calendar_columns(day: str | Column) -> dict[str, Column]:
    """The fourteen calendar columns of a day, as integer columns.

    ``dayofweek`` and ``weekday`` both count Monday as 0; ``weekofyear`` is the
    ISO week.  A NULL day gives NULL in every column.
    """
    d = _col(day)

    def flag(cond: Column) -> Column:
        return F.when(d.isNotNull(), cond.cast("int"))

    return {
        "dayofweek": F.weekday(d),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "dayofyear": F.dayofyear(d),
        "weekday": F.weekday(d),
        "weekofyear": F.weekofyear(d),
        "month": F.month(d),
        "is_month_start": flag(F.dayofmonth(d) == 1),
        "is_month_end": flag(d == F.last_day(d)),
        "quarter": F.quarter(d),
        "is_quarter_start": flag(d == F.trunc(d, "quarter")),
        "is_quarter_end": flag((d == F.last_day(d)) & (F.month(d) % 3 == 0)),
        "year": F.year(d),
        "is_year_start": flag(F.dayofyear(d) == 1),
        "is_year_end": flag((F.month(d) == 12) & (F.dayofmonth(d) == 31)),
    }
