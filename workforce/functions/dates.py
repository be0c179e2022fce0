"""Date parsing and whole-year differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted from raw extracts, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# The day the tables stand as of; every "today" in a job is this parameter.
DEFAULT_AS_OF = dt.date(2026, 4, 4)


def parse_date(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout that parses the trimmed text; anything else is null."""
    text = F.trim(col)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def as_of_lit(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _completed_years(start: Column, end: Column) -> Column:
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)


def whole_years(start: Column, end: Column) -> Column:
    """Completed calendar years from start to end; negative when end is earlier.

    A 29 February start completes its year on 1 March of a common year.
    """
    return F.when(end >= start, _completed_years(start, end)).otherwise(
        -_completed_years(end, start)).cast("int")


def fractional_years(start: Column, end: Column) -> Column:
    """Days between the dates divided by 365.25, unrounded."""
    return F.datediff(end, start) / F.lit(365.25)
