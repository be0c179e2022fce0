"""String expressions: names, title keys and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def title_key(col: Column) -> Column:
    """Join key for job titles: white space stripped, lower-cased."""
    return F.lower(strip_ws(col))


def dollars(amount: Column) -> Column:
    """'$88,270' style text of an amount rounded half to even; 'N/A' for null."""
    whole = F.bround(amount.cast("decimal(20,2)"), 0)
    text = F.concat(F.when(whole < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"),
                    F.format_number(F.abs(whole), 0))
    return F.when(amount.isNull(), F.lit("N/A")).otherwise(text)


def signed_percent(pct: Column) -> Column:
    """'+4.5%' / '-37.0%' text of a one-decimal percentage; 'N/A' for null."""
    return F.when(pct.isNull(), F.lit("N/A")).otherwise(
        F.format_string("%+.1f%%", pct + F.lit(0.0)))


def display_feature_name(col: Column) -> Column:
    """salary_vs_dept_avg -> 'Salary Vs Dept Avg'."""
    return F.initcap(F.lower(F.regexp_replace(col, "_", " ")))


def display_timestamp(ts: Column) -> Column:
    """'05 Apr 2026, 12:29' style text of a timestamp."""
    return F.date_format(ts, "dd MMM yyyy, HH:mm")


def yes_no(flag: Column) -> Column:
    """'Yes' / 'No' text of a boolean flag."""
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))
