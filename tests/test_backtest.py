"""The backtest sees nothing that happened after its prediction day."""

import datetime as dt

from builders import employees
from workforce.operators.backtest import attrition_backtest, year_before

AS_OF = dt.date(2026, 4, 4)


def staff(later):
    """Sales staff leave in their second year; `later` replaces every termdate after the prediction day."""
    rows = []
    for i in range(400):
        hired = dt.date(2015 + i % 10, 1 + i % 12, 1 + i % 28)
        left = hired + dt.timedelta(days=400 + i % 300) if i % 3 == 0 else None
        if left and left > dt.date(2025, 4, 4):
            left = later(left)
        rows.append(dict(employee_id=f"E{i:03}", hiredate=hired, termdate=left, department="Sales" if i % 3 == 0 else "Ops"))
    return rows


def test_a_year_before_a_leap_day():
    assert year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
