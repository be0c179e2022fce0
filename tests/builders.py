"""Small typed tables built inside tests.

Names, dates and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from workforce.sources.tables import SCHEMAS, conform

EMPLOYEE_DEFAULTS = dict(first_name="Ann", last_name="Lee", gender="Female", birthdate=dt.date(1990, 1, 1),
                         hiredate=dt.date(2015, 1, 1), termdate=None, department="Ops", job_title="Analyst",
                         state="Texas", city="Austin", education_level="Bachelor", salary=Decimal("50000.00"),
                         created_at=None, updated_at=None)


def employees(spark, rows):
    """rows: list of dicts with at least employee_id; other columns default."""
    cols = [f.split(" ")[0] for f in SCHEMAS["employees"].split(", ")]
    data = []
    for r in rows:
        full = dict(EMPLOYEE_DEFAULTS, **r)
        data.append(tuple(full.get(c) for c in cols))
    return spark.createDataFrame(data, SCHEMAS["employees"])


def reviews(spark, rows):
    """rows: (id, employee_id, review_date, performance, score) tuples."""
    data = [(i, e, d, p, None if s is None else Decimal(str(s)), None, None, None) for i, e, d, p, s in rows]
    return conform(spark.createDataFrame(data, SCHEMAS["performance_ratings"]), SCHEMAS["performance_ratings"])
