"""Exact halves among salary quartiles round alike however many salaries there are."""

from decimal import Decimal

import pytest

from workforce.functions.numeric import round_even
from workforce.operators.compensation import title_quartiles
from workforce.operators.quantiles import exact_quantiles

SALARIES = ["59023.65", "60759.45", "70000", "80000"]


@pytest.mark.parametrize("limit", [0, 200_000])
def test_both_ways_give_the_exact_half(spark, limit):
    rows = spark.createDataFrame([("Clerk", Decimal(s)) for s in SALARIES], "job_title string, salary decimal(12,2)")
    got = exact_quantiles(rows, "job_title", "salary", [0.25], ["q"], in_memory_limit=limit, decimals=4)
    assert got.select("q", round_even(got["q"]).alias("r")).first()[:] == (60325.5, 60326)
    assert title_quartiles(rows).first()["p25"] == 60326
