"""Every job with expected SQL returns the same rows as DuckDB on the sample tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from varejo.jobs import audits, loads, steps
from varejo.jobs.expected_sql import available, expected_sql


def job(name):
    for module in (steps, audits, loads):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# The estimate is compared against exact counts in test_reports instead.
APPROXIMATE = {"approx_distinct_skus_by_month"}


@pytest.mark.parametrize("name", available())
def test_matches_expected_sf001(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, expected_sql(name))


@pytest.mark.parametrize("name", available())
def test_matches_expected_odd(spark, odd, name):
    assert_same_rows(job(name)(spark, odd), odd, expected_sql(name))
