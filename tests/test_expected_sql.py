"""Every job that has expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from geoharbor.plans import jobs, expected_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = sorted(expected_sql.all_sql())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duckdb_rows(sf001, expected_sql.all_sql()[name])
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    want = duckdb_rows(odd, expected_sql.all_sql()[name])
    assert_same_rows(got, want)
