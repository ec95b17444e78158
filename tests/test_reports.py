"""Every report against its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from attar.plans import jobs
from attar.plans.reference_sql import reference_sql
from attar.testing import compare

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, small, name):
    ok, msg = compare(getattr(jobs, name)(spark, small), small, reference_sql()[name])
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql_on_dirty_tables(spark, odd, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd), odd, reference_sql()[name])
    assert ok, msg
