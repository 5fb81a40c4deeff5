"""Each report with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from tests.compare import compare, duckdb_connection
from tillroll.operators import reference_queries
from tillroll.plans import jobs

REFERENCE = reference_queries()


@pytest.fixture(scope="module")
def warehouse(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(warehouse):
    return duckdb_connection(warehouse)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, warehouse, con, name):
    got = getattr(jobs, name)(spark, warehouse).toPandas()
    want = con.execute(REFERENCE[name]).df()
    assert compare(got, want) == []


@pytest.fixture(scope="module")
def odd(data_dir):
    d = os.path.join(data_dir, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to the scale folders")
    return d, duckdb_connection(d)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """Tables with NULLs, repeated rows and repeated keys."""
    warehouse, con = odd
    got = getattr(jobs, name)(spark, warehouse).toPandas()
    want = con.execute(REFERENCE[name]).df()
    assert compare(got, want) == []


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in REFERENCE)
