"""Each query against its DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from stridekit.plans.catalog import QUERIES
from stridekit.plans.sql import available, reference_sql
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

NAMES = [n for n in available() if n in QUERIES]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = QUERIES[name](spark, sf001)
    assert_same_rows(spark_rows(df), duckdb_rows(sf001, reference_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    df = QUERIES[name](spark, odd_dir)
    assert_same_rows(spark_rows(df), duckdb_rows(odd_dir, reference_sql(name)))
