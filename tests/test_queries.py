"""Test each exact query against its SQL or brute-force reference implementation."""

import pytest
from pyspark.sql.functions import col

from quarterline.catalog import discover_queries
from tests.expected import compute_expected_rows, has_reference_implementation
from tests.tables import assert_same_rows

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if has_reference_implementation(query)],
)
def test_query_returns_expected_rows(spark, data_dir, name):
    expected = compute_expected_rows(QUERIES[name], data_dir)
    actual = QUERIES[name](spark, data_dir)
    assert expected, "the data should give the query something to find"
    if "error" in actual.columns:
        assert actual.filter(col("error").isNull() != (col("status") == "ok")).isEmpty()
    assert_same_rows(actual.drop("error"), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    n_rows = len(QUERIES[name](spark, empty_dir).collect())
    assert n_rows == (11 if name == "run_readiness_check" else 0)
