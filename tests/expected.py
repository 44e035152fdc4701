"""Compute the expected results of exact queries without Spark."""

from quarterline.catalog import Query
from quarterline.sql import get_query_sql
from tests import brute_force
from tests.tables import run_sql


def has_reference_implementation(query: Query) -> bool:
    return bool(get_query_sql(query)) or hasattr(brute_force, query.__name__)


def compute_expected_rows(query: Query, data_dir: str) -> list[dict]:
    """Return the rows from the query's SQL, or from its brute-force version if it has no SQL."""
    if statement := get_query_sql(query):
        return run_sql(statement, data_dir)
    return getattr(brute_force, query.__name__)(data_dir)
