"""Reference SQL implementations of the queries, in the DuckDB dialect.

They favor clarity over scalability, and the tests compare each query against its reference SQL.
Each statement is stored next to its query's module as `sql/<query>.sql` and may use the CTEs in
`shared.sql`. Input tables must be registered as views with the same names.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_subqueries(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT to form a complete statement."""
    shared_ctes = Path(__file__).with_name("shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql})"


def get_query_sql(query: Callable) -> str | None:
    """Return the complete reference SQL for a query function, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_shared_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
