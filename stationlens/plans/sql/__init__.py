"""Reference implementations of the named queries in plain DuckDB SQL, not designed to scale.

The tests compare each query with the SQL file of the same name. ``_terms.sql`` defines the shared CTEs.
"""

from importlib import resources


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and not name.startswith("_")
    )


def get_query_sql(query_name: str) -> str:
    """Return the complete SQL for a named query. It expects views named after the input tables."""
    return with_shared_ctes(_read_sql_file(query_name))


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a ``SELECT`` in a statement that defines the shared CTEs."""
    return f"{_read_sql_file('_terms')}SELECT * FROM (\n{select_sql}\n)"


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
