"""Reference implementations of selected corpus queries in plain DuckDB SQL, not designed to scale."""

from importlib import resources


def statement(query_name: str) -> str:
    """Return the SQL for a named query. It expects views named after the input tables."""
    return (resources.files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
