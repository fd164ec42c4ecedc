"""DuckDB reference SQL for queries with an exact SQL equivalent. Tests validate the query results against it."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the reference SQL for a query. It expects views named after the standard tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
