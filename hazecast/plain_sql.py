"""DuckDB reference queries for validating the Spark jobs and reports at their default settings.

Each query is stored in the `sql` folder next to its Spark implementation. It reads the input tables by name
and may use the common table expressions (CTEs) in `shared_tables.sql`.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query for the named job or report, including the shared CTEs."""
    for folder in ("jobs", "reports"):
        sql_path = files(__package__) / folder / "sql" / f"{name}.sql"
        if sql_path.is_file():
            return with_shared_ctes(sql_path.read_text())
    raise KeyError(f"{name} has no SQL statement")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{(files(__package__) / 'shared_tables.sql').read_text()}SELECT * FROM (\n{query})"
