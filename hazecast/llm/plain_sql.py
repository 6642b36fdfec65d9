"""DuckDB reference implementations of the corpus queries expressible in SQL, used to validate Spark results."""

from importlib.resources import files


def plain_sql(name: str) -> str:
    """Load the SQL statement that computes `name` from the input tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
