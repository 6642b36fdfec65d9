"""Check that batch jobs and reports with a SQL equivalent match DuckDB, including on edge-case rows."""

from importlib.resources import files

import pytest

from hazecast.cli import discover_commands
from hazecast.plain_sql import load_sql
from tests.compare import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for subpackage in ("jobs", "reports")
    for path in (files("hazecast") / subpackage / "sql").iterdir()
)


@pytest.mark.parametrize(
    "name", [name for name in SQL_QUERY_NAMES if not name.startswith("stream_")]
)
def test_batch_result_matches_sql(spark, rough, name):
    assert_matches_sql(discover_commands()[name](spark, rough), rough, load_sql(name))


def test_unknown_query_name_raises_key_error():
    with pytest.raises(KeyError):
        load_sql("no_such_job")
