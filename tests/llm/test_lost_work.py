"""Tests that multi-job operators return the same rows when shuffle and cached data are lost after each write."""

import pytest
from pyspark.sql import DataFrameWriter

from hazecast.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_documents,
        queries.simhash_components,
        queries.document_shards,
        queries.url_verdicts,
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, data_dir, lose_executor_data, monkeypatch, query
):
    folder = str(data_dir / "sf0.001")
    write_parquet = DataFrameWriter.parquet
    expected = sorted(query(spark, folder).collect())
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: write_parquet(*args) or lose_executor_data(),
    )
    assert sorted(query(spark, folder).collect()) == expected
