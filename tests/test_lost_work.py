"""Tests that results stay correct when executors lose all shuffle output and cached blocks mid-job."""

from hazecast.catalog import STATE
from hazecast.operators.shards import assign_shards
from hazecast.storage import scratch
from hazecast.storage.keyed import KeyedStore
from tests.compare import assert_same_rows


def test_materialized_rows_survive_executor_loss_without_recomputation(
    spark, lose_executor_data
):
    random_df = (
        spark.range(100)
        .selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
        .repartition(3)
    )
    materialized_df = scratch.materialize(random_df)
    expected = materialized_df.collect()
    lose_executor_data()
    assert_same_rows(materialized_df, expected)


def test_shard_assignments_survive_executor_loss(spark, lose_executor_data):
    forecast_df = spark.range(100).selectExpr(
        "'44201' AS parameter", "int(id) AS state_code", "1D AS predicted"
    )
    sharded_df = assign_shards(forecast_df, STATE, shard_size=7)
    lose_executor_data()
    assert_same_rows(
        sharded_df.select("state_code", "shard"),
        [(state, state // 7) for state in range(100)],
    )


def test_upsert_recomputes_batch_after_executor_loss(spark, lose_executor_data):
    def merge_after_executor_loss(existing_df, batch_df):
        lose_executor_data()
        return existing_df.unionByName(batch_df).distinct()

    id_ranges = ((0, 60), (40, 99))
    df1, df2 = (
        spark.range(*bounds).repartition(3).selectExpr("id % 4 AS part", "id")
        for bounds in id_ranges
    )
    table = KeyedStore(spark).table(
        "numbers", df1.schema, ["part", "id"], partition_by=["part"]
    )
    table.upsert(df1)
    table.upsert(df2, merge_after_executor_loss)
    assert_same_rows(table.read(), [(number % 4, number) for number in range(99)])
