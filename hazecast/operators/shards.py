"""Assign regions to numbered, fixed-size shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key
from hazecast.operators.running_totals import with_running_total


def assign_shards(forecast: DataFrame, keys: Keys, shard_size: int) -> DataFrame:
    """Add a `shard` number to a monthly table: 0-based per feed, with up to `shard_size` regions each in code order."""
    if shard_size < 1:
        raise ValueError("a shard must hold at least one region")
    series_keys = series_key(keys)
    value_cols = [name for name in forecast.columns if name not in series_keys]
    regions = forecast.groupBy(*series_keys).agg(
        F.collect_list(F.struct(*value_cols)).alias("months"), F.expr("1 AS one")
    )
    numbered = with_running_total(regions, ["parameter"], keys, "one")
    sharded = numbered.selectExpr(
        *series_keys,
        "inline(months)",
        f"int(weight_before DIV {shard_size:d}) AS shard",
    )
    return sharded.selectExpr(*forecast.columns, "shard")
