"""Upsert strategies for keyed tables. Each merges stored rows and a new batch into one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys


def keep_greatest(
    stored: DataFrame, batch: DataFrame, keys: Keys, order: Keys
) -> DataFrame:
    """Keep the row with the greatest `order` values for each key, with nulls sorting lowest.

    The merge is idempotent: the result does not depend on batch boundaries, arrival order or duplicates.
    """
    other_cols = [name for name in stored.columns if name not in (*keys, *order)]
    unioned_df = stored.unionByName(batch.selectExpr(*stored.columns))
    return (
        unioned_df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *other_cols)).alias("winner"))
        .selectExpr(*keys, "winner.*")
    )
