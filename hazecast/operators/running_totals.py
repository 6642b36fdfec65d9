"""Running totals within groups that may be too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.storage.scratch import materialize


def with_running_total(
    df: DataFrame,
    keys: Keys,
    order: Keys,
    weight_col: str,
    at_share: float | None = None,
) -> DataFrame:
    """Add `weight_before`, the total weight of the group's preceding rows. `order` must be unique within a group.

    If `at_share` is set, keep only the one or two rows where the total reaches that fraction of the group's weight.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by the sort order,
    summed within each partition and offset by the totals of preceding partitions. Range boundaries are sampled,
    so the partitioned rows are checkpointed before any downstream use.
    """

    def filter_to_quantile(
        intervals: DataFrame, start_col: str, length_col: str
    ) -> DataFrame:
        if at_share is None:
            return intervals
        return intervals.filter(
            f"_group_weight * {at_share}D BETWEEN {start_col} AND {start_col} + {length_col}"
        )

    partition_keys = [*keys, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        F.sum(weight_col).alias("_size")
    )
    offsets = partition_totals.withColumns(
        {
            "_shift": F.sum("_size").over(group_window.orderBy("_range"))
            - F.col("_size"),
            "_group_weight": F.sum("_size").over(group_window),
        }
    )
    local_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    ) - F.col(weight_col)
    joined = partitioned.join(
        filter_to_quantile(offsets, "_shift", "_size"), partition_keys
    )
    running_totals = joined.withColumn(
        "weight_before", F.col("_shift") + local_prefix_sum
    )
    return filter_to_quantile(running_totals, "weight_before", weight_col).selectExpr(
        *df.columns, "weight_before"
    )
