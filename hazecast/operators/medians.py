"""Exact medians per group, for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.operators.joins import lookup_join
from hazecast.operators.running_totals import with_running_total


def with_median_and_mad(
    df: DataFrame, keys: Keys, value_col: str, skewed_keys_df: DataFrame
) -> DataFrame:
    """Add each group's exact median (`group_median`) and median absolute deviation (`group_mad`) of `value_col`.

    Non-skewed groups need one shuffle and two windows. Groups matching `skewed_keys_df` (from `find_skewed_keys` on
    some or all key columns) use `compute_distributed_median`, so they are never shuffled into a single task.
    """
    median_exprs = {
        "group_median": value_col,
        "group_mad": f"abs({value_col} - group_median)",
    }
    if skewed_keys_df.isEmpty():
        return _with_window_medians(df, keys, median_exprs)
    join_keys = [key for key in keys if key in skewed_keys_df.columns]
    skewed_df = df.join(F.broadcast(skewed_keys_df), join_keys, "left_semi")
    for name, expression in median_exprs.items():
        skewed_df = lookup_join(
            skewed_df,
            compute_distributed_median(skewed_df, keys, expression, name),
            keys,
        )
    return _with_window_medians(
        df.join(F.broadcast(skewed_keys_df), join_keys, "left_anti"), keys, median_exprs
    ).unionByName(skewed_df)


def compute_distributed_median(
    df: DataFrame, keys: Keys, expression: str, output_col: str
) -> DataFrame:
    """Return one row per group with the exact median of a SQL expression's non-null values as `output_col`.

    Counts the occurrences of each value, then uses the cumulative count to find the one or two middle values.
    """
    values_df = df.selectExpr(*keys, f"{expression} AS value")
    value_counts_df = (
        values_df.groupBy(*keys, "value")
        .agg(F.expr("count(value) AS copies"))
        .filter("copies > 0")
    )
    middle_values_df = with_running_total(
        value_counts_df, keys, ["value"], "copies", at_share=0.5
    )
    return middle_values_df.groupBy(*keys).agg(F.avg("value").alias(output_col))


def _with_window_medians(
    df: DataFrame, keys: Keys, median_exprs: dict[str, str]
) -> DataFrame:
    for name, expression in median_exprs.items():
        df = df.withColumn(
            name, F.median(F.expr(expression)).over(Window.partitionBy(*keys))
        )
    return df
