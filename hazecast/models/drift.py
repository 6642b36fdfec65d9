"""Feature drift between a model's training and scoring data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key
from hazecast.functions.numeric import TOLERANCE, snap_to_zero


def feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, keys: Keys, features: Keys
) -> DataFrame:
    """Return the training range and the scoring data's drift metrics per series and feature.

    `filled_months` counts null values and `outside_months` counts values outside the training range.
    `mean_shift` is the mean difference from the training average for the same calendar month.
    """
    series_cols = series_key(keys)
    training_long_df = training_df.unpivot(
        [*series_cols, "month"], list(features), "feature", "value"
    )
    monthly_stats_df = training_long_df.groupBy(*series_cols, "feature", "month").agg(
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        F.expr("avg(value) AS usual"),
    )
    baseline_df = monthly_stats_df.groupBy(*series_cols, "feature").agg(
        F.expr("min(lowest) AS train_min"),
        F.expr("max(highest) AS train_max"),
        F.expr("map_from_entries(collect_list(struct(month, usual))) AS usual"),
    )
    scoring_long_df = scoring_df.unpivot(
        [*keys, "month"], list(features), "feature", "value"
    )
    by_feature = baseline_df.join(scoring_long_df, [*keys, "feature"]).groupBy(
        *series_cols, "feature", "train_min", "train_max"
    )
    return by_feature.agg(
        F.expr("count(*) AS scored_months"),
        F.expr("count_if(value IS NULL) AS filled_months"),
        F.expr(
            f"count_if(train_min - value > {TOLERANCE} OR value - train_max > {TOLERANCE}) AS outside_months"
        ),
        snap_to_zero("avg(value - usual[month])").alias("mean_shift"),
    )
