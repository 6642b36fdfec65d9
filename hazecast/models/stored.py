"""Boosted models serialized as table rows, so that a later session can score them in pure SQL.

A tree of depth d occupies 2^(d+1) consecutive slots in two arrays. Its root is at position 1, and the children of
position p are at 2p and 2p + 1. An internal node stores a feature index and the threshold above which a row goes
right. A leaf stores the tree's contribution to the prediction.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key
from hazecast.models.grouped import fit_series, pack_series
from hazecast.models.panels import Panel
from hazecast.models.regressors import BoostingRegressor


def fit_models(
    training_df: DataFrame, keys: Keys, features: Keys, model: BoostingRegressor
) -> DataFrame:
    """Fit a model per series and return `training_months`, `features`, `depth`, `split_features` and `node_values`."""
    slots_per_tree = 2 << model.depth

    def fit_and_serialize(panel: Panel) -> np.ndarray:
        shape = (len(panel.seeds), model.trees, slots_per_tree)
        split_features = np.zeros(shape)
        node_values = np.full(shape, np.inf)
        for tree_index, (_, tree, weight) in enumerate(model.grown(panel)):
            node_values[panel.series, tree_index, tree.leaves] = weight * tree.fitted
            for series, position, feature, last_left_bin in tree.splits:
                split_features[series, tree_index, position] = feature
                node_values[series, tree_index, position] = panel.thresholds[
                    series, feature, last_left_bin
                ]
        return np.hstack(
            [array.reshape(len(array), -1) for array in (split_features, node_values)]
        )

    total_slots = model.trees * slots_per_tree
    return fit_series(
        pack_series(training_df, keys, features), keys, features, fit_and_serialize
    ).select(
        *series_key(keys),
        "training_months",
        F.lit(list(features)).alias("features"),
        F.lit(model.depth).alias("depth"),
        F.slice("results", 1, total_slots).cast("array<int>").alias("split_features"),
        F.slice("results", total_slots + 1, total_slots).alias("node_values"),
    )


def predict_from_stored_model(feature_values: Column) -> Column:
    """Evaluate the row's stored model on an array of feature values, ordered to match its `features` column."""
    node_values = F.col("node_values")
    split_features = F.col("split_features")
    slots_per_tree = F.expr("shiftleft(2, depth)")

    def add_tree_prediction(acc: Column, offset: Column) -> Column:
        def select_child(position: Column, _: Column) -> Column:
            goes_right = (
                feature_values[split_features[offset + position]]
                > node_values[offset + position]
            )
            return 2 * position + goes_right.cast("int")

        return (
            acc
            + node_values[
                offset
                + F.aggregate(F.array_repeat(F.lit(0), "depth"), F.lit(1), select_child)
            ]
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(node_values) - 1, slots_per_tree),
        F.lit(0.0),
        add_tree_prediction,
    )
