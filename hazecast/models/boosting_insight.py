"""Diagnostics for boosted models: training error curves and feature importances."""

import numpy as np
from pyspark.sql import DataFrame

from hazecast.catalog import Keys, series_key
from hazecast.models.grouped import fit_series, pack_series
from hazecast.models.panels import Panel
from hazecast.models.regressors import BoostingRegressor, MeanRegressor


def error_curve(
    training_df: DataFrame, keys: Keys, features: Keys, model: BoostingRegressor
) -> DataFrame:
    """Return the training `mse` per series and number of `trees`, with `label_variance` as the baseline."""

    def compute_training_mse(panel: Panel) -> np.ndarray:
        staged_preds = [
            MeanRegressor().predict(panel),
            *(preds for preds, _ in model.stages(panel)),
        ]
        return np.column_stack(
            [panel.training_mean((preds - panel.labels) ** 2) for preds in staged_preds]
        )

    fitted_df = fit_series(
        pack_series(training_df, keys, features), keys, features, compute_training_mse
    )
    stages_df = fitted_df.selectExpr(
        *series_key(keys),
        "training_months",
        "results[0] AS label_variance",
        "posexplode(results) AS (trees, mse)",
    )
    return stages_df.filter("trees > 0").selectExpr(
        *series_key(keys), "trees", "training_months", "label_variance", "mse"
    )


def importances(
    training_df: DataFrame, keys: Keys, features: Keys, model: BoostingRegressor
) -> DataFrame:
    """Return the explained label variance, normalised importance and rank per series and feature.

    A series' `explained_variance` sums to its label variance minus the model's training error.
    `importance` and `place` (the rank) are null if the model has no splits.
    """

    def sum_feature_gains(panel: Panel) -> np.ndarray:
        return sum(gains for _, gains in model.stages(panel))

    fitted_df = fit_series(
        pack_series(training_df, keys, features), keys, features, sum_feature_gains
    )
    feature_names_sql = ", ".join(f"'{feature}'" for feature in features)
    feature_gains_df = fitted_df.withColumnRenamed("results", "gains").selectExpr(
        *series_key(keys),
        "training_months",
        "gains",
        "nullif(aggregate(gains, 0D, (total, gain) -> total + gain), 0) AS total",
        f"explode(map_from_arrays(array({feature_names_sql}), gains)) AS (feature, gain)",
    )
    return feature_gains_df.selectExpr(
        *series_key(keys),
        "feature",
        "training_months",
        "gain / training_months AS explained_variance",
        "gain / total AS importance",
        "if(total IS NULL, NULL, 1 + size(filter(gains, other -> other > gain))) AS place",
    )
