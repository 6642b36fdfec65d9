"""Per-series grid search over boosting hyperparameters, and forecasting with the tuned models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key, series_month_key
from hazecast.models.grouped import (
    fit_series,
    pack_for_forecast,
    predict_series,
    repartition_for_fitting,
)
from hazecast.models.panels import Panel
from hazecast.models.regressors import BoostingRegressor, PerSeriesRegressor
from hazecast.models.selection import NUM_FOLDS, build_year_folds
from hazecast.storage.scratch import materialize

_HYPERPARAMETERS = ("depth", "trees", "step")


@dataclass(frozen=True)
class SearchSpace:
    """The hyperparameter grid and the number of cross-validation folds."""

    depths: Sequence[int] = (1, 2, 3, 5)
    steps: Sequence[float] = (0.05, 0.1, 0.2)
    tree_counts: Sequence[int] = (5, 10, 20, 30)
    folds: int = NUM_FOLDS

    @property
    def candidates(self) -> list[BoostingRegressor]:
        """All hyperparameter combinations, simplest first; those that differ only in tree count are adjacent."""
        combinations = product(
            *(
                sorted(set(values))
                for values in (self.depths, self.steps, self.tree_counts)
            )
        )
        return [
            BoostingRegressor(num_trees, depth, step)
            for depth, step, num_trees in combinations
        ]


def search_hyperparameters(
    df: DataFrame, keys: Keys, features: Keys, search_space: SearchSpace
) -> DataFrame:
    """Return each candidate's index (`choice`), hyperparameters, cross-validated `mse` and rank (`place`) per series.

    A smaller ensemble is a prefix of a larger one, so all tree counts are scored from a single fit.
    """
    tree_counts = set(search_space.tree_counts)
    largest_ensembles = [
        model for model in search_space.candidates if model.trees == max(tree_counts)
    ]

    def compute_test_errors(panel: Panel) -> np.ndarray:
        errors = [
            panel.test_error(predictions)
            for model in largest_ensembles
            for num_trees, (predictions, _) in enumerate(model.stages(panel), start=1)
            if num_trees in tree_counts
        ]
        return np.column_stack(errors)

    candidates_sql = ", ".join(
        f"struct({model.depth:d} AS depth, {model.trees:d} AS trees, {model.step}D AS step)"
        for model in search_space.candidates
    )
    series_cols = series_key(keys)
    fitted_df = fit_series(
        build_year_folds(df, keys, features, search_space.folds),
        keys,
        features,
        compute_test_errors,
    )
    scores_df = (
        fitted_df.repartition(*series_cols)
        .selectExpr(
            *series_cols,
            "size(other_months) AS test_months",
            "posexplode(results) AS (choice, error)",
        )
        .groupBy(*series_cols, "choice")
        .agg(
            F.expr("sum(test_months) AS training_months"),
            F.expr("sum(error) / sum(test_months) AS mse"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*series_cols).orderBy("mse", "choice")
    )
    ranked_df = scores_df.withColumns(
        {"place": rank, "settings": F.expr(f"array({candidates_sql})[choice]")}
    )
    return ranked_df.selectExpr(
        *series_cols, "choice", "settings.*", "training_months", "mse", "place"
    )


def forecast_tuned(
    training_df: DataFrame,
    scoring_df: DataFrame,
    keys: Keys,
    features: Keys,
    search_space: SearchSpace,
) -> DataFrame:
    """Forecast each series with its best hyperparameters, or the defaults if it is too short to cross-validate."""
    training_df = materialize(training_df)
    best_params_df = (
        search_hyperparameters(training_df, keys, features, search_space)
        .filter("place = 1")
        .drop("training_months", "place")
    )
    default_model = BoostingRegressor()
    defaults = {
        "choice": len(search_space.candidates),
        **{name: getattr(default_model, name) for name in _HYPERPARAMETERS},
    }
    packed_df = pack_for_forecast(training_df, scoring_df, keys, features).join(
        best_params_df, series_key(keys), "left"
    )
    partitioned_df = repartition_for_fitting(
        packed_df.fillna(defaults), series_key(keys)
    )
    forecasts_df = predict_series(
        partitioned_df,
        keys,
        features,
        PerSeriesRegressor((*search_space.candidates, default_model)),
    )
    return forecasts_df.selectExpr(
        *series_month_key(keys),
        "training_months",
        *_HYPERPARAMETERS,
        "mse",
        "predicted",
    )
