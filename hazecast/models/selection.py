"""Model selection on held-out months, and forecasts that use the resulting validation errors."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import CALENDAR_FEATURES, Keys, series_key, series_month_key
from hazecast.models.grouped import (
    fit_series,
    forecast,
    pack_for_forecast,
    pack_series,
    predict_series,
    score_series,
    repartition_for_fitting,
)
from hazecast.models.panels import Panel
from hazecast.models.regressors import (
    DEFAULT_MODEL,
    MODELS,
    PerSeriesRegressor,
    MeanRegressor,
    Regressor,
)
from hazecast.storage.scratch import materialize

TEST_FRACTION = 0.2
SPLIT_SEED = 0
NUM_FOLDS = 3

_SPLIT_RESOLUTION = 1_000_000
_MODELS_WITH_BASELINE = {"mean": MeanRegressor(), **MODELS}


def with_train_test_split(
    df: DataFrame,
    keys: Keys,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign each series month to `train` or `test` deterministically, by hashing its key and the seed."""
    bucket_sql = f"pmod(xxhash64({seed:d}, {', '.join(series_month_key(keys))}), {_SPLIT_RESOLUTION})"
    return df.withColumn(
        "subset",
        F.expr(
            f"if({bucket_sql} < {test_fraction * _SPLIT_RESOLUTION}, 'test', 'train')"
        ),
    )


def compute_holdout_scores(
    split_df: DataFrame, keys: Keys, features: Keys
) -> DataFrame:
    """Fit each model on the `train` subset and return its mean squared error on `test`, per series.

    The errors are null if either subset is empty.
    """
    packed_df = pack_series(split_df, keys, features, is_training="subset = 'train'")
    return score_series(packed_df, keys, features, _MODELS_WITH_BASELINE).selectExpr(
        *series_key(keys),
        "training_months + test_months AS months",
        "test_months",
        *(
            f"try_divide({name}, test_months) AS mse_{name}"
            for name in _MODELS_WITH_BASELINE
        ),
    )


def build_year_folds(
    df: DataFrame, keys: Keys, features: Keys, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return one packed row per series and `fold`, with that fold's years held out.

    Whole years are held out because adjacent months are correlated and would give overly optimistic scores.
    Series with a single fold have no training data and are dropped.
    """
    packed_df = pack_series(df, keys, features).withColumn(
        "folds",
        F.expr(
            f"array_distinct(transform(months, month -> pmod(month.year, {num_folds:d})))"
        ),
    )
    months = F.transform(
        "months",
        lambda month: month.withField(
            "is_training", month.year % num_folds != F.col("fold")
        ),
    )
    folds_df = packed_df.filter("size(folds) > 1").withColumn(
        "fold", F.explode("folds")
    )
    return folds_df.select(*series_key(keys), "fold", months.alias("months"))


def cross_validate(
    df: DataFrame, keys: Keys, features: Keys, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each model's cross-validated mean squared error per series."""
    scores_df = score_series(
        build_year_folds(df, keys, features, num_folds),
        keys,
        features,
        _MODELS_WITH_BASELINE,
    )
    return scores_df.groupBy(*series_key(keys)).agg(
        F.expr("sum(test_months) AS training_months"),
        *(
            F.expr(f"sum({name}) / sum(test_months) AS mse_{name}")
            for name in _MODELS_WITH_BASELINE
        ),
    )


def select_best_model(tolerance: float = 0.0) -> Column:
    """Select the first model with `mse_<name>` within a relative `tolerance` of the lowest; null if all are null."""
    min_mse_sql = f"least({', '.join(f'mse_{name}' for name in MODELS)})"
    when_clauses = " ".join(
        f"WHEN mse_{name} <= {min_mse_sql} * (1 + {tolerance}D) THEN '{name}'"
        for name in MODELS
    )
    return F.expr(f"CASE {when_clauses} END")


def forecast_with_best_model(
    training_df: DataFrame, scoring_df: DataFrame, keys: Keys, features: Keys
) -> DataFrame:
    """Forecast each series with the model that has the lowest holdout error, refitted on all training months.

    Series too short to score fall back to the default model.
    """
    mse_cols = [f"mse_{name}" for name in MODELS]
    training_df = materialize(training_df)
    best_models_df = compute_holdout_scores(
        with_train_test_split(training_df, keys), keys, features
    ).select(
        *series_key(keys),
        *mse_cols,
        F.coalesce(select_best_model(), F.lit(DEFAULT_MODEL)).alias("model_name"),
    )
    model_index = F.array_position(F.lit(list(MODELS)), F.col("model_name")) - 1
    packed_df = pack_for_forecast(training_df, scoring_df, keys, features).join(
        best_models_df, series_key(keys)
    )
    partitioned_df = repartition_for_fitting(
        packed_df.withColumn("choice", model_index), series_key(keys)
    )
    forecasts_df = predict_series(
        partitioned_df, keys, features, PerSeriesRegressor(tuple(MODELS.values()))
    )
    return forecasts_df.selectExpr(
        *series_month_key(keys), "training_months", *mse_cols, "model_name", "predicted"
    )


def compute_error_margins(
    df: DataFrame,
    scoring_df: DataFrame,
    keys: Keys,
    features: Keys,
    model: Regressor,
    coverage: float,
) -> DataFrame:
    """Compute the `margin` per series that bounds the model's absolute error with probability `coverage`.

    The margin is the corresponding order statistic of the absolute errors on held-out years (cross-conformal
    prediction, Vovk 2015), so it is distribution-free. It is null if the series is too short to have that rank.
    Held-out months are scored using the weather forecast in `scoring_df` for the same calendar month, so the
    margin also accounts for weather forecast error.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")

    def compute_abs_errors(panel: Panel) -> np.ndarray:
        observed, forecasted = np.hsplit(panel.features, 2)
        eval_panel = replace(
            panel, features=np.where(panel.is_training[:, None], observed, forecasted)
        )
        return np.abs(model.predict(eval_panel) - panel.labels)[~panel.is_training]

    weather_df = scoring_df.groupBy(*keys, "month").agg(
        F.min_by(F.struct(*features), "year").alias("outlook")
    )
    forecast_cols = {
        f"{name}_guess": (
            F.col(name)
            if name in CALENDAR_FEATURES
            else F.coalesce(f"outlook.{name}", name)
        )
        for name in features
    }
    df = df.join(weather_df, [*keys, "month"], "left").withColumns(forecast_cols)
    input_cols = [*features, *forecast_cols]
    errors_df = fit_series(
        build_year_folds(df, keys, input_cols, NUM_FOLDS),
        keys,
        input_cols,
        compute_abs_errors,
    )
    sorted_df = errors_df.groupBy(*series_key(keys)).agg(
        F.expr("sort_array(flatten(collect_list(results))) AS misses")
    )
    rank_sql = f"int(ceil((size(misses) + 1) * {coverage}))"
    return sorted_df.selectExpr(
        *series_key(keys), f"try_element_at(misses, {rank_sql}) AS margin"
    )


def forecast_with_intervals(
    training_df: DataFrame,
    scoring_df: DataFrame,
    keys: Keys,
    features: Keys,
    model: Regressor,
    coverage: float,
) -> DataFrame:
    """Forecast each series with `lower` and `upper` prediction interval bounds based on its error margin."""
    training_df = materialize(training_df)
    scoring_df = materialize(scoring_df)
    margins_df = compute_error_margins(
        training_df, scoring_df, keys, features, model, coverage
    )
    forecasts_df = forecast(training_df, scoring_df, keys, features, model).join(
        margins_df, series_key(keys), "left"
    )
    bound_exprs = ("predicted - margin AS lower", "predicted + margin AS upper")
    return forecasts_df.selectExpr(
        *series_month_key(keys), "training_months", "predicted", *bound_exprs
    )
