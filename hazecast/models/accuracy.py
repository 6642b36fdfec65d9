"""Evaluation of forecasts and features against observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys, month_key, series_key, series_month_key
from hazecast.functions.index import index_band, parameter_sub_index
from hazecast.functions.numeric import TOLERANCE, snap_to_zero
from hazecast.models.regressors import MODELS
from hazecast.models.selection import select_best_model
from hazecast.operators.forecasts import get_latest_forecasts


def match_observations(
    forecast_log: DataFrame, observed: DataFrame, keys: Keys
) -> DataFrame:
    """Join each model's latest forecast per series and month to the observed `label`, dropping null predictions."""
    latest_forecasts = get_latest_forecasts(
        forecast_log, ["model_name", *series_month_key(keys)]
    )
    return latest_forecasts.filter("predicted IS NOT NULL").join(
        observed, series_month_key(keys)
    )


def score_errors(predictions: DataFrame, group_keys: Keys) -> DataFrame:
    """Compute the row count and the MSE, MAE and bias (mean signed error) of `predicted` for each group."""
    return predictions.groupBy(*group_keys).agg(
        F.expr("count(*) AS scored_months"),
        F.expr("avg(pow(predicted - label, 2)) AS mse"),
        F.expr("avg(abs(predicted - label)) AS mae"),
        F.expr("avg(predicted - label) AS bias"),
    )


def select_model(scores: DataFrame, group_keys: Keys) -> DataFrame:
    """Return each group's `model_name` in `MODELS` with the lowest `mse`, and the number of `candidates` compared."""
    candidates = scores.filter(F.col("model_name").isin(*MODELS)).groupBy(*group_keys)
    pivoted = candidates.agg(
        F.expr("count(*) AS candidates"),
        *(
            F.expr(f"min(mse) FILTER (WHERE model_name = '{name}') AS mse_{name}")
            for name in MODELS
        ),
    )
    mse_cases = " ".join(f"WHEN '{name}' THEN mse_{name}" for name in MODELS)
    best_models = pivoted.withColumn(
        "model_name", select_best_model(tolerance=TOLERANCE)
    )
    return best_models.selectExpr(
        *group_keys,
        "model_name",
        f"CASE model_name {mse_cases} END AS mse",
        "candidates",
    )


def index_skill(forecast: DataFrame, observed: DataFrame, keys: Keys) -> DataFrame:
    """Evaluate the forecast AQI per region and year against observations and a prior-year persistence baseline.

    Both inputs have one row per pollutant and month, with the `predicted` level and the observed `label`
    respectively. A month's three indices all use the same pollutants: those that have a model and were observed
    in both years. `skill` is the relative reduction in MAE over persistence: 1 is perfect, and negative values
    are worse than persistence.
    """
    join_keys = series_month_key(keys)
    prior_year = observed.selectExpr(
        *series_key(keys), "year + 1 AS year", "month", "label AS last_label"
    )
    level_columns = {
        "global_aqi": "predicted",
        "actual": "label",
        "last_year": "last_label",
    }
    matched = (
        forecast.join(observed, join_keys)
        .join(prior_year, join_keys)
        .dropna(subset=list(level_columns.values()))
    )
    aqi_exprs = (
        F.max(parameter_sub_index(level)).alias(name)
        for name, level in level_columns.items()
    )
    monthly_aqi = matched.groupBy(*month_key(keys)).agg(*aqi_exprs)
    scores = monthly_aqi.groupBy(*keys, "year").agg(
        F.expr("count(*) AS scored_months"),
        F.avg((index_band("global_aqi") == index_band("actual")).cast("int")).alias(
            "band_hit_rate"
        ),
        F.expr("avg(global_aqi - actual) AS bias"),
        F.expr("avg(abs(global_aqi - actual)) AS mae"),
        F.expr("avg(abs(last_year - actual)) AS mae_persistence"),
    )
    return scores.selectExpr("*", "1 - try_divide(mae, mae_persistence) AS skill")


def correlations(df: DataFrame, keys: Keys, features: Keys) -> DataFrame:
    """Compute each feature's Pearson `correlation` with the label per series; null if either is constant."""

    def build_variation_check(column: str) -> str:
        return f"max({column}) - min({column}) >= {TOLERANCE}"

    def build_pearson_expr(feature: str) -> str:
        ratio = f"try_divide(covar_pop({feature}, label), stddev_pop({feature}) * stddev_pop(label))"
        return f"if({build_variation_check(feature)} AND {build_variation_check('label')}, greatest(-1D, least(1D, {ratio})), NULL)"

    wide_df = df.groupBy(*series_key(keys)).agg(
        F.expr("count(*) AS training_months"),
        *(
            F.expr(f"{build_pearson_expr(feature)} AS {feature}")
            for feature in features
        ),
    )
    long_df = wide_df.unpivot(
        [*series_key(keys), "training_months"], list(features), "feature", "correlation"
    )
    correlation = snap_to_zero("correlation").alias("correlation")
    return long_df.select(*series_key(keys), "feature", "training_months", correlation)
