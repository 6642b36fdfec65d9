"""Jobs that forecast each pollutant's monthly level from stored weather forecasts.

`features` and `weather_forecasts` are output paths of upstream jobs. If omitted, features are built
from the daily readings and weather is read from the external forecast log in the input folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    DEFAULT_STATE,
    FORECAST_YEAR,
    FULL_HISTORY,
    POLLUTANT_FEATURES,
    POLLUTANTS,
    STATE,
    WEATHER_FEATURES,
    Years,
    series_key,
)
from hazecast.jobs.features import build_features
from hazecast.models.regressors import DEFAULT_MODEL, MODELS
from hazecast.models.selection import forecast_with_best_model, forecast_with_intervals
from hazecast.models.tuning import SearchSpace, forecast_tuned
from hazecast.operators.forecasts import align_weather, reconcile_counties
from hazecast.operators.monthly import training_months
from hazecast.operators.readings import filter_years
from hazecast.plans.forecasting import forecast_pollutants
from hazecast.sources import schemas
from hazecast.sources.inputs import Feeds, Folders, Inputs
from hazecast.sources.stage_csv import SHARD_SIZE, write_sharded


def state_pollutant_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    model: str = DEFAULT_MODEL,
    features: str | None = None,
    weather_forecasts: str | None = None,
    grid: str | None = None,
    grid_header: bool = True,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Forecast each pollutant per state, training on observed weather and scoring on forecast weather.

    If `output` is set, write CSV shards with headers for each pollutant, with at most `shard_size` states per shard.
    """
    inputs = Inputs(spark, folder, STATE)
    history_df = _load_features(inputs, features, pollutants, years)
    weather_df = inputs.weather_forecasts(weather_forecasts)
    forecast_df = forecast_pollutants(
        history_df, weather_df, inputs.grid(grid, grid_header), STATE, MODELS[model]
    )
    if output:
        write_sharded(forecast_df, output, STATE, shard_size)
    return forecast_df


def county_pollutant_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    state: int | None = DEFAULT_STATE,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    model: str = DEFAULT_MODEL,
    features: str | None = None,
    weather_forecasts: str | None = None,
    grid: str | None = None,
    grid_header: bool = True,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Forecast each pollutant for one state's counties, training on observed weather and scoring on forecast weather.

    If `output` is set, write CSV shards with headers for each pollutant, with at most `shard_size` counties per shard.
    """
    inputs = Inputs(spark, folder, COUNTY, state)
    history_df = _load_features(inputs, features, pollutants, years)
    weather_df = inputs.weather_forecasts(weather_forecasts)
    forecast_df = forecast_pollutants(
        history_df, weather_df, inputs.grid(grid, grid_header), COUNTY, MODELS[model]
    )
    if output:
        write_sharded(forecast_df, output, COUNTY, shard_size)
    return forecast_df


def pollutant_forecast_linear(
    spark: SparkSession, folder: Folders, output: str | None = None
) -> DataFrame:
    """Forecast pollutants for counties in all states with one six-feature linear regression per series."""
    return county_pollutant_forecast(
        spark, folder, output, state=None, model="linear"
    ).drop(*WEATHER_FEATURES)


def pollutant_forecast_forest(
    spark: SparkSession, folder: Folders, output: str | None = None
) -> DataFrame:
    """Forecast pollutants for counties in all states with one random forest per series."""
    return county_pollutant_forecast(
        spark, folder, output, state=None, model="forest"
    ).drop(*WEATHER_FEATURES)


def best_model_forecast(
    spark: SparkSession,
    folder: Folders,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    features: str | None = None,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Forecast each county pollutant series with the model type that performs best on its held-out months."""
    training_df, scoring_df = _load_training_and_scoring_rows(
        Inputs(spark, folder, COUNTY), features, pollutants, years, weather_forecasts
    )
    return forecast_with_best_model(training_df, scoring_df, COUNTY, POLLUTANT_FEATURES)


def tuned_pollutant_forecast(
    spark: SparkSession,
    folder: Folders,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    features: str | None = None,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Forecast each state pollutant series with boosting hyperparameters tuned per series by cross-validation."""
    training_df, scoring_df = _load_training_and_scoring_rows(
        Inputs(spark, folder, STATE), features, pollutants, years, weather_forecasts
    )
    return forecast_tuned(
        training_df, scoring_df, STATE, POLLUTANT_FEATURES, SearchSpace()
    )


def pollutant_forecast_intervals(
    spark: SparkSession,
    folder: Folders,
    *,
    coverage: float = 0.8,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    model: str = DEFAULT_MODEL,
    features: str | None = None,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Forecast each state pollutant series with prediction intervals based on model errors in held-out years.

    Held-out years are also scored on forecast weather, so the intervals account for weather forecast error.
    """
    training_df, scoring_df = _load_training_and_scoring_rows(
        Inputs(spark, folder, STATE), features, pollutants, years, weather_forecasts
    )
    return forecast_with_intervals(
        training_df, scoring_df, STATE, POLLUTANT_FEATURES, MODELS[model], coverage
    )


def county_state_reconciliation(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    years: Years = (FORECAST_YEAR - 1, FORECAST_YEAR - 1),
    pollutant_forecasts: str | None = None,
    state_forecasts: str | None = None,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Scale the stored county pollutant forecasts so that their weighted mean matches the state forecast.

    The state mean weights all readings equally, so each county is weighted by its reading count in `years`.
    If `output` is set, write the reconciled forecasts in the sharded format that `county_forecast_combine` reads.
    """
    inputs = Inputs(spark, folder, COUNTY)
    readings_df = inputs.pollutants(POLLUTANTS, years)
    weights_df = readings_df.groupBy(*series_key(COUNTY)).agg(
        F.count("max_value").alias("weight")
    )
    state_forecast_df = Inputs(spark, folder, STATE).pollutant_forecasts(
        state_forecasts
    )
    reconciled_df = reconcile_counties(
        inputs.pollutant_forecasts(pollutant_forecasts), state_forecast_df, weights_df
    )
    if output:
        forecast_df = reconciled_df.withColumn("predicted", F.col("reconciled"))
        write_sharded(
            forecast_df.to(schemas.pollutant_forecast_schema(COUNTY)),
            output,
            COUNTY,
            shard_size,
        )
    return reconciled_df


def _load_training_and_scoring_rows(
    inputs: Inputs,
    features: str | None,
    pollutants: Feeds,
    years: Years,
    weather_forecasts: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring DataFrames."""
    training_df = training_months(
        _load_features(inputs, features, pollutants, years), inputs.keys
    )
    return training_df, align_weather(
        inputs.grid(), inputs.weather_forecasts(weather_forecasts), inputs.keys
    )


def _load_features(
    inputs: Inputs, path: str | None, pollutants: Feeds, years: Years
) -> DataFrame:
    if path is None:
        return build_features(inputs, pollutants, years)
    return filter_years(
        inputs.stage(path, schemas.features(inputs.keys), pollutants), years
    )
