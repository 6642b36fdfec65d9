"""Jobs that forecast monthly temperature, wind, humidity and pressure, with one model per feed and region."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import (
    COUNTY,
    DEFAULT_STATE,
    RECENT_HISTORY,
    STATE,
    WEATHER_FEEDS,
    Keys,
    Years,
    month_key,
)
from hazecast.models.regressors import DEFAULT_MODEL, MODELS
from hazecast.operators.forecasts import append_forecast
from hazecast.operators.monthly import monthly_weather
from hazecast.operators.series import select_training_window
from hazecast.plans.forecasting import weather_forecast
from hazecast.sources.inputs import Feeds, Folders, Inputs
from hazecast.sources.stage_csv import write_csv
from hazecast.storage.files import Files
from hazecast.storage.scratch import materialize


def state_weather_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    feeds: Feeds = None,
    years: Years = RECENT_HISTORY,
    months: int | None = None,
    model: str = DEFAULT_MODEL,
    whole_labels: bool = False,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Forecast each state's weather for the months in the grid, using boosted trees by default.

    If `output` is set, write two CSV datasets with headers, each partitioned by feed: `forecast`, which
    downstream jobs read, and `history`, the observed months with the forecast appended.
    """
    inputs = Inputs(spark, folder, STATE)
    history_df = _load_weather_history(inputs, feeds, years, months)
    grid_df = inputs.grid(grid, grid_header)
    if output is None:
        return weather_forecast(history_df, grid_df, STATE, MODELS[model], whole_labels)
    Files(spark).require_absent(output)
    history_df = materialize(history_df)
    forecast_df = materialize(
        weather_forecast(history_df, grid_df, STATE, MODELS[model], whole_labels)
    )
    _export(append_forecast(history_df, forecast_df, STATE), f"{output}/history", STATE)
    return _export(forecast_df, f"{output}/forecast", STATE)


def county_weather_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    state: int | None = DEFAULT_STATE,
    feeds: Feeds = None,
    years: Years = RECENT_HISTORY,
    months: int | None = None,
    model: str = DEFAULT_MODEL,
    whole_labels: bool = False,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Forecast the weather for one state's counties, using boosted trees by default.

    If `output` is set, write one CSV table per feed, with headers.
    """
    inputs = Inputs(spark, folder, COUNTY, state)
    history_df = _load_weather_history(inputs, feeds, years, months)
    forecast_df = weather_forecast(
        history_df, inputs.grid(grid, grid_header), COUNTY, MODELS[model], whole_labels
    )
    return _export(forecast_df, output, COUNTY)


def weather_forecast_linear(
    spark: SparkSession, folder: Folders, output: str | None = None
) -> DataFrame:
    """Forecast the weather for counties in all states with linear regression, which extrapolates trends."""
    return county_weather_forecast(spark, folder, output, state=None, model="linear")


def weather_forecast_tree(
    spark: SparkSession, folder: Folders, output: str | None = None
) -> DataFrame:
    """Forecast the weather for counties in all states with one regression tree per series (no extrapolation)."""
    return county_weather_forecast(spark, folder, output, state=None, model="tree")


def history_and_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    years: Years = RECENT_HISTORY,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Append each county's stored weather forecast to its observed months to form one time series for charting.

    If `output` is set, write one sorted CSV table per feed, with headers.
    """
    inputs = Inputs(spark, folder, COUNTY)
    history_df = _load_weather_history(inputs, WEATHER_FEEDS, years)
    return _export(
        append_forecast(
            history_df, inputs.weather_forecasts(weather_forecasts), COUNTY
        ),
        output,
        COUNTY,
    )


def _load_weather_history(
    inputs: Inputs, feeds: Feeds, years: Years, months: int | None = None
) -> DataFrame:
    history_df = monthly_weather(inputs.weather(feeds, years), inputs.keys)
    return (
        history_df
        if months is None
        else select_training_window(history_df, inputs.keys, months)
    )


def _export(table: DataFrame, output: str | None, keys: Keys) -> DataFrame:
    if output:
        write_csv(table, output, partition_by=["parameter"], sort_by=month_key(keys))
    return table
