"""From daily readings to next year's index.

    weather readings --> monthly weather --> weather forecast --+
                               |                                v
    pollutant readings ----> features ---------------> pollutant forecast --> combined --> index

A plan has the same shape for five regions as for fifty thousand: feeds and regions are data, not loops.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import (
    CALENDAR_FEATURES,
    FULL_HISTORY,
    POLLUTANT_FEATURES,
    RECENT_HISTORY,
    Keys,
    Years,
    month_key,
    series_month_key,
)
from hazecast.functions.numeric import all_finite, truncate_to_integer
from hazecast.models.grouped import forecast
from hazecast.models.regressors import DEFAULT_MODEL, MODELS, Regressor
from hazecast.operators.air_index import with_overall_index
from hazecast.operators.forecasts import align_weather, combine_pollutants
from hazecast.operators.monthly import (
    join_weather,
    aggregate_monthly_pollutants,
    monthly_weather,
    training_months,
)
from hazecast.operators.readings import filter_years
from hazecast.operators.series import interpolate_gaps
from hazecast.storage.scratch import materialize


@dataclass(frozen=True)
class ChainSettings:
    """The kind of model that the whole chain uses, and the years that each half of it learns from."""

    model: Regressor = MODELS[DEFAULT_MODEL]
    pollutant_years: Years = FULL_HISTORY
    weather_years: Years = RECENT_HISTORY

    @property
    def all_years(self) -> Years:
        """The years for which monthly weather is needed."""
        ends = (*self.pollutant_years, *self.weather_years)
        return min(ends), max(ends)

    def shifted(self, years: int) -> "ChainSettings":
        """The same settings for a forecast that many years later."""
        periods = (
            (first + years, last + years)
            for first, last in (self.pollutant_years, self.weather_years)
        )
        return ChainSettings(self.model, *periods)


def build_pollutant_features(
    pollutants: DataFrame, weather_months: DataFrame, keys: Keys
) -> DataFrame:
    """Monthly pollutant means beside the month's weather, for the months in which all four feeds reported."""
    return join_weather(
        aggregate_monthly_pollutants(pollutants, keys), weather_months, month_key(keys)
    )


def build_gap_filled_features(
    pollutants: DataFrame, weather_months: DataFrame, keys: Keys
) -> DataFrame:
    """`pollutant_features` on weather whose inner gaps are interpolated, with the number of `filled_feeds`.

    A month without a value at either end of its series cannot be filled, and stays as it is.
    """
    weather_months = materialize(weather_months)
    filled = interpolate_gaps(
        weather_months.filter("arithmetic_mean IS NOT NULL"), keys, "arithmetic_mean"
    )
    filled = filled.join(
        weather_months.select(*series_month_key(keys)), series_month_key(keys), "full"
    )
    filled_feeds = F.expr("int(count_if(is_filled)) AS filled_feeds")
    return join_weather(
        aggregate_monthly_pollutants(pollutants, keys),
        filled,
        month_key(keys),
        filled_feeds,
    )


def build_weather_labels(
    weather_months: DataFrame, keys: Keys, whole_labels: bool = False
) -> DataFrame:
    """The monthly means that a weather model learns from, optionally cut to whole numbers."""
    labels = weather_months.selectExpr(
        *series_month_key(keys), "arithmetic_mean AS label"
    ).filter(all_finite("label"))
    return (
        labels.withColumn("label", truncate_to_integer("label"))
        if whole_labels
        else labels
    )


def weather_forecast(
    weather_months: DataFrame,
    grid: DataFrame,
    keys: Keys,
    model: Regressor,
    whole_labels: bool = False,
) -> DataFrame:
    """Forecast every weather series for its region's grid months, from month and year alone."""
    return forecast(
        build_weather_labels(weather_months, keys, whole_labels),
        grid,
        keys,
        CALENDAR_FEATURES,
        model,
    )


def forecast_pollutants(
    features: DataFrame,
    weather_forecasts: DataFrame,
    grid: DataFrame,
    keys: Keys,
    model: Regressor,
) -> DataFrame:
    """Forecast every pollutant series: learn from observed weather, then score on forecast weather."""
    scoring = align_weather(grid, weather_forecasts, keys)
    return forecast(
        training_months(features, keys), scoring, keys, POLLUTANT_FEATURES, model
    )


def forecast_pollutants_from_readings(
    pollutants: DataFrame,
    weather: DataFrame,
    grid: DataFrame,
    keys: Keys,
    settings: ChainSettings,
) -> DataFrame:
    """From readings to pollutant forecasts. Only the monthly weather, which both halves need, is computed ahead."""
    weather_months = materialize(
        monthly_weather(filter_years(weather, settings.all_years), keys)
    )
    features = build_pollutant_features(
        filter_years(pollutants, settings.pollutant_years), weather_months, keys
    )
    outlook = weather_forecast(
        filter_years(weather_months, settings.weather_years), grid, keys, settings.model
    )
    return forecast_pollutants(features, outlook, grid, keys, settings.model)


def forecast_aqi(
    pollutants: DataFrame,
    weather: DataFrame,
    grid: DataFrame,
    keys: Keys,
    settings: ChainSettings,
) -> DataFrame:
    """The whole chain as one plan."""
    levels = forecast_pollutants_from_readings(
        pollutants, weather, grid, keys, settings
    )
    return with_overall_index(combine_pollutants(grid, levels, keys))
