"""Incrementally maintained forecast tables. Each function runs a streaming query and returns its output table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    FORECAST_COLUMNS,
    POLLUTANTS,
    RECENT_HISTORY,
    STATE,
    Years,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.functions.numeric import finite_or_null
from hazecast.models.regressors import MODELS
from hazecast.operators.air_index import build_index_table
from hazecast.operators.forecasts import fill_missing
from hazecast.operators.monthly import monthly_weather
from hazecast.operators.readings import filter_parameters, parse_readings
from hazecast.plans.forecasting import weather_forecast
from hazecast.sources import schemas
from hazecast.storage.keyed import KeyedStore
from hazecast.streaming.runner import run_update_stream


def maintain_forecast_index(
    forecasts_df: DataFrame, store: KeyedStore, interval: str | None = None
) -> DataFrame:
    """Update `county_index` as new and revised pollutant forecasts arrive.

    State holds the forecast with the highest `write_id` per county, month and pollutant, so stale writes are ignored.
    """
    key_cols = month_key(COUNTY)
    valid_df = filter_parameters(forecasts_df, POLLUTANTS).dropna(subset=key_cols)
    grouped = valid_df.withColumn("predicted", finite_or_null("predicted")).groupBy(
        *key_cols
    )
    latest_df = grouped.agg(
        *(
            F.expr(
                f"max_by(predicted, write_id) FILTER (WHERE parameter = '{code}') AS {name}"
            )
            for code, name in FORECAST_COLUMNS.items()
        )
    )
    index_df = build_index_table(
        fill_missing(latest_df, list(FORECAST_COLUMNS.values()))
    )
    table = store.table(
        "county_index", index_df.schema, key_cols, partition_by=["year", "month"]
    )
    run_update_stream(index_df, store, table.name, table.upsert, interval)
    return table.read()


def maintain_weather_forecast(
    weather_df: DataFrame,
    grid_df: DataFrame,
    store: KeyedStore,
    interval: str | None = None,
    years: Years = RECENT_HISTORY,
    model_name: str = "linear",
) -> DataFrame:
    """Update `state_weather_forecast`, refitting only the series whose history changed in each micro-batch."""
    key_cols = series_month_key(STATE)
    monthly_weather_df = monthly_weather(
        parse_readings(weather_df, STATE, years=years), STATE
    )
    history_table = store.table(
        "state_weather_history", schemas.monthly_weather(STATE), key_cols
    )
    forecast_table = store.table(
        "state_weather_forecast", schemas.weather_forecast(STATE), key_cols
    )

    def refit_changed_series(changed_df: DataFrame) -> None:
        history_table.upsert(changed_df)
        history_df = history_table.read().join(
            changed_df, series_key(STATE), "left_semi"
        )
        forecast_table.upsert(
            weather_forecast(history_df, grid_df, STATE, MODELS[model_name])
        )

    run_update_stream(
        monthly_weather_df, store, forecast_table.name, refit_changed_series, interval
    )
    return forecast_table.read()
