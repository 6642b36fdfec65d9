"""Entry points for the streaming jobs.

Each job streams new files from a Parquet table, such as `<folder>/daily_pollutant.parquet/`, in every input folder
that has it, and stores its tables and checkpoint in `output`. A rerun on the same folders resumes from the checkpoint.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.catalog import COUNTY, RECENT_HISTORY, STATE, Years
from hazecast.functions.index import ALERT_LEVEL
from hazecast.sources import schemas
from hazecast.sources.inputs import Folders, Inputs
from hazecast.storage.keyed import KeyedStore
from hazecast.streaming.forecasts import (
    maintain_forecast_index,
    maintain_weather_forecast,
)
from hazecast.streaming.readings import (
    maintain_alerts,
    maintain_monthly_means,
    maintain_state_features,
)
from hazecast.streaming.runner import FILES_PER_BATCH, read_parquet_stream

STREAMED_TABLES: dict[str, StructType] = {
    "daily_pollutant": schemas.DAILY_POLLUTANT,
    "daily_weather": schemas.DAILY_WEATHER,
    "county_outlooks": schemas.outlook_log(COUNTY),
}


def stream_monthly_means(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly county pollutant means as readings arrive, deduplicating redelivered rows."""
    pollutant_stream = _read_stream(spark, folder, "daily_pollutant", files_per_batch)
    return maintain_monthly_means(pollutant_stream, KeyedStore(spark, output), interval)


def stream_state_features(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the state feature table from independent pollutant and weather streams."""
    pollutant_stream = _read_stream(spark, folder, "daily_pollutant", files_per_batch)
    weather_stream = _read_stream(spark, folder, "daily_weather", files_per_batch)
    return maintain_state_features(
        pollutant_stream, weather_stream, KeyedStore(spark, output), interval
    )


def stream_aqi_alerts(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    level: int = ALERT_LEVEL,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Emit one alert per county, pollutant and day when an incoming reading reaches the AQI threshold `level`."""
    pollutant_stream = _read_stream(spark, folder, "daily_pollutant", files_per_batch)
    return maintain_alerts(pollutant_stream, KeyedStore(spark, output), interval, level)


def stream_forecast_index(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the county AQI table as new and revised pollutant forecasts arrive."""
    forecast_stream = _read_stream(spark, folder, "county_outlooks", files_per_batch)
    return maintain_forecast_index(forecast_stream, KeyedStore(spark, output), interval)


def stream_forecast_refresh(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    years: Years = RECENT_HISTORY,
    model: str = "linear",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Refit and republish each state's weather forecast whenever new or late readings change its history."""
    weather_stream = _read_stream(spark, folder, "daily_weather", files_per_batch)
    grid_df = Inputs(spark, folder, STATE).grid()
    return maintain_weather_forecast(
        weather_stream, grid_df, KeyedStore(spark, output), interval, years, model
    )


def _read_stream(
    spark: SparkSession, folder: Folders, table: str, files_per_batch: int
) -> DataFrame:
    paths = Inputs(spark, folder).locate(f"{table}.parquet")
    streams = (
        read_parquet_stream(spark, path, STREAMED_TABLES[table], files_per_batch)
        for path in paths
    )
    return reduce(DataFrame.unionByName, streams)
