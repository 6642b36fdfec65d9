"""Jobs that combine the six pollutant forecasts and compute the air quality index (AQI) from them.

`pollutant_forecasts` and `combined` are output paths of upstream jobs. If omitted, forecasts are read from
the external forecast log in the input folder.
"""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, STATE, Keys, month_key
from hazecast.operators.air_index import build_index_table
from hazecast.operators.forecasts import combine_pollutants
from hazecast.operators.readings import cast_columns
from hazecast.sources import schemas
from hazecast.sources.inputs import Folders, Inputs
from hazecast.sources.stage_csv import read_delimited_text, write_csv


def state_forecast_combine(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutant_forecasts: str | None = None,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Combine the six pollutant forecasts and the grid into one row per state and month.

    Missing forecasts default to 0. If `output` is set, write a single CSV file with a header.
    """
    return _export(
        _combine_pollutant_forecasts(
            Inputs(spark, folder, STATE), pollutant_forecasts, grid, grid_header
        ),
        output,
        STATE,
    )


def county_forecast_combine(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutant_forecasts: str | None = None,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Combine the six pollutant forecasts and the grid into one row per county and month.

    Missing forecasts default to 0. If `output` is set, write a sorted CSV table with a header.
    """
    return _export(
        _combine_pollutant_forecasts(
            Inputs(spark, folder, COUNTY), pollutant_forecasts, grid, grid_header
        ),
        output,
        COUNTY,
    )


def state_aqi_index(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    combined: str | None = None,
) -> DataFrame:
    """Compute the six sub-indices and the overall AQI from the combined state forecasts.

    If `output` is set, write a single CSV file with a header.
    """
    return _export(_index(Inputs(spark, folder, STATE), combined), output, STATE)


def county_aqi_index(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    combined: str | None = None,
) -> DataFrame:
    """Compute the six sub-indices and the overall AQI from the combined county forecasts.

    If `output` is set, write a sorted CSV table with a header.
    """
    return _export(_index(Inputs(spark, folder, COUNTY), combined), output, COUNTY)


def _combine_pollutant_forecasts(
    inputs: Inputs,
    forecasts_path: str | None = None,
    grid: str | None = None,
    header: bool = True,
) -> DataFrame:
    return combine_pollutants(
        inputs.grid(grid, header),
        inputs.pollutant_forecasts(forecasts_path),
        inputs.keys,
    )


def _index(inputs: Inputs, combined: str | None) -> DataFrame:
    if combined is None:
        return build_index_table(_combine_pollutant_forecasts(inputs))
    raw_df = read_delimited_text(inputs.spark, combined)
    return build_index_table(
        cast_columns(raw_df, schemas.combined_forecast_schema(inputs.keys))
    )


def _export(table: DataFrame, output: str | None, keys: Keys) -> DataFrame:
    """Write CSV if `output` is set. Only state tables use one file, as they don't grow with the monitoring network."""
    if output:
        write_csv(table, output, sort_by=month_key(keys), single_file=keys == STATE)
    return table
