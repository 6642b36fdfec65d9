"""Jobs that compare stored forecasts with the same calendar month of an observed baseline year.

`weather_forecasts` and `index` are output paths of upstream jobs. If omitted, forecasts are read from the
external forecast log in the input folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import BASELINE_YEAR, COUNTY, STATE, WEATHER_FEEDS, month_key
from hazecast.jobs.chain import state_aqi_forecast
from hazecast.jobs.index import state_aqi_index
from hazecast.operators.readings import cast_columns
from hazecast.plans.stages import define_stage_tables
from hazecast.plans.trends import (
    compute_daily_weather_change,
    compute_index_change,
    compute_weather_change,
)
from hazecast.sources import schemas
from hazecast.sources.inputs import Feeds, Folders, Inputs
from hazecast.sources.stage_csv import read_delimited_text, write_csv
from hazecast.storage.files import Files
from hazecast.storage.scratch import create_scratch_folder
from hazecast.storage.stages import MARKER_FOLDER, FolderStageStore


def warming_trend(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    baseline_year: int = BASELINE_YEAR,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Compare each state's temperature forecast with its mean temperature in the same month of the baseline year.

    If `output` is set, write a single CSV file with a header.
    """
    change_df = _compare_with_baseline(
        Inputs(spark, folder, STATE), ["TEMP"], baseline_year, weather_forecasts
    ).drop("parameter")
    if output:
        write_csv(change_df, output, sort_by=month_key(STATE), single_file=True)
    return change_df


def state_weather_trend(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    feeds: Feeds = WEATHER_FEEDS,
    baseline_year: int = BASELINE_YEAR,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Compare each state's weather forecasts with its monthly means in the baseline year.

    If `output` is set, write one sorted CSV table per feed, with headers.
    """
    return _compare_with_baseline(
        Inputs(spark, folder, STATE), feeds, baseline_year, weather_forecasts, output
    )


def county_weather_trend(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    feeds: Feeds = WEATHER_FEEDS,
    baseline_year: int = BASELINE_YEAR,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Compare each county's weather forecasts with its monthly means in the baseline year.

    If `output` is set, write one sorted CSV table per feed, with headers.
    """
    return _compare_with_baseline(
        Inputs(spark, folder, COUNTY), feeds, baseline_year, weather_forecasts, output
    )


def weather_trend_daily(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    feeds: Feeds = ("PRESS", "RH_DP", "WIND"),
    baseline_year: int = BASELINE_YEAR,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Compare each daily reading in the baseline year with its state's forecast for the same calendar month.

    If `output` is set, write one CSV table per feed, with headers.
    """
    inputs = Inputs(spark, folder, STATE)
    readings_df = inputs.weather(feeds, (baseline_year, baseline_year))
    change_df = compute_daily_weather_change(
        readings_df, inputs.weather_forecasts(weather_forecasts, feeds), STATE
    )
    if output:
        write_csv(change_df, output, partition_by=["parameter"])
    return change_df


def aqi_trend(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    baseline_year: int = BASELINE_YEAR,
    index: str | None = None,
) -> DataFrame:
    """Compare each state's forecast AQI with its mean published AQI in the same month of the baseline year.

    `index` is the path to an AQI table or to the state pipeline's output folder.
    If `output` is set, write a single CSV file with a header.
    """
    if index is None:
        forecast_df = state_aqi_index(spark, folder)
    elif Files(spark).exists(f"{index}/{MARKER_FOLDER}"):
        forecast_df = FolderStageStore(spark, index).read(
            define_stage_tables(STATE)["index"]
        )
    else:
        schema = schemas.region_month_schema(STATE, global_aqi=schemas.DOUBLE)
        forecast_df = cast_columns(read_delimited_text(spark, index), schema)
    published_df = Inputs(spark, folder, STATE).published_index(
        (baseline_year, baseline_year)
    )
    change_df = compute_index_change(published_df, forecast_df, STATE)
    if output:
        write_csv(change_df, output, sort_by=month_key(STATE), single_file=True)
    return change_df


def published_forecast_trends(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    chain: str | None = None,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Publish the state pipeline's AQI and weather forecasts, and compare the published data with the baseline year.

    `chain` is the output folder of a completed `state_aqi_forecast` run; if omitted, that job runs in `<output>/chain`.
    Forecasts are published there as CSV under `index` and `weather/parameter=<feed>`. If `output` is set, write one
    CSV file per weather feed and one for `AQI` to `<output>/change`. All CSV files include a header.
    """
    if chain is None:
        chain = f"{output}/chain" if output else create_scratch_folder(spark, "chain")
        state_aqi_forecast(spark, folder, chain)
    stage_store = FolderStageStore(spark, chain)
    tables = define_stage_tables(STATE)
    aqi_df = stage_store.read(tables["index"])
    weather_table = replace(
        tables["weather_forecast"],
        name="weather",
        partition_by=["parameter"],
        export=True,
    )
    if not stage_store.is_finished(weather_table):
        stage_store.write(weather_table, stage_store.read(tables["weather_forecast"]))

    inputs = Inputs(spark, folder, STATE)
    baseline_range = (baseline_year, baseline_year)
    aqi_change_df = compute_index_change(
        inputs.published_index(baseline_range), aqi_df, STATE
    ).withColumnRenamed("global_aqi", "predicted")
    change_df = compute_weather_change(
        inputs.weather(WEATHER_FEEDS, baseline_range),
        stage_store.read(weather_table),
        STATE,
    )
    change_df = change_df.unionByName(
        aqi_change_df.selectExpr("'AQI' AS parameter", "*")
    )
    if output:
        write_csv(
            change_df,
            f"{output}/change",
            partition_by=["parameter"],
            sort_by=month_key(STATE),
            single_file=True,
        )
    return change_df


def _compare_with_baseline(
    inputs: Inputs,
    feeds: Feeds,
    baseline_year: int,
    forecasts_path: str | None,
    output: str | None = None,
) -> DataFrame:
    readings_df = inputs.weather(feeds, (baseline_year, baseline_year))
    change_df = compute_weather_change(
        readings_df, inputs.weather_forecasts(forecasts_path, feeds), inputs.keys
    )
    if output:
        write_csv(
            change_df,
            output,
            partition_by=["parameter"],
            sort_by=month_key(inputs.keys),
        )
    return change_df
