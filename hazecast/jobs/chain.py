"""End-to-end pipelines from daily files to next year's AQI forecast, with persisted, resumable stages.

A run skips stages that are already complete in `output`. If `stage` is given, only that stage runs, reading
the persisted upstream tables, and its result is returned.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    DEFAULT_STATE,
    FORECAST_COLUMNS,
    FULL_HISTORY,
    OUTLOOK_CUTOFF,
    POLLUTANTS,
    RECENT_HISTORY,
    STATE,
    WEATHER_FEEDS,
    Years,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.functions.dates import year_month
from hazecast.functions.index import parameter_sub_index
from hazecast.functions.numeric import stable_mean
from hazecast.jobs import deliveries
from hazecast.models.regressors import DEFAULT_MODEL, MODELS
from hazecast.operators.forecasts import get_latest_forecasts
from hazecast.operators.merges import keep_greatest
from hazecast.operators.monthly import training_months
from hazecast.operators.readings import filter_parameters, filter_received_between
from hazecast.plans.forecasting import ChainSettings, forecast_aqi
from hazecast.plans.stages import (
    ForecastPipeline,
    define_keyed_stage_tables,
    build_run_settings,
    define_stage_tables,
)
from hazecast.sources.inputs import Folders, Inputs
from hazecast.storage.keyed import KeyedStore
from hazecast.storage.scratch import materialize
from hazecast.storage.stages import FolderStageStore, KeyedStageStore


def state_aqi_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    stage: str | None = None,
    model: str = DEFAULT_MODEL,
    years: Years = FULL_HISTORY,
    weather_years: Years = RECENT_HISTORY,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Forecast next year's monthly air quality index per state by running the full pipeline on the daily files."""
    inputs = Inputs(spark, folder, STATE)
    settings = ChainSettings(MODELS[model], years, weather_years)
    store = FolderStageStore(spark, output, build_run_settings(inputs, settings, grid))
    return ForecastPipeline(
        inputs,
        inputs.grid(grid, grid_header),
        settings,
        store,
        define_stage_tables(inputs.keys),
    ).run(stage)


def county_aqi_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    state: int = DEFAULT_STATE,
    stage: str | None = None,
    model: str = DEFAULT_MODEL,
    years: Years = FULL_HISTORY,
    weather_years: Years = RECENT_HISTORY,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Forecast next year's monthly air quality index for the counties of one state."""
    inputs = Inputs(spark, folder, COUNTY, state)
    settings = ChainSettings(MODELS[model], years, weather_years)
    store = FolderStageStore(spark, output, build_run_settings(inputs, settings, grid))
    return ForecastPipeline(
        inputs,
        inputs.grid(grid, grid_header),
        settings,
        store,
        define_stage_tables(inputs.keys),
    ).run(stage)


def national_county_aqi_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    stage: str | None = None,
    model: str = DEFAULT_MODEL,
    years: Years = FULL_HISTORY,
    weather_years: Years = RECENT_HISTORY,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Forecast next year's monthly air quality index for every county, and write it partitioned by state."""
    inputs = Inputs(spark, folder, COUNTY)
    settings = ChainSettings(MODELS[model], years, weather_years)
    store = FolderStageStore(spark, output, build_run_settings(inputs, settings, grid))
    tables = define_stage_tables(COUNTY, divide_index_by=STATE)
    return ForecastPipeline(
        inputs, inputs.grid(grid, grid_header), settings, store, tables
    ).run(stage)


def keyed_aqi_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    restart: bool = False,
    stage: str | None = None,
    model: str = DEFAULT_MODEL,
    years: Years = RECENT_HISTORY,
    grid: str | None = None,
    grid_header: bool = True,
    store_format: str = "parquet",
    store_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Forecast state-level AQI from five years of history, upserting each stage's output into a keyed table.

    An incomplete run is resumed. After a completed run, or with `restart`, every stage is recomputed and its
    rows are replaced. An explicit `stage` is always recomputed within the latest run, complete or not.
    """
    inputs = Inputs(spark, folder, STATE)
    settings = ChainSettings(MODELS[model], years, years)
    keyed_store = KeyedStore(spark, output, store_format, store_options)
    stage_store = KeyedStageStore(
        keyed_store,
        build_run_settings(inputs, settings, grid),
        None if stage else "index",
        restart,
    )
    pipeline = ForecastPipeline(
        inputs,
        inputs.grid(grid, grid_header),
        settings,
        stage_store,
        define_keyed_stage_tables(STATE),
    )
    return pipeline.run(stage, again=bool(stage))


def aqi_forecast_linear(
    spark: SparkSession,
    folder: Folders,
    *,
    years: Years = FULL_HISTORY,
    weather_years: Years = RECENT_HISTORY,
) -> DataFrame:
    """Run the state pipeline in a single step with linear models, which, unlike trees, can extrapolate trends."""
    inputs = Inputs(spark, folder, STATE)
    settings = ChainSettings(MODELS["linear"], years, weather_years)
    pollutants = inputs.pollutants(POLLUTANTS, years)
    weather = inputs.weather(WEATHER_FEEDS, settings.all_years)
    return forecast_aqi(pollutants, weather, inputs.grid(), STATE, settings).drop(
        *FORECAST_COLUMNS.values()
    )


def keyed_stage_rerun(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    cutoffs: Sequence[str] = (OUTLOOK_CUTOFF,),
    grid: str | None = None,
    grid_header: bool = True,
    store_format: str = "parquet",
    store_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert external pollutant forecasts into the keyed pipeline's tables and rerun only the index stage.

    The `cutoffs` split the forecasts into batches by issue time, and the index is recomputed after each batch.
    The highest `write_id` is kept for each key. `previous_aqi` is the AQI before the last batch.
    """
    inputs = Inputs(spark, folder, STATE)
    tables = define_keyed_stage_tables(STATE)
    store = KeyedStageStore(KeyedStore(spark, output, store_format, store_options))
    pipeline = ForecastPipeline(
        inputs, inputs.grid(grid, grid_header), ChainSettings(), store, tables
    )
    forecast_log = filter_parameters(inputs.outlook_log(), POLLUTANTS)
    target = tables["pollutant_forecast"]
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        previous_aqi = store.rows_so_far(tables["index"]).selectExpr(
            *month_key(STATE), "global_aqi AS previous_aqi"
        )
        previous_aqi = materialize(previous_aqi)
        existing_rows = store.rows_so_far(target)
        updates = get_latest_forecasts(
            filter_received_between(forecast_log, start, end, "issued_at"),
            target.keys,
            carry=["write_id"],
        )
        updates = existing_rows.limit(0).unionByName(updates, allowMissingColumns=True)
        matched_rows = existing_rows.join(updates, target.keys, "semi")
        store.write(
            target,
            keep_greatest(matched_rows, updates, target.keys, order=["write_id"]),
        )
        aqi = pipeline.run("index", again=True)
    return aqi.drop(*FORECAST_COLUMNS.values()).join(
        previous_aqi, month_key(STATE), "left"
    )


def delivery_aqi_forecast(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    reissued: bool = False,
    model: str = DEFAULT_MODEL,
    years: Years = FULL_HISTORY,
    weather_years: Years = RECENT_HISTORY,
    grid: str | None = None,
    grid_header: bool = True,
) -> DataFrame:
    """Ingest delivered files and combine them with the daily tables to forecast state-level pollutants and AQI.

    Writes the `feed_file_ingest` tables and the keyed pipeline's tables, through `index`, to `output`. Rerun
    whenever files arrive or change. The result includes the number of delivered readings used to train each model.
    """
    keyed_store = KeyedStore(spark, output)
    readings = deliveries.feed_file_ingest(
        spark, folder, keyed_store.root, reissued=reissued
    )
    inputs = Inputs(
        spark,
        [*Inputs(spark, folder).folders, keyed_store.root],
        STATE,
        csv_files=False,
    )
    settings = ChainSettings(MODELS[model], years, weather_years)
    stage_store = KeyedStageStore(
        keyed_store, build_run_settings(inputs, settings, grid), restart=True
    )
    pipeline = ForecastPipeline(
        inputs,
        inputs.grid(grid, grid_header),
        settings,
        stage_store,
        define_keyed_stage_tables(STATE),
    )
    aqi = pipeline.run().select(*month_key(STATE), "global_aqi")

    key_cols = series_month_key(STATE)
    monthly_counts = (
        readings.withColumns(year_month("date_local"))
        .groupBy(*key_cols)
        .agg(F.expr("count(*) AS readings"))
    )
    training_data = training_months(pipeline.read("features"), STATE).join(
        monthly_counts, key_cols, "left"
    )
    series_stats = training_data.groupBy(*series_key(STATE)).agg(
        stable_mean("label").alias("mean_label"),
        F.expr("coalesce(sum(readings), 0) AS delivered_readings"),
    )
    forecast = (
        pipeline.read("pollutant_forecast")
        .join(series_stats, series_key(STATE))
        .join(aqi, month_key(STATE))
    )
    return forecast.withColumn("aqi", parameter_sub_index("predicted")).select(
        *key_cols,
        "training_months",
        "mean_label",
        "delivered_readings",
        "predicted",
        "aqi",
        "global_aqi",
    )
