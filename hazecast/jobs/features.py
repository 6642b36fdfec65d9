"""Jobs that aggregate daily pollutant and weather files into monthly feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    DEFAULT_STATE,
    DELIVERY_CUTOFF,
    FULL_HISTORY,
    RECENT_HISTORY,
    STATE,
    WEATHER_FEEDS,
    Years,
    month_key,
)
from hazecast.operators.monthly import monthly_weather
from hazecast.operators.readings import filter_received_between
from hazecast.plans.forecasting import (
    build_gap_filled_features,
    build_pollutant_features,
)
from hazecast.plans.stages import define_keyed_stage_tables
from hazecast.sources.inputs import Feeds, Folders, Inputs
from hazecast.sources.stage_csv import write_csv
from hazecast.storage.keyed import KeyedStore
from hazecast.storage.stages import get_latest_run, open_stage_table


def state_features(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    single_file: bool = False,
) -> DataFrame:
    """Build monthly state-level features for each pollutant: five pollutant means and four weather means.

    The pollutant models are trained on this table. Writes one sorted CSV table per pollutant to `output`,
    with a header.
    """
    return _export_features(
        Inputs(spark, folder, STATE), output, pollutants, years, single_file
    )


def county_features(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    state: int | None = DEFAULT_STATE,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    single_file: bool = False,
) -> DataFrame:
    """Build each pollutant's monthly feature table for the counties of one state.

    Writes one sorted CSV table per pollutant to `output`, with a header.
    """
    return _export_features(
        Inputs(spark, folder, COUNTY, state), output, pollutants, years, single_file
    )


def gap_filled_county_features(
    spark: SparkSession,
    folder: Folders,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
) -> DataFrame:
    """Build features for all counties, interpolating missing weather to retain otherwise dropped pollutant months."""
    inputs = Inputs(spark, folder, COUNTY)
    # Read all weather history, since values outside `years` can be used to interpolate gaps within that range.
    weather = monthly_weather(inputs.weather(WEATHER_FEEDS), COUNTY)
    return build_gap_filled_features(
        inputs.pollutants(pollutants, years), weather, COUNTY
    )


def keyed_feature_load(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutants: Feeds = None,
    years: Years = RECENT_HISTORY,
    cutoffs: Sequence[str] = (DELIVERY_CUTOFF,),
    store_format: str = "parquet",
    store_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert state features into the keyed table `features`, so reruns replace rows without creating duplicates.

    The table is loaded once per cutoff from the readings received before it, and then from all readings.
    Rows are tagged with the keyed pipeline's latest run in the store, so downstream stages can be rerun on them.
    """
    inputs = Inputs(spark, folder, STATE)
    store = KeyedStore(spark, output, store_format, store_options)
    table = open_stage_table(store, define_keyed_stage_tables(STATE)["features"])
    latest_run = F.lit(get_latest_run(store))
    for received_before in (*sorted(cutoffs), None):
        table.upsert(
            build_features(inputs, pollutants, years, received_before).withColumn(
                "run", latest_run
            )
        )
    return table.read().drop("run")


def build_features(
    inputs: Inputs,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
    received_before: str | None = None,
) -> DataFrame:
    """Build the feature table from `inputs`, optionally using only readings that arrived before `received_before`."""
    readings = filter_received_between(
        inputs.pollutants(pollutants, years), None, received_before
    )
    weather = filter_received_between(
        inputs.weather(WEATHER_FEEDS, years), None, received_before
    )
    return build_pollutant_features(
        readings, monthly_weather(weather, inputs.keys), inputs.keys
    )


def _export_features(
    inputs: Inputs,
    output: str | None,
    pollutants: Feeds,
    years: Years,
    single_file: bool,
) -> DataFrame:
    features = build_features(inputs, pollutants, years)
    if output:
        write_csv(
            features,
            output,
            partition_by=["parameter"],
            sort_by=month_key(inputs.keys),
            single_file=single_file,
        )
    return features
