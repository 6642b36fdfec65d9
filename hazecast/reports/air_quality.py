"""Reports on the observed, published and forecast air quality index (AQI)."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, POLLUTANTS, STATE, Years
from hazecast.functions.index import ALERT_LEVEL, parameter_sub_index
from hazecast.functions.parsing import finite_number
from hazecast.operators.air_index import (
    count_band_days,
    compute_daily_index,
    find_episodes,
    build_index_table,
    deduplicate_published_index,
    reconcile_index,
    rank_worst_regions,
)
from hazecast.operators.forecasts import pivot_pollutants
from hazecast.operators.monthly import compute_monthly_mean
from hazecast.sources.inputs import Folders, Inputs


def reading_sub_index(spark: SparkSession, folder: Folders) -> DataFrame:
    """Convert every daily pollutant maximum to its AQI sub-index, without validating region codes or dates."""
    raw_df = Inputs(spark, folder).raw_pollutants()
    readings = raw_df.select(
        "parameter",
        "site_id",
        "poc",
        "date_local",
        finite_number("max_value").alias("concentration"),
    )
    return readings.withColumn("sub_index", parameter_sub_index("concentration"))


def observed_monthly_aqi(
    spark: SparkSession, folder: Folders, *, years: Years | None = None
) -> DataFrame:
    """Compute each state's monthly AQI from observed means, using the same method as the forecast."""
    monthly_means = compute_monthly_mean(
        Inputs(spark, folder, STATE).pollutants(POLLUTANTS, years),
        STATE,
        "max_value",
        "level",
    )
    return build_index_table(pivot_pollutants(monthly_means, STATE, "level"))


def daily_county_aqi(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute each county's daily AQI and dominant pollutant from its readings."""
    return compute_daily_index(
        Inputs(spark, folder, COUNTY).pollutants(POLLUTANTS), COUNTY
    )


def published_aqi_reconciliation(spark: SparkSession, folder: Folders) -> DataFrame:
    """Reconcile the published daily AQI with the AQI computed from readings, per county and year."""
    inputs = Inputs(spark, folder, COUNTY)
    return reconcile_index(
        inputs.pollutants(POLLUTANTS), inputs.published_index(), COUNTY
    )


def aqi_band_days(spark: SparkSession, folder: Folders) -> DataFrame:
    """Report the days in each health band and the median and maximum published AQI, per county and year."""
    return count_band_days(
        deduplicate_published_index(
            Inputs(spark, folder, COUNTY).published_index(), COUNTY
        ),
        COUNTY,
    )


def pollution_episodes(
    spark: SparkSession, folder: Folders, *, level: int = ALERT_LEVEL
) -> DataFrame:
    """Find each county's runs of consecutive days with a published AQI at or above `level`."""
    return find_episodes(Inputs(spark, folder, COUNTY).published_index(), COUNTY, level)


def worst_forecast_counties(
    spark: SparkSession,
    folder: Folders,
    *,
    places: int = 10,
    pollutant_forecasts: str | None = None
) -> DataFrame:
    """Rank the counties with the worst forecast air quality in each month."""
    return rank_worst_regions(
        Inputs(spark, folder, COUNTY).pollutant_forecasts(pollutant_forecasts),
        COUNTY,
        places,
    )
