"""Reports on observed pollutant levels and weather, using different grains and weightings from the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, STATE, WEATHER_FEEDS, Years, series_month_key
from hazecast.functions.numeric import truncate_to_integer
from hazecast.operators.monitors import estimate_concentration_percentiles
from hazecast.operators.monthly import (
    compute_balanced_means,
    aggregate_primary_weather,
    compute_monthly_mean,
    compute_monthly_rollup,
    compute_non_null_monthly_mean,
    site_days,
)
from hazecast.operators.series import (
    TRAINING_WINDOW,
    interpolate_gaps,
    select_training_window,
)
from hazecast.sources.inputs import Folders, Inputs


def monthly_pollutant_rollup(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute the five monthly pollutant means per county, state and nation, regardless of weather coverage."""
    return compute_monthly_rollup(Inputs(spark, folder, COUNTY).pollutants())


def monthly_weather_by_quantity(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute monthly county weather means, excluding wind direction and dew point readings."""
    return aggregate_primary_weather(Inputs(spark, folder, COUNTY).weather(), COUNTY)


def site_balanced_means(spark: SparkSession, folder: Folders) -> DataFrame:
    """Measure the bias of state means towards frequently reporting monitors by weighting every site equally."""
    return compute_balanced_means(Inputs(spark, folder, STATE).pollutants(), STATE)


def site_day_features(
    spark: SparkSession, folder: Folders, *, years: Years | None = None
) -> DataFrame:
    """Join daily pollutant levels to weather by site and date."""
    inputs = Inputs(spark, folder)
    return site_days(
        inputs.pollutants(years=years), inputs.weather(WEATHER_FEEDS, years)
    )


def approx_concentration_percentiles(spark: SparkSession, folder: Folders) -> DataFrame:
    """Estimate the median and upper percentiles of daily maxima per state and year, which means do not capture."""
    return estimate_concentration_percentiles(
        Inputs(spark, folder, STATE).pollutants(), STATE
    )


def weather_gap_fill(spark: SparkSession, folder: Folders) -> DataFrame:
    """Interpolate missing months within each county weather series to avoid dropping pollutant months in joins."""
    monthly_means = compute_non_null_monthly_mean(
        Inputs(spark, folder, COUNTY).weather(),
        COUNTY,
        "arithmetic_mean",
        "weather_value",
    )
    return interpolate_gaps(monthly_means, COUNTY, "weather_value")


def weather_training_window(
    spark: SparkSession, folder: Folders, *, months: int = TRAINING_WINDOW
) -> DataFrame:
    """Select the earliest months of each county weather series, with original and integer-truncated labels."""
    labels = compute_monthly_mean(
        Inputs(spark, folder, COUNTY).weather(), COUNTY, "arithmetic_mean", "label"
    )
    training_labels = select_training_window(labels, COUNTY, months).selectExpr(
        *series_month_key(COUNTY), "position", "label"
    )
    return training_labels.withColumn("whole_label", truncate_to_integer("label"))
