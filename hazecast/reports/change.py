"""Reports on temperature and pollution trends, using observed data only."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, FULL_HISTORY, RECENT_HISTORY, STATE, Years
from hazecast.jobs.features import build_features
from hazecast.models.climate import CLUSTERS, cluster_profiles, seasonal_profiles
from hazecast.models.site_effects import compute_network_adjusted_levels
from hazecast.models.weather_effects import compute_weather_adjusted_levels
from hazecast.operators.monthly import (
    compute_monthly_mean,
    compute_non_null_monthly_mean,
    training_months,
)
from hazecast.operators.readings import union_feeds
from hazecast.operators.series import (
    compute_seasonal_slopes,
    with_trailing_year_stats,
    with_previous_year,
)
from hazecast.sources.inputs import Folders, Inputs


def year_over_year_temperature(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compare each state's monthly temperature with the same month of the previous year."""
    monthly_means = compute_monthly_mean(
        Inputs(spark, folder, STATE).weather(["TEMP"]),
        STATE,
        "arithmetic_mean",
        "mean_temp",
    )
    return with_previous_year(monthly_means, STATE, "mean_temp", "previous_temp").drop(
        "parameter"
    )


def rolling_annual_pollutant(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute each county's trailing twelve-month pollutant level to smooth out seasonality."""
    monthly_means = compute_non_null_monthly_mean(
        Inputs(spark, folder, COUNTY).pollutants(), COUNTY, "max_value", "monthly_level"
    )
    return with_trailing_year_stats(monthly_means, COUNTY, "monthly_level")


def long_term_trend(spark: SparkSession, folder: Folders) -> DataFrame:
    """Estimate each county's annual temperature and pollutant trends, robust to seasonality and outliers."""
    inputs = Inputs(spark, folder, COUNTY)
    readings = union_feeds(inputs.pollutants(), inputs.weather(["TEMP"]), COUNTY)
    return compute_seasonal_slopes(
        compute_non_null_monthly_mean(readings, COUNTY, "value", "level"),
        COUNTY,
        "level",
    )


def network_adjusted_trend(spark: SparkSession, folder: Folders) -> DataFrame:
    """Estimate each state's pollutant trend, adjusted for monitoring sites opening and closing."""
    return compute_network_adjusted_levels(
        Inputs(spark, folder, STATE).pollutants(), STATE
    )


def county_climate_clusters(
    spark: SparkSession,
    folder: Folders,
    *,
    years: Years = RECENT_HISTORY,
    clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster counties by seasonal temperature profile, so that those with short histories can share models."""
    profiles = seasonal_profiles(
        Inputs(spark, folder, COUNTY).weather(["TEMP"], years), COUNTY
    )
    return cluster_profiles(profiles, COUNTY, clusters).withColumnRenamed(
        "mean_level", "mean_temp"
    )


def weather_adjusted_levels(
    spark: SparkSession, folder: Folders, *, years: Years = FULL_HISTORY
) -> DataFrame:
    """Estimate each county's annual pollutant level under typical weather, to control for weather effects."""
    features = build_features(Inputs(spark, folder, COUNTY), years=years)
    return compute_weather_adjusted_levels(training_months(features, COUNTY), COUNTY)
