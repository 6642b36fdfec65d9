"""Data quality reports: ingestion audits, invalid records and completeness."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, FULL_HISTORY, WEATHER_FEEDS, Years
from hazecast.operators.feed_lines import parse_lines, count_verdicts
from hazecast.operators.forecasts import flag_matches
from hazecast.operators.monitors import (
    OUTLIER_SCORE,
    summarize_instrument_years,
    estimate_network_coverage,
    find_outliers,
    compute_quality_counts,
)
from hazecast.operators.monthly import (
    find_unmatched_months,
    compute_non_null_monthly_mean,
)
from hazecast.operators.readings import union_feeds
from hazecast.operators.series import compute_series_spans
from hazecast.sources.inputs import Folders, Inputs


def feed_file_audit(spark: SparkSession, folder: Folders) -> DataFrame:
    """Count the lines in each feed file by outcome: loaded, or the reason they were excluded."""
    return count_verdicts(parse_lines(Inputs(spark, folder).feed_lines()))


def reading_quality_report(spark: SparkSession, folder: Folders) -> DataFrame:
    """Count invalid codes and dates, missing and negative values, and late and duplicate rows, per daily table and feed."""
    inputs = Inputs(spark, folder)
    pollutant_counts_df = compute_quality_counts(inputs.raw_pollutants()).selectExpr(
        "'daily_pollutant' AS source", "*"
    )
    weather_counts_df = compute_quality_counts(inputs.raw_weather()).selectExpr(
        "'daily_weather' AS source", "*"
    )
    return pollutant_counts_df.unionByName(weather_counts_df)


def monitor_completeness(spark: SparkSession, folder: Folders) -> DataFrame:
    """Report data completeness per instrument and year, with the latest site name."""
    return summarize_instrument_years(Inputs(spark, folder).pollutants())


def reading_outliers(
    spark: SparkSession, folder: Folders, *, score_limit: float = OUTLIER_SCORE
) -> DataFrame:
    """Flag daily maxima that are outliers for their site and calendar month."""
    return find_outliers(Inputs(spark, folder).raw_pollutants(), score_limit)


def series_inventory(
    spark: SparkSession, folder: Folders, *, years: Years = FULL_HISTORY
) -> DataFrame:
    """List the county series that have training data, with their date range, gaps and presence in the grid."""
    inputs = Inputs(spark, folder, COUNTY)
    readings_df = union_feeds(
        inputs.pollutants(years=years), inputs.weather(years=years), COUNTY
    )
    spans_df = compute_series_spans(
        compute_non_null_monthly_mean(readings_df, COUNTY, "value", "level"), COUNTY
    )
    return flag_matches(spans_df, inputs.grid(), COUNTY, "on_grid")


def feature_join_losses(
    spark: SparkSession, folder: Folders, *, years: Years = FULL_HISTORY
) -> DataFrame:
    """List the pollutant months dropped by the county feature join, and their missing weather feeds."""
    inputs = Inputs(spark, folder, COUNTY)
    return find_unmatched_months(
        inputs.pollutants(years=years), inputs.weather(WEATHER_FEEDS, years), COUNTY
    )


def approx_network_coverage(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute approximate distinct counts of sites and site-days for each feed, per year and overall."""
    inputs = Inputs(spark, folder)
    return estimate_network_coverage(
        union_feeds(inputs.pollutants(), inputs.weather(), keys=())
    )
