"""Expose the stage tables as temporary views with fixed names for SQL analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import COUNTY, DEFAULT_STATE, Years, month_key
from hazecast.operators.monthly import (
    join_weather,
    aggregate_monthly_pollutants,
    monthly_weather,
)
from hazecast.sources.inputs import Folders, Inputs

_MAX_YEAR = 9999

YEARLY_LEVELS_QUERY = """
    SELECT p.parameter, state_code, county_code, year,
           count(*) AS months,
           avg(p.max_value) AS mean_level,
           max(p.max_value) AS peak_level,
           avg(t.arithmetic_mean) AS mean_temp
    FROM monthly_pollutant AS p
    LEFT JOIN (SELECT * FROM monthly_weather WHERE parameter = 'TEMP') AS t
        USING (state_code, county_code, year, month)
    WHERE state_code = :state AND year >= :first_year AND p.max_value IS NOT NULL
    GROUP BY p.parameter, state_code, county_code, year
"""


def stage_sql(
    spark: SparkSession,
    folder: Folders,
    *,
    query: str,
    arguments: Mapping[str, object] | None = None
) -> DataFrame:
    """Run an ad hoc SQL query over the county tables `monthly_pollutant`, `monthly_weather` and `features`."""
    return query_stage_tables(
        spark, build_stage_tables(Inputs(spark, folder, COUNTY)), query, arguments
    )


def stage_sql_report(
    spark: SparkSession,
    folder: Folders,
    *,
    state: int = DEFAULT_STATE,
    first_year: int = 2015
) -> DataFrame:
    """Query the stage tables for one state's yearly pollutant levels and temperature per county since `first_year`."""
    tables = build_stage_tables(
        Inputs(spark, folder, COUNTY, state), (first_year, _MAX_YEAR)
    )
    return query_stage_tables(
        spark, tables, YEARLY_LEVELS_QUERY, {"state": state, "first_year": first_year}
    )


def build_stage_tables(
    inputs: Inputs, years: Years | None = None
) -> dict[str, DataFrame]:
    """Return the monthly DataFrames keyed by view name. They are lazy, so a query computes only those it uses."""
    pollutants_df = aggregate_monthly_pollutants(
        inputs.pollutants(years=years), inputs.keys
    )
    weather_df = monthly_weather(inputs.weather(years=years), inputs.keys)
    features_df = join_weather(pollutants_df, weather_df, month_key(inputs.keys))
    return {
        "monthly_pollutant": pollutants_df,
        "monthly_weather": weather_df,
        "features": features_df,
    }


def query_stage_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    arguments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views and run `query`. Its `:name` parameters are bound, never interpolated."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(arguments or {}))
