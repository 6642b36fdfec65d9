"""Build region-month grids and align forecasts to them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    FORECAST_COLUMNS,
    STATE,
    WEATHER_COLUMNS,
    WEATHER_FEATURES,
    Keys,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.functions.numeric import finite_or_null
from hazecast.operators.readings import filter_parameters


def distinct_regions(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the distinct regions in a DataFrame."""
    return df.selectExpr(*keys).distinct()


def build_forecast_grid(regions_df: DataFrame, year: int) -> DataFrame:
    """Return one row per region and month of `year`."""
    return regions_df.selectExpr(
        "*", f"{year:d} AS year", "explode(sequence(1, 12)) AS month"
    )


def clean_grid(grid_df: DataFrame, keys: Keys) -> DataFrame:
    """Drop duplicates and rows with null keys from a grid."""
    return grid_df.selectExpr(*month_key(keys)).dropna().distinct()


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `other_df` has a row matching the join keys `on`."""
    matches_df = other_df.selectExpr(*on, f"true AS {flag_col}").distinct()
    return df.join(matches_df, list(on), "left").selectExpr(
        *df.columns, f"{flag_col} IS NOT NULL AS {flag_col}"
    )


def get_latest_forecasts(
    log_df: DataFrame, key_cols: Keys, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key in a forecast log, with its `predicted` value and the `carry` columns.

    Records with a null key column are ignored. Non-finite predictions become null, and a null
    overwrites an earlier value like any other write.
    """
    latest_exprs = (
        F.expr(f"max_by({name}, write_id) AS {name}") for name in (*carry, "predicted")
    )
    latest_df = (
        log_df.dropna(subset=list(key_cols)).groupBy(*key_cols).agg(*latest_exprs)
    )
    return latest_df.withColumn("predicted", finite_or_null("predicted"))


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: float | None = 0.0
) -> DataFrame:
    """Fill nulls in `columns` with `value`, or leave them unchanged if `value` is None."""
    return df if value is None else df.fillna(value, list(columns))


def _build_pivot_columns(value_col: str, columns: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"max({value_col}) FILTER (WHERE parameter = '{feed}') AS {name}")
        for feed, name in columns.items()
    ]


def _pivot_onto_grid(
    grid_df: DataFrame, forecasts_df: DataFrame, keys: Keys, columns: Mapping[str, str]
) -> DataFrame:
    """Full outer join the grid with one forecast per feed, using a single aggregation."""
    long_df = filter_parameters(forecasts_df, list(columns)).selectExpr(
        *series_month_key(keys), "predicted"
    )
    long_df = long_df.unionByName(
        grid_df.selectExpr(*month_key(keys)), allowMissingColumns=True
    )
    pivot_cols = _build_pivot_columns("predicted", columns)
    return long_df.groupBy(*month_key(keys)).agg(
        *pivot_cols, F.expr("any(parameter IS NULL) AS in_grid")
    )


def align_weather(
    grid_df: DataFrame, forecasts_df: DataFrame, keys: Keys, fill: float | None = 0.0
) -> DataFrame:
    """Pivot weather forecasts to one row per region-month in either the grid or the forecasts.

    `in_grid` flags rows present in the grid, and `filled_feeds` counts the feeds that had no value.
    """
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in WEATHER_FEATURES)
    aligned_df = _pivot_onto_grid(
        grid_df, forecasts_df, keys, WEATHER_COLUMNS
    ).selectExpr(
        *month_key(keys),
        *WEATHER_FEATURES,
        "in_grid",
        f"{null_count_sql} AS filled_feeds",
    )
    return fill_missing(aligned_df, WEATHER_FEATURES, fill)


def combine_pollutants(
    grid_df: DataFrame, forecasts_df: DataFrame, keys: Keys, fill: float | None = 0.0
) -> DataFrame:
    """Pivot the six pollutant forecasts to one row per region-month in either the grid or the forecasts."""
    combined_df = _pivot_onto_grid(grid_df, forecasts_df, keys, FORECAST_COLUMNS).drop(
        "in_grid"
    )
    return fill_missing(combined_df, list(FORECAST_COLUMNS.values()), fill)


def pivot_pollutants(levels_df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Pivot monthly pollutant levels to the combined forecast schema, filling missing values with 0."""
    wide_df = levels_df.groupBy(*month_key(keys)).agg(
        *_build_pivot_columns(value_col, FORECAST_COLUMNS)
    )
    return fill_missing(wide_df, list(FORECAST_COLUMNS.values()))


def append_forecast(
    history_df: DataFrame, forecasts_df: DataFrame, keys: Keys
) -> DataFrame:
    """Union monthly weather history with its forecast, flagging forecast rows with `is_forecast`."""
    key_cols = series_month_key(keys)
    observed_df = history_df.selectExpr(
        *key_cols, "false AS is_forecast", "arithmetic_mean AS weather_value"
    )
    return observed_df.unionByName(
        forecasts_df.selectExpr(
            *key_cols, "true AS is_forecast", "predicted AS weather_value"
        )
    )


def reconcile_counties(
    counties_df: DataFrame, states_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Scale county forecasts by one factor per state and month, so that their weighted mean is the state's forecast.

    `weights_df` has a `weight` per county series. Negative forecasts are clamped to 0. County forecasts are left
    unscaled if the state has no forecast or their weighted mean is null or 0.
    """

    def clean_forecasts(forecasts_df: DataFrame) -> DataFrame:
        return forecasts_df.filter("predicted IS NOT NULL").withColumn(
            "predicted", F.expr("greatest(predicted, 0D)")
        )

    state_month_key = series_month_key(STATE)
    weighted_df = (
        clean_forecasts(counties_df)
        .join(weights_df, series_key(COUNTY), "left")
        .fillna(0, "weight")
    )
    county_mean = F.expr(
        "try_divide(sum(predicted * weight), sum(weight)) AS county_mean"
    )
    means_df = weighted_df.groupBy(*state_month_key).agg(county_mean)
    targets_df = means_df.join(
        clean_forecasts(states_df).withColumnRenamed("predicted", "state_predicted"),
        state_month_key,
        "left",
    )
    return weighted_df.join(targets_df, state_month_key).selectExpr(
        *series_month_key(COUNTY),
        "predicted",
        "weight",
        "state_predicted",
        "county_mean",
        "coalesce(try_divide(predicted * state_predicted, county_mean), predicted) AS reconciled",
    )
