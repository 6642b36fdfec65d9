"""Compare forecasts with the same calendar month of an observed baseline year.

Tree models do not extrapolate: every future year gets the fitted value of the last training year. For these
models, the differences reflect a change between two years and are not an estimate of the climate trend.
"""

from pyspark.sql import DataFrame

from hazecast.catalog import Keys, series_key
from hazecast.functions.numeric import forecast_delta, stable_mean
from hazecast.operators.joins import lookup_join


def compute_monthly_baseline(
    readings: DataFrame, group_keys: Keys, measure: str
) -> DataFrame:
    """Average `measure` by `group_keys` and calendar month as `observed`."""
    return readings.groupBy(*group_keys, "month").agg(
        stable_mean(measure).alias("observed")
    )


def join_monthly_baseline(
    baseline: DataFrame, forecasts: DataFrame, join_keys: Keys, value_col: str
) -> DataFrame:
    """Inner join forecasts to the baseline on `join_keys` and calendar month, ignoring year, and add their `diff`."""
    joined = forecasts.join(baseline, [*join_keys, "month"]).selectExpr(
        *join_keys, "year", "month", "observed", value_col
    )
    return joined.withColumn("diff", forecast_delta(value_col, "observed"))


def compute_weather_change(
    readings: DataFrame, forecasts: DataFrame, keys: Keys
) -> DataFrame:
    """Compare each weather forecast with its series' monthly mean in the baseline readings."""
    baseline = compute_monthly_baseline(readings, series_key(keys), "arithmetic_mean")
    return join_monthly_baseline(baseline, forecasts, series_key(keys), "predicted")


def compute_index_change(
    published_aqi: DataFrame, forecasts: DataFrame, keys: Keys
) -> DataFrame:
    """Compare each AQI forecast with its region's monthly mean published AQI in the baseline."""
    return join_monthly_baseline(
        compute_monthly_baseline(published_aqi, keys, "aqi"),
        forecasts,
        keys,
        "global_aqi",
    )


def compute_daily_weather_change(
    readings: DataFrame, forecasts: DataFrame, keys: Keys
) -> DataFrame:
    """Compare each baseline reading with every forecast for the same series and calendar month."""
    joined = lookup_join(
        readings,
        forecasts.withColumnRenamed("year", "forecast_year"),
        [*series_key(keys), "month"],
    )
    return joined.selectExpr(
        *series_key(keys),
        "site_id",
        "date_local",
        "forecast_year",
        "arithmetic_mean AS observed",
        "predicted",
        "predicted - arithmetic_mean AS diff",
    )
