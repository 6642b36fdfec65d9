"""Monthly aggregations and the feature table built from them.

These aggregations are the only step that processes every reading. They use map-side partial aggregation,
so a skewed region with a third of the rows shuffles no more data than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    POLLUTANT_MEASURES,
    WEATHER_COLUMNS,
    WEATHER_FEATURES,
    WEATHER_FEEDS,
    WEATHER_QUANTITIES,
    Keys,
    month_key,
    series_month_key,
)
from hazecast.functions.numeric import all_finite, stable_mean


def compute_monthly_mean(
    readings: DataFrame, keys: Keys, measure: str, output_col: str
) -> DataFrame:
    """Average `measure` per series and month as `output_col`, which is null if the month has no values."""
    return readings.groupBy(*series_month_key(keys)).agg(
        stable_mean(measure).alias(output_col)
    )


def compute_non_null_monthly_mean(
    readings: DataFrame, keys: Keys, measure: str, output_col: str
) -> DataFrame:
    """Apply `compute_monthly_mean` and drop months with a null mean."""
    return compute_monthly_mean(readings, keys, measure, output_col).filter(
        f"{output_col} IS NOT NULL"
    )


def aggregate_monthly_pollutants(readings: DataFrame, keys: Keys) -> DataFrame:
    """Average the five pollutant measures per series and month. `max_value` becomes the mean daily maximum."""
    mean_exprs = (stable_mean(measure).alias(measure) for measure in POLLUTANT_MEASURES)
    return readings.groupBy(*series_month_key(keys)).agg(*mean_exprs)


def monthly_weather(readings: DataFrame, keys: Keys) -> DataFrame:
    """Average `arithmetic_mean` per weather series and month, regardless of the quantity measured."""
    return compute_monthly_mean(readings, keys, "arithmetic_mean", "arithmetic_mean")


def pivot_weather(
    weather: DataFrame, group_keys: Keys, *extra_aggs: Column
) -> DataFrame:
    """Pivot feed means to one row per group, adding `missing_feeds` (feeds with no rows) and any `extra_aggs`."""
    mean_exprs = (
        F.expr(f"avg(arithmetic_mean) FILTER (WHERE parameter = '{feed}') AS {column}")
        for feed, column in WEATHER_COLUMNS.items()
    )
    missing_sql = ", ".join(
        f"if(any(parameter = '{feed}'), NULL, '{feed}')"
        for feed in sorted(WEATHER_FEEDS)
    )
    return weather.groupBy(*group_keys).agg(
        *mean_exprs,
        F.expr(f"concat_ws(',', {missing_sql}) AS missing_feeds"),
        *extra_aggs,
    )


def join_weather(
    pollutants: DataFrame, weather: DataFrame, join_keys: Keys, *extra_aggs: Column
) -> DataFrame:
    """Join the four weather means and any `extra_aggs` to pollutant rows, dropping rows that lack any feed."""
    complete_weather = pivot_weather(weather, join_keys, *extra_aggs).filter(
        "missing_feeds = ''"
    )
    weather_cols = [
        name
        for name in complete_weather.columns
        if name not in (*join_keys, "missing_feeds")
    ]
    return pollutants.join(complete_weather, list(join_keys)).selectExpr(
        *pollutants.columns, *weather_cols
    )


def site_days(pollutants: DataFrame, weather: DataFrame) -> DataFrame:
    """Build features at the finest grain: each pollutant's mean daily maximum per site and day, joined to weather."""
    site_day_keys = ["site_id", "date_local"]
    daily_levels = pollutants.groupBy("parameter", *site_day_keys).agg(
        F.expr("count(*) AS readings"), F.expr("avg(max_value) AS max_value")
    )
    return join_weather(daily_levels, weather, site_day_keys)


def find_unmatched_months(
    pollutants: DataFrame, weather: DataFrame, keys: Keys
) -> DataFrame:
    """Return the pollutant months that `join_weather` drops, with their missing feeds and reading counts."""
    monthly_counts = pollutants.groupBy(*series_month_key(keys)).agg(
        F.expr("count(*) AS lost_readings")
    )
    joined = monthly_counts.join(
        pivot_weather(weather, month_key(keys)), month_key(keys), "left"
    )
    return (
        joined.fillna({"missing_feeds": ",".join(sorted(WEATHER_FEEDS))})
        .filter("missing_feeds <> ''")
        .selectExpr(*series_month_key(keys), "missing_feeds", "lost_readings")
    )


def training_months(features: DataFrame, keys: Keys) -> DataFrame:
    """Select pollutant training rows where the `label` and all four weather means are finite."""
    valid_features = features.filter(all_finite("max_value", *WEATHER_FEATURES))
    return valid_features.selectExpr(
        *series_month_key(keys), *WEATHER_FEATURES, "max_value AS label"
    )


def compute_monthly_rollup(
    readings: DataFrame, measures: Sequence[str] = POLLUTANT_MEASURES
) -> DataFrame:
    """Compute monthly means of the readings at county, state and national level.

    Rolling up from county sums and counts avoids duplicating the readings for each level.
    """
    county_totals = readings.groupBy(*series_month_key(COUNTY)).agg(
        F.expr("count(*) AS readings"),
        *(
            F.expr(f"{agg_fn}({measure}) AS {agg_fn}_{measure}")
            for measure in measures
            for agg_fn in ("sum", "count")
        ),
    )
    grouping_sets = [
        series_month_key(COUNTY[:depth]) for depth in range(len(COUNTY) + 1)
    ]
    rollup = county_totals.groupingSets(grouping_sets, *series_month_key(COUNTY)).agg(
        F.expr("sum(readings) AS readings"),
        *(
            F.expr(f"try_divide(sum(sum_{measure}), sum(count_{measure})) AS {measure}")
            for measure in measures
        ),
    )
    level_sql = "CASE WHEN state_code IS NULL THEN 'nation' WHEN county_code IS NULL THEN 'state' ELSE 'county' END"
    return rollup.selectExpr(f"{level_sql} AS level", "*")


def aggregate_primary_weather(readings: DataFrame, keys: Keys) -> DataFrame:
    """Average each weather feed's primary quantity by month, counting all other readings as `excluded`."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN '{quantity}'"
        for feed, quantity in WEATHER_QUANTITIES.items()
    )
    feed = F.expr(
        f"if(lower(trim(quantity)) = CASE parameter {when_clauses} END, parameter, NULL)"
    )
    mean_exprs = (
        F.expr(f"avg(arithmetic_mean) FILTER (WHERE feed = '{name}') AS {column}")
        for name, column in WEATHER_COLUMNS.items()
    )
    grouped = readings.withColumn("feed", feed).groupBy(*month_key(keys))
    return grouped.agg(*mean_exprs, F.expr("count_if(feed IS NULL) AS excluded"))


def compute_balanced_means(readings: DataFrame, keys: Keys) -> DataFrame:
    """Compute the monthly mean `max_value` both over all readings and with days and sites weighted equally."""
    group_keys = series_month_key(keys)
    daily_totals = readings.groupBy(*group_keys, "site_id", "date_local").agg(
        F.expr("sum(max_value) AS total"), F.expr("count(max_value) AS readings")
    )
    site_stats = (
        daily_totals.filter("readings > 0")
        .groupBy(*group_keys, "site_id")
        .agg(
            F.expr("avg(total / readings) AS site_mean"),
            F.expr("sum(total) AS total"),
            F.expr("sum(readings) AS readings"),
        )
    )
    return site_stats.groupBy(*group_keys).agg(
        F.expr("sum(total) / sum(readings) AS reading_mean"),
        F.expr("avg(site_mean) AS balanced_mean"),
        F.expr("count(*) AS sites"),
        F.expr("max(readings) / sum(readings) AS top_site_share"),
    )
