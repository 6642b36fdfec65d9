"""Test the monthly, forecast and AQI operators against hand-computed results."""

from datetime import date

import pytest

from hazecast.catalog import COUNTY, POLLUTANTS, STATE, WEATHER_FEEDS
from hazecast.jobs.features import county_features, state_features
from hazecast.jobs.trends import warming_trend
from hazecast.models.accuracy import select_model
from hazecast.operators.air_index import find_episodes, build_index_table
from hazecast.operators.forecasts import align_weather, combine_pollutants
from hazecast.operators.series import (
    interpolate_gaps,
    compute_seasonal_slopes,
    with_trailing_year_stats,
    select_training_window,
)
from hazecast.reports.sql_access import stage_sql
from tests.compare import assert_same_rows
from tests.tables import (
    make_forecast_log_row,
    make_pollutant_row,
    weather,
    write_tables,
)

MONTHLY_SCHEMA = (
    "parameter string, state_code int, year int, month int, predicted double"
)
GRID_SCHEMA = "state_code int, year int, month int"


def test_features_require_every_weather_feed_but_allow_null_values(spark, tmp_path):
    july, august = "2016-07-04", "2016-08-04"
    input_dir = write_tables(
        tmp_path,
        daily_pollutant=[
            make_pollutant_row(date=day, value=value)
            for day in (july, august)
            for value in ("10", "20", "60")
        ],
        daily_weather=[
            *(
                weather(feed, day, "5")
                for feed in ("WIND", "TEMP", "RH_DP")
                for day in (july, august)
            ),
            weather("PRESS", july, None),
        ],
    )
    assert_same_rows(
        state_features(spark, input_dir),
        [("44201", 6, 2016, 7, *[30.0] * 5, 5.0, 5.0, 5.0, None)],
    )


def test_same_county_code_in_different_states_is_aggregated_separately(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        daily_pollutant=[
            make_pollutant_row(state=state, value=state) for state in ("06", "16")
        ],
        daily_weather=[
            weather(feed, state=state)
            for feed in WEATHER_FEEDS
            for state in ("6", "16")
        ],
    )
    assert_same_rows(
        county_features(spark, input_dir).select(*COUNTY, "max_value"), [(6, 1, 6.0)]
    )
    all_states_df = county_features(spark, input_dir, state=None)
    assert_same_rows(
        all_states_df.select(*COUNTY, "max_value"), [(6, 1, 6.0), (16, 1, 16.0)]
    )


def test_combined_forecast_keeps_unmatched_grid_and_forecast_rows(spark):
    grid_df = spark.createDataFrame([(1, 2018, 7)], GRID_SCHEMA)
    concentrations = zip(POLLUTANTS, (0.063, 18.0, 7.0, 231.0, 12.1, 23.8))
    forecasts_df = spark.createDataFrame(
        [(code, 2, 2018, 7, value) for code, value in concentrations], MONTHLY_SCHEMA
    )
    off_grid_row = (2, 2018, 7, 76.0, 25.5, 76.0, 126.0, 51.0, 76.0, 126.0)
    for fill_value in (0.0, None):
        aqi_df = build_index_table(
            combine_pollutants(grid_df, forecasts_df, STATE, fill_value)
        )
        assert_same_rows(aqi_df, [(1, 2018, 7, *[fill_value] * 7), off_grid_row])


def test_zero_forecast_is_not_counted_as_imputed(spark):
    forecasts_df = spark.createDataFrame(
        [("TEMP", 1, 2018, 7, 0.0), ("WIND", 1, 2018, 7, None)], MONTHLY_SCHEMA
    )
    aligned_df = align_weather(
        spark.createDataFrame([], GRID_SCHEMA), forecasts_df, STATE
    )
    assert_same_rows(aligned_df, [(1, 2018, 7, 0.0, 0.0, 0.0, 0.0, False, 3)])


def test_warming_trend_matches_months_across_years(spark, tmp_path):
    readings = [
        weather(value="70"),
        weather(value="74"),
        weather(date="2015-07-04", value="60"),
    ]
    input_dir = write_tables(
        tmp_path,
        daily_weather=readings,
        state_outlooks=[make_forecast_log_row(1, "TEMP", 75.0)],
    )
    assert_same_rows(warming_trend(spark, input_dir), [(6, 2018, 7, 72.0, 75.0, 3.0)])
    assert_same_rows(
        warming_trend(spark, input_dir, baseline_year=2015),
        [(6, 2018, 7, 60.0, 75.0, 15.0)],
    )


def test_training_window_keeps_earliest_months(spark):
    rows = [
        ("TEMP", 1, year, month, 0.0)
        for year in range(2017, 2011, -1)
        for month in range(1, 13)
    ]
    window_df = select_training_window(
        spark.createDataFrame(rows, MONTHLY_SCHEMA), STATE
    )
    assert_same_rows(window_df.drop("position"), [row for row in rows if row[2] < 2017])


def test_gaps_are_interpolated_across_year_boundary(spark):
    monthly_df = spark.createDataFrame(
        [("TEMP", 1, 2015, 11, 10.0), ("TEMP", 1, 2016, 2, 4.0)], MONTHLY_SCHEMA
    )
    expected = [
        (2015, 11, 10.0, False),
        (2015, 12, 8.0, True),
        (2016, 1, 6.0, True),
        (2016, 2, 4.0, False),
    ]
    assert_same_rows(
        interpolate_gaps(monthly_df, STATE, "predicted").drop("parameter", *STATE),
        expected,
    )


def test_trailing_year_counts_calendar_months_not_rows(spark):
    rows = [
        ("44201", 1, 2015, 7, 9.0),
        ("44201", 1, 2015, 8, 3.0),
        ("44201", 1, 2016, 7, 1.0),
    ]
    latest = (
        with_trailing_year_stats(
            spark.createDataFrame(rows, MONTHLY_SCHEMA), STATE, "predicted"
        )
        .filter("year = 2016")
        .first()
    )
    assert (latest.span_months, latest.annual_level, latest.annual_peak) == (
        2,
        2.0,
        3.0,
    )


def test_seasonal_slope_is_robust_to_seasonality_and_outliers(spark):
    rows = [
        ("TEMP", 1, year, month, 0.5 * year + 10 * month)
        for year in range(2010, 2016)
        for month in (1, 7)
    ]
    slopes_df = compute_seasonal_slopes(
        spark.createDataFrame([*rows, ("TEMP", 1, 2016, 7, 1e6)], MONTHLY_SCHEMA),
        STATE,
        "predicted",
    )
    assert_same_rows(slopes_df, [("TEMP", 1, 13, 15 + 21, 0.5)])


def test_episodes_end_at_below_threshold_or_missing_day(spark):
    aqi_by_day = {1: 101.0, 2: 151.0, 3: 100.0, 4: 120.0, 6: 130.0}
    rows = [
        (1, date(2016, 7, day), aqi) for day, aqi in [*aqi_by_day.items(), (2, 20.0)]
    ]
    episodes_df = find_episodes(
        spark.createDataFrame(rows, "state_code int, date_local date, aqi double"),
        STATE,
    )
    expected = [(1, 2, 126), (4, 1, 120), (6, 1, 130)]
    assert_same_rows(
        episodes_df.selectExpr("day(start_date)", "episode_days", "mean_aqi"), expected
    )


def test_select_model_picks_lowest_mse_even_if_large_and_breaks_ties_by_candidate_order(
    spark,
):
    rows = [
        (1, "gbt", 2e6),
        (1, "linear", 3e6),
        (2, "gbt", 1.0),
        (2, "forest", 1 + 1e-12),
        (2, "other", 0.0),
    ]
    selected_df = select_model(
        spark.createDataFrame(rows, "state_code int, model_name string, mse double"),
        STATE,
    )
    assert_same_rows(selected_df, [(1, "gbt", 2e6, 2), (2, "forest", 1.0, 2)])


# The second case simulates a SQL injection attempt.
@pytest.mark.parametrize(("feed", "rows"), [("TEMP", 1), ("x' OR '1' = '1", 0)])
def test_sql_arguments_are_bound_as_parameters(spark, tmp_path, feed, rows):
    input_dir = write_tables(tmp_path, daily_weather=[weather()])
    query = "SELECT * FROM monthly_weather WHERE parameter = :feed"
    assert (
        stage_sql(spark, input_dir, query=query, arguments={"feed": feed}).count()
        == rows
    )
