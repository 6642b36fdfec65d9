"""Tests for jobs that consume upstream job output: reruns, published tables, deliveries and saved models."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from hazecast.catalog import (
    COUNTY,
    STATE,
    WEATHER_FEATURES,
    WEATHER_FEEDS,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.jobs import chain, features, index, pollutants, scenarios, trends
from hazecast.jobs.weather import state_weather_forecast
from hazecast.reports.change import weather_adjusted_levels
from hazecast.storage.keyed import read_table
from tests import brute_force
from tests.compare import assert_same_rows, read_csv_parts
from tests.tables import (
    make_grid_row,
    make_forecast_log_row,
    make_pollutant_row,
    read_rows,
    weather,
    write_daily,
    write_table,
    write_tables,
)

WEATHER_ROWS = [
    weather(feed, date)
    for feed in WEATHER_FEEDS
    for date in ("2010-07-04", "2016-07-04")
]
OZONE_ROW = make_pollutant_row("44201", value="0.0275")


def test_keyed_chain_ignores_rows_from_other_runs_and_years(
    spark, stop_before_publishing, tmp_path
):
    readings = [
        OZONE_ROW,
        make_pollutant_row("42401", value="72"),
        make_pollutant_row("88101", "2010-07-04", "200"),
    ]
    write_inputs = partial(write_tables, tmp_path / "in", daily_weather=WEATHER_ROWS)
    input_dir = write_inputs(
        daily_pollutant=readings,
        state_grid=[make_grid_row(month=7), make_grid_row(month=8)],
    )
    store_dir = str(tmp_path / "store")
    columns = ["month", "max_value_pred_42401", "max_value_pred_88101", "global_aqi"]
    run_chain = partial(chain.keyed_aqi_forecast, spark, input_dir, store_dir)
    features.keyed_feature_load(
        spark, input_dir, store_dir, years=(1998, 2017), cutoffs=()
    )
    assert_same_rows(
        run_chain().select(columns), [(7, 72.0, 0.0, 96.0), (8, 72.0, 0.0, 96.0)]
    )

    write_inputs(
        daily_pollutant=[OZONE_ROW],
        state_grid=[make_grid_row(month=7)],
        state_outlooks=[make_forecast_log_row(1, "42101", 4.5)],
    )
    for stage in (None, "index"):
        assert_same_rows(run_chain(stage=stage).select(columns), [(7, 0.0, 0.0, 25.5)])

    rerun_stage = partial(
        chain.keyed_stage_rerun, spark, input_dir, store_dir, cutoffs=()
    )
    stop_before_publishing(rerun_stage, "/index/_commits/0000000004.json")
    assert read_table(spark, f"{store_dir}/index").where(
        "run = 2"
    ).first().global_aqi == pytest.approx(25.5)
    assert_same_rows(
        rerun_stage().select("month", "aqi_44201", "global_aqi", "previous_aqi"),
        [(7, 25.5, 51.0, 25.5)],
    )


def test_deliveries_merge_with_history_and_corrections_replace_previous_version(
    spark, tmp_path
):
    history_dir = write_tables(
        tmp_path / "in",
        daily_pollutant=[OZONE_ROW],
        daily_weather=WEATHER_ROWS,
        state_grid=[make_grid_row()],
    )
    run_chain = partial(
        chain.delivery_aqi_forecast,
        spark,
        [history_dir, str(tmp_path / "drop")],
        str(tmp_path / "store"),
    )
    columns = [
        "training_months",
        "mean_label",
        "delivered_readings",
        "predicted",
        "aqi",
        "global_aqi",
    ]
    delivery_path = tmp_path / "drop/daily_44201_2019.csv"
    write_daily(
        delivery_path,
        ("2016-07-05", 0.0825),
        ("2016-07-06", "n/a"),
        ("2016-09-01", 5),
        ("soon", 5),
    )
    assert_same_rows(run_chain().select(columns), [(1, 0.055, 2, 0.055, 51.0, 51.0)])
    assert read_table(spark, f"{tmp_path}/store/rejected_lines").count() == 1
    write_daily(delivery_path)
    assert_same_rows(run_chain().select(columns), [(1, 0.0275, 0, 0.0275, 25.5, 25.5)])


def test_trends_are_built_from_published_tables(spark, rough, tmp_path):
    with pytest.raises(FileNotFoundError, match="has not finished"):
        trends.published_forecast_trends(spark, rough, chain=str(tmp_path))
    trends_pdf = trends.published_forecast_trends(
        spark, rough, str(tmp_path)
    ).toPandas()
    assert len(read_csv_parts(tmp_path / "change")) == 5

    aqi_pdf, weather_pdf = (
        trends_pdf[(trends_pdf.parameter == "AQI") == is_aqi]
        for is_aqi in (True, False)
    )
    for path in ("chain", "chain/index"):
        assert_same_rows(
            trends.aqi_trend(spark, rough, index=f"{tmp_path}/{path}"),
            aqi_pdf.drop(columns="parameter"),
            0,
        )
    weather_dir = f"{tmp_path}/chain/weather"
    assert_same_rows(
        trends.state_weather_trend(spark, rough, weather_forecasts=weather_dir),
        weather_pdf,
        0,
    )
    assert (
        len(weather_pdf.merge(state_weather_forecast(spark, rough).toPandas()))
        == len(weather_pdf)
        > 0
    )


def test_saved_models_match_retrained_models_without_input_readings(
    spark, rough, tmp_path
):
    scenarios.county_model_training(spark, rough, str(tmp_path / "models"))
    write_table(
        tmp_path / "in/county_outlooks.parquet",
        "county_outlooks",
        read_rows(rough, "county_outlooks"),
    )
    scenarios_pdf = scenarios.warming_scenario_forecast(
        spark, str(tmp_path / "in"), models=str(tmp_path / "models")
    ).toPandas()
    join_keys = series_month_key(COUNTY)
    baseline_pdf = scenarios_pdf[scenarios_pdf.warming == 0][
        [*join_keys, "training_months", "am_temp", "predicted"]
    ]
    retrained_pdf = pollutants.county_pollutant_forecast(
        spark, rough, state=None
    ).toPandas()
    assert_same_rows(
        baseline_pdf,
        retrained_pdf.merge(baseline_pdf[join_keys])[baseline_pdf.columns],
        0,
    )
    assert (
        len(scenarios_pdf)
        == 3 * len(baseline_pdf)
        >= 3 * (retrained_pdf.am_temp != 0).sum()
    )
    joined_pdf = scenarios_pdf.merge(baseline_pdf, on=join_keys, suffixes=("", "_0"))
    assert joined_pdf["diff"].equals(joined_pdf.predicted - joined_pdf.predicted_0)
    assert joined_pdf.am_temp.equals(joined_pdf.am_temp_0 + joined_pdf.warming)
    assert joined_pdf["diff"].any()


def test_combine_job_consumes_reconciled_forecasts(spark, rough, tmp_path):
    reconciled_df = pollutants.county_state_reconciliation(
        spark, rough, str(tmp_path / "levels")
    )
    ozone_df = reconciled_df.where("parameter = '44201' AND reconciled > 0").select(
        *month_key(COUNTY), "reconciled"
    )
    combined_df = index.county_forecast_combine(
        spark, rough, pollutant_forecasts=str(tmp_path / "levels")
    )
    assert_same_rows(
        combined_df.where("max_value_pred_44201 > 0").select(combined_df.columns[:5]),
        ozone_df,
    )


def test_adjusted_levels_match_regression_with_month_dummies(spark, rough):
    expected = []
    for key, series_pdf in brute_force.build_pollutant_training_rows(
        rough, COUNTY
    ).groupby(series_key(COUNTY)):
        weather_pdf = series_pdf[list(WEATHER_FEATURES)]
        design_matrix = np.column_stack(
            [weather_pdf, series_pdf.year - 2000, pd.get_dummies(series_pdf.month)]
        ).astype(float)
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, series_pdf.label)
        weather_effect = (
            weather_pdf - weather_pdf.groupby(series_pdf.month).transform("mean")
        ) @ coefficients[:4]
        adjusted = series_pdf.label - (
            weather_effect
            if len(series_pdf) >= 36 and rank == design_matrix.shape[1]
            else np.nan
        )
        for year, year_pdf in series_pdf.assign(adjusted=adjusted).groupby("year"):
            expected.append(
                (
                    *key,
                    year,
                    len(year_pdf),
                    year_pdf.label.mean(),
                    year_pdf.adjusted.mean(),
                )
            )
    expected = pd.DataFrame(expected)
    assert 0 < expected.iloc[:, -1].count() < len(expected)
    assert_same_rows(weather_adjusted_levels(spark, rough), expected, 1e-7)


def test_collinear_weather_features_yield_null_adjusted_levels(spark, tmp_path):
    dates = [
        f"{year}-{month:02d}-01" for year in range(2010, 2014) for month in range(1, 13)
    ]
    collinear_rows = [
        weather(feed, date, str(i * i % 17))
        for feed in WEATHER_FEEDS
        for i, date in enumerate(dates)
    ]
    input_dir = write_tables(
        tmp_path,
        daily_pollutant=[make_pollutant_row(date=date) for date in dates],
        daily_weather=collinear_rows,
    )
    assert_same_rows(
        weather_adjusted_levels(spark, input_dir).select(*STATE, "adjusted_level"),
        [(6, None)] * 4,
    )


def test_gap_filling_only_adds_missing_months_and_uses_all_years(spark, tmp_path):
    temperatures = {"2017-10-01": "n/a", "2017-11-01": "10", "2018-01-01": "30"}
    dates = ["2017-09-01", "2017-10-01", "2017-11-01", "2017-12-01"]
    weather_rows = [
        weather("TEMP", date, value) for date, value in temperatures.items()
    ]
    weather_rows += [
        weather(feed, date)
        for feed in WEATHER_FEEDS
        if feed != "TEMP"
        for date in dates
    ]
    input_dir = write_tables(
        tmp_path,
        daily_pollutant=[make_pollutant_row(date=date) for date in dates],
        daily_weather=weather_rows,
    )
    assert_same_rows(
        features.county_features(spark, input_dir).select("month"), [(10,), (11,)]
    )
    filled_df = features.gap_filled_county_features(spark, input_dir).select(
        "month", "am_temp", "filled_feeds"
    )
    assert_same_rows(filled_df, [(10, None, 0), (11, 10.0, 0), (12, 20.0, 1)])
