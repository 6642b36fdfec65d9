"""Tests that compare the forecast jobs with a per-series brute-force reference and with forecast-year observations."""

import math

import numpy as np
import pandas as pd
import pytest

from hazecast.catalog import (
    CALENDAR_FEATURES,
    COUNTY,
    FORECAST_COLUMNS,
    POLLUTANT_FEATURES,
    STATE,
    WEATHER_FEATURES,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.functions.index import BREAKPOINTS, INDEX_LEVELS
from hazecast.jobs import chain, pollutants, weather
from hazecast.jobs.features import build_features
from hazecast.models.regressors import MODELS, BoostingRegressor
from hazecast.plans.forecasting import forecast_pollutants
from hazecast.reports.modelling import boosting_settings_search, holdout_model_scores
from hazecast.sources.inputs import Inputs
from tests import brute_force
from tests.compare import assert_same_rows


def expected_weather(folder, keys, model) -> pd.DataFrame:
    labels = brute_force.compute_monthly_labels(folder, keys, "weather", 2013, 2017)
    return brute_force.forecast(
        labels, brute_force.grid(folder, keys), keys, CALENDAR_FEATURES, model
    )


def expected_linear_levels(folder, keys, weather_forecast=None) -> pd.DataFrame:
    training = brute_force.build_pollutant_training_rows(folder, keys)
    scoring = brute_force.build_scoring_rows(folder, keys, weather_forecast)
    return brute_force.forecast(
        training, scoring, keys, POLLUTANT_FEATURES, brute_force.least_squares
    )


def assert_beats_mean_baseline(forecast: pd.DataFrame, folder, keys, first_year=1998):
    training = brute_force.build_pollutant_training_rows(folder, keys, first_year)
    means = training.groupby(series_key(keys), as_index=False).agg(
        mean_label=("label", "mean")
    )
    observed = brute_force.compute_monthly_labels(
        folder, keys, "pollutant", 2018, 2018
    ).query("label > 0")
    scored = forecast.merge(means).merge(observed)
    assert len(scored) >= 100
    assert (scored.predicted / scored.label - 1).abs().median() < (
        scored.mean_label / scored.label - 1
    ).abs().median()


@pytest.mark.parametrize(
    ("job", "keys", "model", "states"),
    [
        (weather.state_weather_forecast, STATE, brute_force.boosting, "state_code > 0"),
        (
            weather.county_weather_forecast,
            COUNTY,
            brute_force.boosting,
            "state_code == 6",
        ),
        (
            weather.weather_forecast_linear,
            COUNTY,
            brute_force.least_squares,
            "state_code > 0",
        ),
        (weather.weather_forecast_tree, COUNTY, brute_force.tree, "state_code > 0"),
    ],
)
def test_weather_forecast_matches_brute_force(spark, rough, job, keys, model, states):
    assert_same_rows(
        job(spark, rough), expected_weather(rough, keys, model).query(states)
    )


def test_whole_labels_option_truncates_labels_before_fitting(spark, rough):
    forecast = weather.state_weather_forecast(
        spark, rough, feeds=["TEMP"], whole_labels=True
    )
    assert {
        (row.parameter, row.predicted)
        for row in forecast.where("state_code = 70").collect()
    } == {("TEMP", 3.0)}


def test_weather_model_fits_only_on_training_window(spark, rough):
    forecast = weather.state_weather_forecast(spark, rough, feeds=["TEMP"], months=2)
    assert_same_rows(
        forecast.where("state_code = 72 AND month = 7").select(
            "training_months", "predicted"
        ),
        [(2, 1.0)],
    )


def test_linear_pollutant_forecast_matches_brute_force(spark, rough):
    assert_same_rows(
        pollutants.pollutant_forecast_linear(spark, rough),
        expected_linear_levels(rough, COUNTY),
        1e-7,
    )


def test_linear_aqi_forecast_matches_brute_force(spark, rough):
    levels = expected_linear_levels(
        rough, STATE, expected_weather(rough, STATE, brute_force.least_squares)
    )
    expected = brute_force.grid(rough, STATE)
    for code, breakpoints in BREAKPOINTS.items():
        values = expected.merge(
            levels[levels.parameter == code], how="left"
        ).predicted.fillna(0)
        index_levels = INDEX_LEVELS[: len(breakpoints)]
        expected[code] = np.interp(
            values, breakpoints, index_levels, right=index_levels[-1] - 1
        )
    expected["global_aqi"] = expected[list(BREAKPOINTS)].max(axis=1)
    assert_same_rows(chain.aqi_forecast_linear(spark, rough), expected, 1e-7)


def test_pollutant_forecast_uses_stored_weather_features(spark, rough):
    forecast = pollutants.state_pollutant_forecast(spark, rough).toPandas()
    expected = expected_linear_levels(rough, STATE).merge(
        brute_force.build_scoring_rows(rough, STATE)
    )
    columns = [*series_month_key(STATE), *WEATHER_FEATURES, "training_months"]
    assert_same_rows(forecast[columns], expected[columns])
    assert np.isfinite(forecast.predicted).all()
    assert forecast.query("state_code == 71").predicted.to_numpy() == pytest.approx(0.1)


def test_single_state_forecast_matches_national_run(spark, network):
    national = pollutants.county_pollutant_forecast(
        spark, network, state=None
    ).toPandas()
    assert_beats_mean_baseline(national, network, COUNTY)
    assert_same_rows(
        pollutants.county_pollutant_forecast(spark, network),
        national.query("state_code == 6"),
        0,
    )


def test_random_forest_stays_within_label_range_and_beats_mean_baseline(spark, network):
    forecast = pollutants.pollutant_forecast_forest(spark, network).toPandas()
    ranges = (
        brute_force.build_pollutant_training_rows(network, COUNTY)
        .groupby(series_key(COUNTY))
        .label.agg(["min", "max"])
    )
    with_bounds = forecast.join(ranges, on=series_key(COUNTY))
    assert with_bounds.predicted.between(
        with_bounds["min"] - 1e-12, with_bounds["max"] + 1e-12
    ).all()
    assert_beats_mean_baseline(forecast, network, COUNTY)


def test_best_model_is_selected_by_holdout_error_and_refitted(spark, network):
    best = pollutants.best_model_forecast(spark, network).toPandas()
    mse_columns = [f"mse_{name}" for name in MODELS]
    scores = holdout_model_scores(spark, network).toPandas()[
        [*series_key(COUNTY), *mse_columns]
    ]
    scores["model_name"] = (
        scores[mse_columns].dropna().idxmin(axis=1).str.removeprefix("mse_")
    )
    scores = scores.fillna({"model_name": "gbt"})
    refits = [
        pollutants.county_pollutant_forecast(spark, network, state=None, model=name)
        .toPandas()
        .assign(model_name=name)
        for name in MODELS
    ]
    assert_same_rows(best, pd.concat(refits).merge(scores)[best.columns])
    assert_beats_mean_baseline(best.query("model_name != 'linear'"), network, COUNTY)


def test_tuned_forecast_uses_best_hyperparameters_per_series(spark, rough):
    series_columns = series_key(STATE)
    param_columns = ["trees", "depth", "step"]
    tuned = pollutants.tuned_pollutant_forecast(spark, rough).toPandas()
    best = (
        boosting_settings_search(spark, rough)
        .where("place = 1")
        .select(*series_columns, *param_columns, "mse")
    )
    assert_same_rows(tuned[best.columns].dropna().drop_duplicates(), best)
    assert_same_rows(
        tuned[tuned.mse.isna()][param_columns].drop_duplicates(), [(20, 5, 0.1)]
    )

    inputs = Inputs(spark, rough, STATE)
    params, rows = max(
        tuned.dropna().groupby(param_columns), key=lambda group: len(group[1])
    )
    model = BoostingRegressor(*params)
    refit = forecast_pollutants(
        build_features(inputs), inputs.weather_forecasts(), inputs.grid(), STATE, model
    )
    columns = [*series_month_key(STATE), "predicted"]
    assert_same_rows(
        rows[columns],
        refit.toPandas().merge(rows[series_columns].drop_duplicates())[columns],
        0,
    )


def test_interval_margin_is_quantile_of_out_of_fold_errors(spark, rough):
    actual = (
        pollutants.pollutant_forecast_intervals(spark, rough, model="linear")
        .toPandas()
        .groupby(series_key(STATE))
    )
    histories = brute_force.build_pollutant_training_rows(rough, STATE).groupby(
        series_key(STATE)
    )
    scoring = brute_force.build_scoring_rows(rough, STATE).sort_values("year")
    for series, rows in actual:
        training = histories.get_group(series)
        x, y, fold = (
            training[list(POLLUTANT_FEATURES)],
            training.label,
            training.year % 3,
        )
        masks = (
            [fold == holdout_fold for holdout_fold in fold.unique()]
            if fold.nunique() > 1
            else []
        )
        weather_forecast = (
            scoring[scoring.state_code == series[1]]
            .groupby("month")[list(x.columns[2:])]
            .first()
        )
        x_test = x[["month", "year"]].join(weather_forecast, "month").fillna(x)
        errors = sorted(
            err
            for mask in masks
            for err in abs(
                y[mask] - brute_force.least_squares(x[~mask], y[~mask], x_test[mask])
            )
        )
        rank = math.ceil((len(errors) + 1) * 4 / 5)
        margin = pytest.approx(
            errors[rank - 1] if rank <= len(errors) else math.nan, nan_ok=True, abs=1e-7
        )
        assert (rows.upper - rows.predicted).to_numpy() == margin
        assert (rows.predicted - rows.lower).to_numpy() == margin


def test_interval_coverage_is_close_to_nominal_in_forecast_year(spark, network):
    intervals = (
        pollutants.pollutant_forecast_intervals(spark, network).toPandas().dropna()
    )
    scored = intervals.merge(
        brute_force.compute_monthly_labels(network, STATE, "pollutant", 2018, 2018)
    )
    assert scored.label.between(scored.lower, scored.upper).mean() == pytest.approx(
        0.8, abs=0.04
    )


@pytest.mark.parametrize(
    ("job", "keys", "first_year"),
    [
        (chain.state_aqi_forecast, STATE, 1998),
        (chain.keyed_aqi_forecast, STATE, 2013),
        (chain.national_county_aqi_forecast, COUNTY, 1998),
    ],
)
def test_aqi_forecast_covers_grid_and_beats_mean_baseline(
    spark, network, job, keys, first_year
):
    aqi = job(spark, network).toPandas()
    assert_same_rows(aqi[month_key(keys)], brute_force.grid(network, keys))
    assert aqi.global_aqi.equals(aqi.filter(regex="^aqi_").max(axis=1))
    by_code = aqi.rename(
        columns={name: code for code, name in FORECAST_COLUMNS.items()}
    )
    forecast = by_code.melt(
        month_key(keys), list(FORECAST_COLUMNS), "parameter", "predicted"
    )
    assert_beats_mean_baseline(forecast, network, keys, first_year)
