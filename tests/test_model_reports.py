"""Validate model-based and sketch-based reports against brute-force references and documented guarantees."""

import math

import numpy as np
import pytest

from hazecast.catalog import (
    CALENDAR_FEATURES,
    COUNTY,
    INDEX_COLUMNS,
    POLLUTANT_FEATURES,
    STATE,
    WEATHER_FEEDS,
    series_key,
)
from hazecast.functions.index import INDEX_LEVELS
from hazecast.jobs.chain import state_aqi_forecast
from hazecast.models.boosting_insight import error_curve, importances
from hazecast.models.climate import cluster_profiles
from hazecast.models.regressors import MODELS, BoostingRegressor
from hazecast.models.selection import with_train_test_split
from hazecast.models.tuning import SearchSpace, search_hyperparameters
from hazecast.operators.monitors import (
    QUANTILES,
    estimate_concentration_percentiles,
    estimate_network_coverage,
)
from hazecast.plain_sql import load_sql
from hazecast.reports import change, levels, modelling, quality
from tests import brute_force
from tests.compare import assert_same_rows, connect, select
from tests.tables import make_pollutant_row, weather, write_tables


def compute_squared_errors(
    train, test, features=POLLUTANT_FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the test-set squared errors of the mean baseline and a least-squares fit."""
    predictions = brute_force.least_squares(
        train[list(features)], train.label, test[list(features)]
    )
    return ((test.label - train.label.mean()) ** 2).to_numpy(), (
        (test.label - predictions) ** 2
    ).to_numpy()


def assert_models_mostly_beat_mean_baseline(scores):
    assert len(scores) >= 40
    for name in MODELS:
        assert (scores[f"mse_{name}"] < scores.mse_mean).mean() > 0.5


@pytest.fixture(scope="module")
def seasonal_rows(spark):
    """Return a seasonal series with slight year-to-year noise (state 1) and a constant series (state 2)."""
    rows = [
        (
            "44201",
            state,
            year,
            month,
            math.sin(month / 2) + math.sin(year * month) / 10 if state == 1 else 5.0,
        )
        for state in (1, 2)
        for year in range(2012, 2018)
        for month in range(1, 13)
    ]
    return spark.createDataFrame(
        rows, "parameter string, state_code int, year int, month int, label double"
    )


def test_holdout_split_is_balanced_and_depends_only_on_key(spark, network):
    split_df = modelling.holdout_split(spark, network)
    split = split_df.toPandas()
    assert_same_rows(
        split.drop(columns="subset"),
        brute_force.build_pollutant_training_rows(network, COUNTY)[split.columns[:-1]],
    )
    for column in ("parameter", "year", "month"):
        test_shares = (
            (split.subset == "test").groupby(split[column]).agg(["mean", "size"])
        )
        assert (
            (test_shares["mean"] - 0.2).abs() <= 2 / np.sqrt(test_shares["size"])
        ).all()
    relabelled = split.query("month == 3").assign(label=0.0)
    assert_same_rows(
        with_train_test_split(
            spark.createDataFrame(relabelled, split_df.schema).repartition(7), COUNTY
        ),
        relabelled,
    )


def test_holdout_errors_match_brute_force_on_same_split(spark, rough):
    subsets = modelling.holdout_split(spark, rough).drop("label").toPandas()
    split = brute_force.build_pollutant_training_rows(rough, COUNTY).merge(subsets)
    expected = []
    for key, rows in split.groupby(series_key(COUNTY)):
        train = rows.query("subset == 'train'")
        test = rows.query("subset == 'test'")
        errors = (
            (None, None)
            if train.empty or test.empty
            else map(np.mean, compute_squared_errors(train, test))
        )
        expected.append((*key, len(rows), len(test), *errors))
    scores_df = modelling.holdout_model_scores(spark, rough)
    assert_same_rows(
        scores_df.drop("mse_forest", "mse_tree", "mse_gbt"), expected, 1e-7
    )


def test_series_without_training_data_have_null_scores(spark, rough):
    scores = modelling.holdout_model_scores(spark, rough, test_share=1.0).toPandas()
    assert (
        len(scores)
        == brute_force.build_pollutant_training_rows(rough, COUNTY)
        .groupby(series_key(COUNTY))
        .ngroups
    )
    assert scores.months.equals(scores.test_months)
    assert scores.filter(like="mse_").isna().all(axis=None)


def test_cross_validation_holds_out_whole_years(spark, rough):
    expected = []
    for key, rows in brute_force.build_pollutant_training_rows(rough, STATE).groupby(
        series_key(STATE)
    ):
        folds = rows.year % 3
        if folds.nunique() > 1:
            errors = np.hstack(
                [
                    compute_squared_errors(rows[folds != fold], rows[folds == fold])
                    for fold in folds.unique()
                ]
            )
            expected.append((*key, len(rows), *errors.mean(axis=1)))
    scores_df = modelling.cross_validation_scores(spark, rough)
    assert_same_rows(
        scores_df.drop("mse_forest", "mse_tree", "mse_gbt"), expected, 1e-7
    )


def test_all_models_mostly_beat_mean_baseline_out_of_sample(spark, network):
    assert_models_mostly_beat_mean_baseline(
        modelling.holdout_model_scores(spark, network).where("months >= 60").toPandas()
    )
    cv_scores_df = modelling.cross_validation_scores(spark, network)
    assert_models_mostly_beat_mean_baseline(
        cv_scores_df.where("training_months >= 60").toPandas()
    )


def test_hyperparameter_search_matches_separate_fits(seasonal_rows):
    actual = search_hyperparameters(
        seasonal_rows, STATE, CALENDAR_FEATURES, SearchSpace((1, 3), (0.1, 0.3), (2, 6))
    )
    actual = actual.where("state_code = 1").toPandas()
    history = seasonal_rows.where("state_code = 1").toPandas()
    x = history[list(CALENDAR_FEATURES)]
    y = history.label
    folds = history.year % 3
    for row in actual.itertuples():
        residuals = [
            y[is_test]
            - brute_force.boosting(
                x[~is_test], y[~is_test], x[is_test], row.trees, row.depth, row.step
            )
            for is_test in (folds == fold for fold in range(3))
        ]
        assert row.mse == pytest.approx(np.mean(np.concatenate(residuals) ** 2))
    assert list(actual.sort_values("mse").place) == list(range(1, 9))


def test_hyperparameter_search_includes_default_model(spark, rough):
    default_df = modelling.boosting_settings_search(spark, rough).where(
        "depth = 5 AND trees = 20 AND step = 0.1"
    )
    cv_scores_df = modelling.cross_validation_scores(spark, rough)
    assert_same_rows(
        default_df.select(*series_key(STATE), "mse"),
        cv_scores_df.select(*series_key(STATE), "mse_gbt"),
    )


def test_feature_importances_sum_to_explained_variance(seasonal_rows):
    actual = importances(
        seasonal_rows, STATE, CALENDAR_FEATURES, BoostingRegressor()
    ).toPandas()
    actual = actual.set_index(["state_code", "feature"])
    curve_df = error_curve(seasonal_rows, STATE, CALENDAR_FEATURES, BoostingRegressor())
    last_iteration = curve_df.where("state_code = 1 AND trees = 20").first()
    assert actual.loc[1].explained_variance.sum() == pytest.approx(
        last_iteration.label_variance - last_iteration.mse
    )
    assert actual.loc[1].importance["month"] > 0.95
    assert dict(actual.loc[1].place) == {"month": 1, "year": 2}
    assert (actual.loc[2].explained_variance == 0).all()
    assert actual.loc[2].importance.isna().all()


def test_every_trained_series_has_six_feature_importances(spark, rough):
    actual = (
        modelling.feature_importance(spark, rough)
        .toPandas()
        .groupby(series_key(COUNTY))
    )
    assert (
        actual.ngroups
        == brute_force.build_pollutant_training_rows(rough, COUNTY)
        .groupby(series_key(COUNTY))
        .ngroups
    )
    assert (actual.feature.nunique() == 6).all()
    assert actual.importance.sum(min_count=1).dropna().to_numpy() == pytest.approx(1)


def test_error_curve_decreases_monotonically_from_label_variance(spark, rough):
    curves = (
        modelling.boosting_error_curve(spark, rough)
        .toPandas()
        .sort_values("trees")
        .groupby(series_key(STATE))
    )
    histories = brute_force.compute_monthly_labels(
        rough, STATE, "weather", 2013, 2017
    ).groupby(series_key(STATE))
    assert curves.ngroups == histories.ngroups
    for key, history in histories:
        curve = curves.get_group(key)
        x = history[list(CALENDAR_FEATURES)]
        assert list(curve.trees) == list(range(1, 21))
        assert curve.label_variance.to_numpy() == pytest.approx(
            history.label.var(ddof=0)
        )
        assert (np.diff([history.label.var(ddof=0), *curve.mse]) <= 1e-9).all()
        three_tree_predictions = brute_force.boosting(x, history.label, x, trees=3)
        assert curve.mse.iloc[2] == pytest.approx(
            np.mean((three_tree_predictions - history.label) ** 2)
        )


def test_backtest_matches_one_fit_per_year(spark, rough):
    expected = []
    for key, history in brute_force.compute_monthly_labels(
        rough, COUNTY, "weather", 1, 9999
    ).groupby(series_key(COUNTY)):
        for year, test in history.groupby("year"):
            train = history[history.year.between(year - 5, year - 1)]
            if not train.empty:
                seasonal_means = test.month.map(
                    train.groupby("month").label.mean()
                ).fillna(train.label.mean())
                linear_mse = compute_squared_errors(train, test, CALENDAR_FEATURES)[
                    1
                ].mean()
                expected.append(
                    (
                        *key,
                        year,
                        len(train),
                        len(test),
                        linear_mse,
                        ((seasonal_means - test.label) ** 2).mean(),
                    )
                )
    assert_same_rows(modelling.rolling_backtest(spark, rough), expected, 1e-7)


def test_pooled_model_beats_mean_baseline_on_test_year(spark, network):
    with connect(network) as connection:
        features = connection.sql(load_sql("site_day_features")).df().dropna()
    scored = modelling.pooled_daily_model(spark, network).toPandas()
    assert len(scored) == (features.date_local.dt.year == 2018).sum()
    for parameter, rows in scored.groupby("parameter"):
        labels = features[
            (features.parameter == parameter)
            & features.date_local.dt.year.between(1998, 2017)
        ].max_value
        assert (rows.training_rows == len(labels)).all()
        if len(labels) >= 2000 and len(rows) >= 200:
            assert (rows.predicted - rows.observed).abs().median() < (
                labels.mean() - rows.observed
            ).abs().median()


def test_pooled_model_excludes_test_year_from_training(spark, tmp_path):
    train_date, test_date = "2017-07-04", "2018-07-04"
    input_dir = write_tables(
        tmp_path,
        daily_pollutant=[
            make_pollutant_row("44201", train_date, "2"),
            make_pollutant_row("44201", test_date, "9"),
            make_pollutant_row("88101", test_date),
        ],
        daily_weather=[
            weather(feed, date)
            for feed in WEATHER_FEEDS
            for date in (train_date, test_date)
        ],
    )
    scored_df = modelling.pooled_daily_model(spark, input_dir, model="tree").drop(
        "site_id", "date_local"
    )
    assert_same_rows(scored_df, [("44201", 9.0, 1, 2.0)])


def test_forecast_skill_uses_only_modelled_and_observed_pollutants(spark, tmp_path):
    concentrations = {
        ("44201", 7): ("0.0275", "0.055"),
        ("44201", 8): ("0.0275", "n/a"),
        ("44201", 9): ("0.011", "0.0275"),
        ("42401", 7): ("186", None),
        ("88101", 9): ("200", "200"),
    }
    readings = [
        make_pollutant_row(code, f"{year}-0{month}-04", value)
        for (code, month), values in concentrations.items()
        for year, value in zip((2017, 2018), values)
    ]
    readings += [
        make_pollutant_row(date=f"{year}-07-04", value="0", state="7")
        for year in (2017, 2018)
    ]
    weather_keys = [("2017-07-04", "6"), ("2017-08-04", "6"), ("2017-07-04", "7")]
    weather_rows = [
        weather(feed, date, state=state)
        for feed in WEATHER_FEEDS
        for date, state in weather_keys
    ]
    input_dir = write_tables(
        tmp_path, daily_pollutant=readings, daily_weather=weather_rows
    )
    # State 6 is scored on ozone only (forecast AQI 25.5). Observed 2017 -> 2018: July 25.5 -> 51, September 10.2 -> 25.5.
    expected = [
        (6, 2018, 2, 0.5, -12.75, 12.75, 20.4, 0.375),
        (7, 2018, 1, 1.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(modelling.aqi_forecast_skill(spark, input_dir), expected)


def test_forecast_skill_scores_pipeline_against_observed_aqi(spark, network):
    wide_forecast = state_aqi_forecast(spark, network, model="linear").toPandas()
    by_code = wide_forecast.rename(
        columns={name: code for code, name in INDEX_COLUMNS.items()}
    )
    forecast = by_code.melt(
        [*STATE, "month"], list(INDEX_COLUMNS), "parameter", "forecast"
    )
    observed = select(
        network,
        """SELECT parameter, state_code, year, month, base + slope * (greatest(level, 0) - low) AS aqi
           FROM (SELECT parameter, state_code, year, month, avg(level) AS level FROM state_pollutant GROUP BY ALL)
           JOIN index_segments ON pollutant_code = parameter AND greatest(level, 0) >= low AND level < high""",
    )
    by_year = observed.pivot(
        index=[*series_key(STATE), "month"], columns="year", values="aqi"
    )[[2017, 2018]].dropna()
    modelled_keys = brute_force.build_pollutant_training_rows(network, STATE)[
        series_key(STATE)
    ].drop_duplicates()
    sub_indices = by_year.reset_index().merge(modelled_keys).merge(forecast, how="left")
    monthly_aqi = sub_indices.groupby([*STATE, "month"])[["forecast", 2017, 2018]].max()
    actual = (
        modelling.aqi_forecast_skill(spark, network, model="linear")
        .toPandas()
        .set_index("state_code")
    )
    fully_forecast_states = [
        group
        for group in monthly_aqi.groupby("state_code")
        if group[1].forecast.notna().all()
    ]
    assert len(fully_forecast_states) >= 5
    for state, rows in fully_forecast_states:
        errors = [
            (rows[prediction_col] - rows[2018]).abs().mean()
            for prediction_col in ("forecast", 2017)
        ]
        hit_rate = np.mean(
            np.digitize(rows.forecast, INDEX_LEVELS[:6])
            == np.digitize(rows[2018], INDEX_LEVELS[:6])
        )
        scores = actual.loc[state, ["mae", "mae_persistence", "skill", "band_hit_rate"]]
        assert list(scores) == pytest.approx(
            [*errors, 1 - errors[0] / errors[1], hit_rate]
        )


def test_adjusted_trend_matches_site_fixed_effects_regression(spark, network):
    site_year_means = select(
        network,
        "SELECT parameter, state_code, site_id, year, avg(level) AS level FROM state_pollutant GROUP BY ALL",
    )
    expected = []
    for key, rows in site_year_means.dropna().groupby(series_key(STATE)):
        years = np.unique(rows.year)
        design = np.hstack(
            [
                rows[[name]].to_numpy() == np.unique(rows[name])
                for name in ("year", "site_id")
            ]
        )
        pseudoinverse = np.linalg.pinv(design.astype(float), rcond=1e-10)
        yearly_stats = rows.groupby("year")["level"].agg(["size", "mean"])
        for i, year in enumerate(years):
            contrast = (
                np.eye(design.shape[1])[i] - np.eye(design.shape[1])[len(years) - 1]
            )
            is_estimable = np.allclose(contrast @ pseudoinverse @ design, contrast)
            adjusted = (
                yearly_stats["mean"].iloc[-1] + contrast @ pseudoinverse @ rows.level
                if is_estimable
                else None
            )
            expected.append(
                (
                    *key,
                    year,
                    yearly_stats["size"][year],
                    yearly_stats["mean"][year],
                    adjusted,
                )
            )
    assert_same_rows(change.network_adjusted_trend(spark, network), expected)


def test_new_site_does_not_bias_adjusted_trend(spark, tmp_path):
    site_years = [
        (9, 2010, "4"),
        (1, 2015, "10"),
        (1, 2016, "12"),
        (2, 2016, "102"),
        (2, 2017, "105"),
    ]
    rows = [
        make_pollutant_row(date=f"{year}-07-04", value=value, site_id=site)
        for site, year, value in site_years
    ]
    trend_df = change.network_adjusted_trend(
        spark, write_tables(tmp_path, daily_pollutant=rows)
    )
    expected = [
        (2010, 1, 4.0, None),
        (2015, 1, 10.0, 100.0),
        (2016, 2, 57.0, 102.0),
        (2017, 1, 105.0, 105.0),
    ]
    assert_same_rows(trend_df.drop(*series_key(STATE)), expected)


def test_clusters_are_converged_ordered_and_deterministic(spark, network):
    actual = change.county_climate_clusters(spark, network).toPandas()
    means = select(
        network,
        """SELECT state_code, county_code, month, avg(level) AS level FROM county_weather
           WHERE parameter = 'TEMP' AND year BETWEEN 2013 AND 2017 GROUP BY ALL""",
    )
    profiles = means.pivot(index=list(COUNTY), columns="month", values="level").dropna()
    assert len(actual) == len(profiles)
    assignments = actual.set_index(list(COUNTY)).loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.mean(axis=1).sort_values().index) == [1, 2, 3, 4, 5]
    assert list(assignments.cluster_no) == list(distances.argmin(axis=1) + 1)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert assignments.mean_temp.to_numpy() == pytest.approx(profiles.mean(axis=1))
    assert (assignments.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2

    rows = [
        (*map(int, county), list(profile))
        for county, profile in profiles.iloc[::-1].iterrows()
    ]
    shuffled_df = spark.createDataFrame(
        rows, "state_code int, county_code int, profile array<double>"
    ).repartition(5)
    assert_same_rows(cluster_profiles(shuffled_df, COUNTY), actual)


def test_fewer_than_k_distinct_profiles_yield_one_cluster_each(spark):
    rows = [(1, [9.0] * 12), (2, [-3.0] * 12), (3, [9.0] * 12)]
    clusters_df = cluster_profiles(
        spark.createDataFrame(rows, "state_code int, profile array<double>"), STATE
    )
    assert_same_rows(
        clusters_df, [(1, 9.0, 2, 0.0), (2, -3.0, 1, 0.0), (3, 9.0, 2, 0.0)]
    )


@pytest.mark.parametrize("spike", [1e200, -1.7e308])
def test_extreme_outlier_forms_its_own_cluster(spark, spike):
    rows = [
        (state, [level] * 12) for state, level in enumerate([1.0, 3.0, 50.0, 52.0])
    ] + [(9, [spike] + [0.0] * 11)]
    profiles_df = spark.createDataFrame(rows, "state_code int, profile array<double>")
    actual = (
        cluster_profiles(profiles_df, STATE, clusters=3)
        .toPandas()
        .sort_values("state_code")
    )
    assert list(actual.cluster_no) == (
        [1, 1, 2, 2, 3] if spike > 0 else [2, 2, 3, 3, 1]
    )
    assert list(actual.distance) == pytest.approx([12**0.5] * 4 + [0], rel=1e-4)


def assert_near_rank(estimate: float, values: np.ndarray, quantile: float):
    ranks = 1 + np.flatnonzero(np.sort(values) == estimate)
    assert np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1


def test_approx_percentiles_are_within_rank_error_bound(spark, rough):
    actual = (
        levels.approx_concentration_percentiles(spark, rough)
        .toPandas()
        .set_index([*series_key(STATE), "year"])
    )
    groups = (
        select(rough, "FROM state_pollutant WHERE max_value IS NOT NULL")
        .groupby(actual.index.names)
        .max_value
    )
    assert dict(actual.readings) == dict(groups.size())
    for key, values in groups:
        for name, quantile in QUANTILES.items():
            assert_near_rank(actual[name][key], values.to_numpy(), quantile)


def test_approx_percentiles_are_within_rank_error_bound_for_large_group(spark):
    readings_df = spark.range(0, 500_000, 1, 16).selectExpr(
        "'44201' AS parameter",
        "2016 AS year",
        "double(id * 7919 % 500000) AS max_value",
    )
    actual = estimate_concentration_percentiles(readings_df, keys=()).first()
    for name, quantile in QUANTILES.items():
        assert_near_rank(actual[name], np.arange(500_000), quantile)


def test_coverage_is_exact_for_small_network(spark, rough):
    expected = select(
        rough,
        """SELECT parameter, year, count(*), count(DISTINCT site_id), count(DISTINCT (site_id, date_local))
           FROM dated WHERE source <> 'daily_aqi' GROUP BY parameter, ROLLUP (year)""",
    )
    assert_same_rows(quality.approx_network_coverage(spark, rough), expected)


def test_coverage_of_large_network_is_within_tolerance_and_ignores_duplicates(spark):
    readings_df = spark.range(300_000).selectExpr(
        "'TEMP' AS parameter",
        "id DIV 3 AS site_id",
        "2015 + id % 3 AS year",
        "make_date(year, 1, 1) AS date_local",
    )
    coverage_df = estimate_network_coverage(readings_df).drop("readings")
    totals = coverage_df.where("year IS NULL").first()
    assert (totals.sites, totals.site_days) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )
    assert_same_rows(
        estimate_network_coverage(readings_df.union(readings_df).repartition(11)).drop(
            "readings"
        ),
        coverage_df,
    )
