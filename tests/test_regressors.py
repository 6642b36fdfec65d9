"""Validate the task-local regressors against brute-force references and MLlib."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from hazecast.models.panels import Panel
from hazecast.models.pooled import fit_pooled_model, mllib_estimator
from hazecast.models.regressors import (
    MODELS,
    BoostingRegressor,
    PerSeriesRegressor,
    ForestRegressor,
    LinearRegressor,
    TreeRegressor,
)
from tests import brute_force

CALENDAR = np.array(
    [(month, year) for year in range(2013, 2018) for month in range(1, 13)], dtype=float
)
NEXT_YEAR = np.array([(month, 2018) for month in range(1, 13)], dtype=float)


def make_panel(*series) -> Panel:
    """Build a Panel from (features, labels, test features) tuples. Test rows get NaN labels that must not be used."""
    return Panel(
        series=np.concatenate(
            [
                np.full(len(x) + len(x_test), i)
                for i, (x, _, x_test) in enumerate(series)
            ]
        ),
        features=np.vstack([np.vstack([x, x_test]) for x, _, x_test in series]),
        labels=np.concatenate(
            [[*y, *[np.nan] * len(x_test)] for _, y, x_test in series]
        ),
        is_training=np.concatenate(
            [np.arange(len(x) + len(x_test)) < len(x) for x, _, x_test in series]
        ),
        seeds=np.array([len(x) for x, _, _ in series], dtype=np.uint64),
        choices=np.arange(len(series)),
    )


def predict(model, x, y, x_test) -> np.ndarray:
    return model.predict(make_panel((x, y, x_test)))[len(x) :]


def make_weather_driven_series(seed: int, months: int = 240, test_size: int = 200):
    rng = np.random.default_rng(seed)
    size = months + test_size
    calendar = [rng.integers(1, 13, size), rng.integers(1998, 2018, size)]
    x = np.column_stack([*calendar, rng.normal(size=(size, 4))])
    y = np.sin(x[:, 0] / 2) + x[:, 2] - x[:, 4] ** 2 / 2 + rng.normal(0, 0.3, size)
    return x[:months], y[:months], x[months:], y[months:]


@pytest.mark.parametrize(
    ("model", "slow"),
    [
        (LinearRegressor(), brute_force.least_squares),
        (TreeRegressor(), brute_force.tree),
        (BoostingRegressor(), brute_force.boosting),
    ],
)
@given(labels=st.dictionaries(st.integers(0, 59), st.integers(-20, 20), min_size=1))
@settings(max_examples=25, deadline=None, derandomize=True, database=None)
def test_matches_brute_force_on_series_with_gaps_and_ties(model, slow, labels):
    x = CALENDAR[list(labels)]
    y = np.array(list(labels.values())) / 4
    assert predict(model, x, y, NEXT_YEAR) == pytest.approx(
        slow(x, y, NEXT_YEAR), abs=1e-8
    )


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_predicts_training_label_for_single_row_or_constant_series(model):
    assert set(predict(model, CALENDAR[:1], [3.7], NEXT_YEAR)) == {3.7}
    assert set(predict(model, CALENDAR, np.full(60, 1013.1), NEXT_YEAR)) == {1013.1}


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_predictions_are_independent_of_other_series(model):
    series, preceding, following = (
        make_weather_driven_series(seed, months)[:3]
        for seed, months in enumerate((20, 240, 1))
    )
    panel = make_panel(preceding, series, following)
    assert np.array_equal(
        model.predict(panel)[panel.series == 1], model.predict(make_panel(series))
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_overflow_in_one_series_does_not_affect_others(model):
    series = x, y, x_test = make_weather_driven_series(seed=6, months=40)[:3]
    panel = make_panel((np.sign(x) * 1e308, np.sign(y) * 1e308, x_test), series)
    assert np.array_equal(
        model.predict(panel)[panel.series == 1], model.predict(make_panel(series))
    )


def test_each_series_uses_its_selected_model():
    all_series = [
        make_weather_driven_series(seed, 30 + seed)[:3] for seed in range(len(MODELS))
    ]
    expected = [
        model.predict(make_panel(series))
        for model, series in zip(MODELS.values(), all_series)
    ]
    assert np.array_equal(
        PerSeriesRegressor(tuple(MODELS.values())).predict(make_panel(*all_series)),
        np.concatenate(expected),
    )


def test_linear_regressor_extrapolates_trend():
    labels = 2 * CALENDAR[:, 0] + 3 * (CALENDAR[:, 1] - 2013)
    assert predict(LinearRegressor(), CALENDAR, labels, [(7, 2018)]) == pytest.approx(
        [29]
    )


def test_trees_do_not_extrapolate():
    assert (
        len(
            set(
                predict(
                    BoostingRegressor(),
                    CALENDAR,
                    CALENDAR.sum(axis=1),
                    [(7, 2017), (7, 2018), (7, 2030)],
                )
            )
        )
        == 1
    )


def test_tree_depth_above_limit_raises_value_error():
    with pytest.raises(ValueError, match="depth"):
        predict(TreeRegressor(depth=11), CALENDAR, CALENDAR[:, 0], NEXT_YEAR)


def predict_with_mllib(spark, model, x, y, x_test) -> np.ndarray:
    train_df = spark.createDataFrame(
        zip(map(Vectors.dense, x), y.tolist()), ["features", "label"]
    )
    fitted_model = mllib_estimator(model).fit(train_df.coalesce(1).cache())
    return np.array([fitted_model.predict(Vectors.dense(row)) for row in x_test])


@pytest.mark.parametrize(
    "model", [LinearRegressor(), TreeRegressor(), BoostingRegressor()], ids=repr
)
def test_fit_matches_mllib(spark, model):
    x, y, _, _ = make_weather_driven_series(seed=3)
    assert predict(model, x, y, x) == pytest.approx(
        predict_with_mllib(spark, model, x, y, x), abs=1e-6
    )


@pytest.mark.parametrize(
    "model", [LinearRegressor(), BoostingRegressor(trees=3, depth=3)], ids=repr
)
def test_pooled_fit_matches_task_local_fit(spark, model):
    x, y, _, _ = make_weather_driven_series(seed=5, months=2000)
    x = np.column_stack([x[:, 0], x[:, 2].clip(-1.5, 1.5) // 0.5])
    train_df = spark.createDataFrame(
        np.column_stack([x, y]).tolist(), "month double, am_temp double, label double"
    )
    scored_df = fit_pooled_model(
        train_df, len(x), ["month", "am_temp"], model
    ).transform(train_df)
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        predict(model, x, y, x), abs=1e-6
    )


def test_forest_accuracy_is_comparable_to_mllib(spark):
    x, y, x_test, y_test = make_weather_driven_series(seed=4)
    local_mse = np.mean(
        (predict(ForestRegressor(trees=100), x, y, x_test) - y_test) ** 2
    )
    mllib_mse = np.mean(
        (predict_with_mllib(spark, ForestRegressor(trees=100), x, y, x_test) - y_test)
        ** 2
    )
    assert local_mse == pytest.approx(mllib_mse, rel=0.15)
    assert local_mse < y_test.var() / 2


@pytest.mark.parametrize("size", [1, 25, 12_000])
def test_pooled_boosting_on_packed_rows_matches_mllib(spark, monkeypatch, size):
    model = BoostingRegressor(trees=3)
    rng = np.random.default_rng(6)
    x = np.column_stack(
        [rng.integers(0, 12, size + 200), rng.normal(size=(size + 200, 2))]
    )
    y = np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(size=len(x))
    rows = np.column_stack([x, y]).tolist()
    train_df, test_df = (
        spark.createDataFrame(split, [*"abc", "label"])
        for split in (rows[:size], rows[size:])
    )
    assembler = VectorAssembler(inputCols=[*"abc"], outputCol="features")
    fitted_model = mllib_estimator(model).fit(
        assembler.transform(train_df.repartition(1).sortWithinPartitions(*"abc"))
    )
    expected = [
        row.prediction
        for row in fitted_model.transform(assembler.transform(test_df)).collect()
    ]
    monkeypatch.delattr("hazecast.models.pooled.mllib_estimator")
    scored_df = fit_pooled_model(train_df, size, [*"abc"], model).transform(test_df)
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-9
    )
