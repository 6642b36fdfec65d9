"""Model reports: evaluation metrics, model selection and feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import (
    CALENDAR_FEATURES,
    COUNTY,
    FORECAST_YEAR,
    FULL_HISTORY,
    POLLUTANT_FEATURES,
    POLLUTANTS,
    RECENT_HISTORY,
    STATE,
    WEATHER_FEATURES,
    WEATHER_FEEDS,
    Keys,
    Years,
    series_key,
    series_month_key,
)
from hazecast.functions.dates import year_month
from hazecast.functions.numeric import all_finite
from hazecast.jobs.features import build_features
from hazecast.models import boosting_insight, selection
from hazecast.models.accuracy import (
    correlations,
    index_skill,
    match_observations,
    score_errors,
    select_model,
)
from hazecast.models.calendar_trend import backtest_calendar_trend
from hazecast.models.drift import feature_drift
from hazecast.models.pooled import forecast_pooled
from hazecast.models.regressors import DEFAULT_MODEL, MODELS, BoostingRegressor
from hazecast.models.tuning import SearchSpace, search_hyperparameters
from hazecast.operators.forecasts import align_weather, clean_grid
from hazecast.operators.monthly import compute_non_null_monthly_mean, training_months
from hazecast.operators.readings import filter_years, union_feeds
from hazecast.plans.forecasting import ChainSettings, forecast_pollutants_from_readings
from hazecast.reports.levels import site_day_features
from hazecast.sources.inputs import Folders, Inputs
from hazecast.storage.scratch import materialize


def holdout_split(
    spark: SparkSession,
    folder: Folders,
    *,
    test_share: float = selection.TEST_FRACTION,
    seed: int = selection.SPLIT_SEED,
) -> DataFrame:
    """Split each county pollutant series into training and test months using a seeded random split."""
    split_df = selection.with_train_test_split(
        _load_training_rows(spark, folder, COUNTY), COUNTY, test_share, seed
    )
    return split_df.selectExpr(*series_month_key(COUNTY), "label", "subset")


def holdout_model_scores(
    spark: SparkSession,
    folder: Folders,
    *,
    test_share: float = selection.TEST_FRACTION,
    seed: int = selection.SPLIT_SEED,
) -> DataFrame:
    """Evaluate four regressors and a mean baseline on the holdout set of each county pollutant series."""
    split_df = selection.with_train_test_split(
        _load_training_rows(spark, folder, COUNTY), COUNTY, test_share, seed
    )
    return selection.compute_holdout_scores(split_df, COUNTY, POLLUTANT_FEATURES)


def cross_validation_scores(
    spark: SparkSession, folder: Folders, *, folds: int = selection.NUM_FOLDS
) -> DataFrame:
    """Cross-validate four regressors on each state pollutant series, with folds grouped by year."""
    return selection.cross_validate(
        _load_training_rows(spark, folder, STATE), STATE, POLLUTANT_FEATURES, folds
    )


def boosting_settings_search(
    spark: SparkSession,
    folder: Folders,
    *,
    depths: Sequence[int] = SearchSpace.depths,
    steps: Sequence[float] = SearchSpace.steps,
    tree_counts: Sequence[int] = SearchSpace.tree_counts,
    folds: int = selection.NUM_FOLDS,
) -> DataFrame:
    """Cross-validate depth, tree count and step size for each state's boosted pollutant models; rank 1 is best."""
    training_df = _load_training_rows(spark, folder, STATE)
    return search_hyperparameters(
        training_df,
        STATE,
        POLLUTANT_FEATURES,
        SearchSpace(depths, steps, tree_counts, folds),
    ).drop("choice")


def boosting_error_curve(
    spark: SparkSession, folder: Folders, *, years: Years = RECENT_HISTORY
) -> DataFrame:
    """Compute the training error per boosting iteration for each state's weather models."""
    labels_df = compute_non_null_monthly_mean(
        Inputs(spark, folder, STATE).weather(years=years),
        STATE,
        "arithmetic_mean",
        "label",
    )
    return boosting_insight.error_curve(
        labels_df, STATE, CALENDAR_FEATURES, BoostingRegressor()
    )


def feature_importance(spark: SparkSession, folder: Folders) -> DataFrame:
    """Compute the importance of the six features in each county's boosted pollutant models."""
    return boosting_insight.importances(
        _load_training_rows(spark, folder, COUNTY),
        COUNTY,
        POLLUTANT_FEATURES,
        BoostingRegressor(),
    )


def feature_correlation(spark: SparkSession, folder: Folders) -> DataFrame:
    """Correlate each county's monthly pollutant level with each of the six model features."""
    return correlations(
        _load_training_rows(spark, folder, COUNTY), COUNTY, POLLUTANT_FEATURES
    )


def rolling_backtest(
    spark: SparkSession, folder: Folders, *, history_years: int = 5
) -> DataFrame:
    """Backtest the linear county weather model against a seasonal mean baseline for every past year."""
    labels_df = compute_non_null_monthly_mean(
        Inputs(spark, folder, COUNTY).weather(), COUNTY, "arithmetic_mean", "label"
    )
    return backtest_calendar_trend(labels_df, COUNTY, history_years)


def pooled_daily_model(
    spark: SparkSession,
    folder: Folders,
    *,
    years: Years = FULL_HISTORY,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Train one pooled model per pollutant on all sites' daily rows in `years`, and score the following year."""
    first_year, last_year = years
    daily_df = site_day_features(
        spark, folder, years=(first_year, last_year + 1)
    ).filter(all_finite("max_value", *WEATHER_FEATURES))
    key_columns = ["parameter", "site_id", "date_local"]
    labeled_df = daily_df.withColumns(year_month("date_local")).selectExpr(
        *key_columns,
        *POLLUTANT_FEATURES,
        "max_value AS label",
        f"year <= {last_year:d} AS is_training",
    )
    predictions_df = forecast_pooled(labeled_df, POLLUTANT_FEATURES, MODELS[model])
    return predictions_df.selectExpr(
        *key_columns, "label AS observed", "training_rows", "predicted"
    )


def forecast_accuracy(spark: SparkSession, folder: Folders) -> DataFrame:
    """Evaluate the logged county forecasts against observations, per feed, model and state."""
    return score_errors(
        _score_logged_forecasts(spark, folder), ["parameter", "model_name", *STATE]
    )


def best_stored_model(spark: SparkSession, folder: Folders) -> DataFrame:
    """Select the model with the most accurate logged forecasts for each county series."""
    scores_df = score_errors(
        _score_logged_forecasts(spark, folder), [*series_key(COUNTY), "model_name"]
    )
    return select_model(scores_df, series_key(COUNTY))


def aqi_forecast_skill(
    spark: SparkSession,
    folder: Folders,
    *,
    forecast_year: int = FORECAST_YEAR,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Backtest the full state pipeline on a past year, comparing forecast AQI with observed AQI.

    The forecast uses only earlier years. The baseline is persistence: the AQI for the same month of the previous year.
    """
    inputs = Inputs(spark, folder, STATE)
    settings = ChainSettings(MODELS[model]).shifted(forecast_year - FORECAST_YEAR)
    readings_df = inputs.pollutants(POLLUTANTS, (forecast_year - 1, forecast_year))
    observed_df = materialize(
        compute_non_null_monthly_mean(readings_df, STATE, "max_value", "label")
    )
    grid_df = clean_grid(
        filter_years(observed_df, (forecast_year, forecast_year)), STATE
    )
    pollutants_df = inputs.pollutants(POLLUTANTS, settings.pollutant_years)
    forecast_df = forecast_pollutants_from_readings(
        pollutants_df,
        inputs.weather(WEATHER_FEEDS, settings.all_years),
        grid_df,
        STATE,
        settings,
    )
    return index_skill(forecast_df, observed_df, STATE)


def scoring_weather_drift(
    spark: SparkSession, folder: Folders, *, weather_forecasts: str | None = None
) -> DataFrame:
    """Report where stored weather forecasts drift from the range or seasonality of each county's training data."""
    inputs = Inputs(spark, folder, COUNTY)
    scoring_df = align_weather(
        inputs.grid(), inputs.weather_forecasts(weather_forecasts), COUNTY, fill=None
    )
    return feature_drift(
        _load_training_rows(spark, folder, COUNTY), scoring_df, COUNTY, WEATHER_FEATURES
    )


def _load_training_rows(spark: SparkSession, folder: Folders, keys: Keys) -> DataFrame:
    return training_months(build_features(Inputs(spark, folder, keys)), keys)


def _score_logged_forecasts(spark: SparkSession, folder: Folders) -> DataFrame:
    """Join logged forecasts to observations. The log spans few years, so its range is collected first to limit the scan."""
    inputs = Inputs(spark, folder, COUNTY)
    log_df = inputs.outlook_log()
    first_year, last_year = (
        log_df.filter("year BETWEEN 1 AND 9999")
        .selectExpr("min(year)", "max(year)")
        .first()
    )
    years = None if first_year is None else (first_year, last_year)
    readings_df = union_feeds(
        inputs.pollutants(years=years), inputs.weather(years=years), COUNTY
    )
    return match_observations(
        log_df,
        compute_non_null_monthly_mean(readings_df, COUNTY, "value", "label"),
        COUNTY,
    )
