"""Jobs that fit the county pollutant models once and use the stored models to score weather scenarios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    FULL_HISTORY,
    POLLUTANT_FEATURES,
    WEATHER_FEATURES,
    Years,
    series_month_key,
)
from hazecast.jobs.features import build_features
from hazecast.models.regressors import BoostingRegressor
from hazecast.models.stored import fit_models, predict_from_stored_model
from hazecast.operators.forecasts import align_weather, fill_missing
from hazecast.operators.monthly import training_months
from hazecast.sources.inputs import Feeds, Folders, Inputs
from hazecast.storage.files import Files
from hazecast.storage.scratch import create_scratch_folder

WARMING_OFFSETS_F = (0, 2, 4)


def county_model_training(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    pollutants: Feeds = None,
    years: Years = FULL_HISTORY,
) -> DataFrame:
    """Fit a boosted model per pollutant and county. If `output` is set, write the models as a Parquet table."""
    training_df = training_months(
        build_features(Inputs(spark, folder, COUNTY), pollutants, years), COUNTY
    )
    models_df = fit_models(training_df, COUNTY, POLLUTANT_FEATURES, BoostingRegressor())
    if output is None:
        return models_df
    models_df.write.parquet(output)
    return _load_models(spark, output)


def warming_scenario_forecast(
    spark: SparkSession,
    folder: Folders,
    *,
    models: str | None = None,
    warmings: Sequence[int] = WARMING_OFFSETS_F,
    weather_forecasts: str | None = None,
) -> DataFrame:
    """Forecast the change in county pollutant levels for each temperature offset in `warmings` (degrees Fahrenheit).

    `models` is the output path of `county_model_training`; if set, no daily data is read and training is skipped.
    Trees do not extrapolate, so warming beyond a series' hottest training month has no further effect.
    """
    if models is None:
        models = f"{create_scratch_folder(spark, 'models')}/counties"
        county_model_training(spark, folder, models)
    weather_df = Inputs(spark, folder, COUNTY).weather_forecasts(weather_forecasts)
    aligned_df = align_weather(
        weather_df.limit(0), weather_df, COUNTY, fill=None
    ).filter("am_temp IS NOT NULL")
    scoring_df = _load_models(spark, models).join(
        fill_missing(aligned_df, WEATHER_FEATURES), list(COUNTY)
    )
    prediction = predict_from_stored_model(F.array(*POLLUTANT_FEATURES))
    scenarios_df = (
        scoring_df.withColumn("unwarmed", prediction)
        .withColumn("warming", F.explode(F.lit(sorted(set(warmings)))))
        .withColumn("am_temp", F.expr("am_temp + warming"))
        .withColumn("predicted", prediction)
    )
    return scenarios_df.selectExpr(
        *series_month_key(COUNTY),
        "warming",
        "training_months",
        "am_temp",
        "predicted",
        "predicted - unwarmed AS diff",
    )


def _load_models(spark: SparkSession, path: str) -> DataFrame:
    if not Files(spark).exists(f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished table of models")
    return spark.read.parquet(path)
