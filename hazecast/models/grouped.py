"""Fit one model per series, for all series in a single Spark job.

Each series is packed into one row with an array of its months. This is safe at any scale, because a series
has at most twelve rows per year regardless of the number of source readings. Packed rows are distributed
across the cluster and passed to NumPy through Arrow, one block of series at a time.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hazecast.catalog import CALENDAR_FEATURES, Keys, series_key
from hazecast.models import panels, regressors
from hazecast.models.calendar_trend import forecast_calendar_trend
from hazecast.models.panels import Fit, Panel, fit_batches
from hazecast.models.regressors import LinearRegressor, Regressor
from hazecast.session import get_task_count
from hazecast.sources.schemas import DOUBLE, LONG, struct

# Pickle these modules by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(panels)
cloudpickle.register_pickle_by_value(regressors)


def repartition_for_fitting(df: DataFrame, keys: Keys) -> DataFrame:
    """Hash-partition across all cores. The partitions are small but costly to fit, so Spark must not coalesce them."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


def pack_months(features: Keys, label: str, is_training: str) -> Column:
    """Aggregate a series' rows into a `months` array. `label` and `is_training` are SQL expressions."""
    fields = ", ".join(dict.fromkeys(["year", "month", *features]))
    month_struct = (
        f"struct({fields}, double({label}) AS label, {is_training} AS is_training)"
    )
    return F.expr(f"collect_list({month_struct}) AS months")


def pack_series(
    df: DataFrame, keys: Keys, features: Keys, is_training: str = "true"
) -> DataFrame:
    """Return one row per series, with its labelled rows collected into `months`."""
    series_cols = series_key(keys)
    return (
        repartition_for_fitting(df, series_cols)
        .groupBy(*series_cols)
        .agg(pack_months(features, "label", is_training))
    )


def pack_for_forecast(
    training_df: DataFrame, scoring_df: DataFrame, keys: Keys, features: Keys
) -> DataFrame:
    """Pack each series' training months, then its region's scoring months, into one row. Drop series missing either."""
    packed_training_df = pack_series(training_df, keys, features)
    packed_scoring_df = scoring_df.groupBy(*keys).agg(
        pack_months(features, "NULL", "false")
    )
    joined_df = packed_training_df.join(
        packed_scoring_df.withColumnRenamed("months", "wanted"), list(keys)
    )
    return repartition_for_fitting(
        joined_df.selectExpr(*series_key(keys), "concat(months, wanted) AS months"),
        series_key(keys),
    )


def fit_series(packed_df: DataFrame, keys: Keys, features: Keys, fit: Fit) -> DataFrame:
    """Apply `fit` to packed series. Each series' random seed depends only on its key.

    Replaces `months` with `training_months` (a count), `other_months` (non-training months in chronological
    order) and the `results` array, which is null if the series has no training data. The optional `choice`
    column is passed to `fit` as `Panel.choices`.
    """
    passthrough_fields = [
        field for field in packed_df.schema if field.name not in ("months", "choice")
    ]
    result_fields = struct(
        training_months=LONG,
        other_months=packed_df.schema["months"].dataType,
        results=ArrayType(DOUBLE),
    )
    input_df = packed_df.selectExpr(
        *(field.name for field in passthrough_fields),
        "months",
        f"xxhash64({', '.join(series_key(keys))}) AS seed",
        "choice" if "choice" in packed_df.columns else "0 AS choice",
    )
    return input_df.mapInArrow(
        partial(fit_batches, features=features, fit=fit),
        StructType([*passthrough_fields, *result_fields]),
    )


def predict_series(
    packed_df: DataFrame, keys: Keys, features: Keys, model: Regressor
) -> DataFrame:
    """Return one row per non-training month, with its features, `training_months` and `predicted`."""
    fitted_df = fit_series(
        packed_df,
        keys,
        features,
        lambda panel: model.predict(panel)[~panel.is_training],
    )
    exploded_df = fitted_df.selectExpr(
        "* EXCEPT (other_months, results)",
        "explode(arrays_zip(other_months, results)) AS scored",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (training_months, scored)",
        "scored.other_months.* EXCEPT (label, is_training)",
        "training_months",
        "scored.results AS predicted",
    )


def score_series(
    packed_df: DataFrame, keys: Keys, features: Keys, models: Mapping[str, Regressor]
) -> DataFrame:
    """Return `training_months`, `test_months` and each model's sum of squared test errors per packed row."""

    def compute_test_errors(panel: Panel) -> np.ndarray:
        return np.column_stack(
            [panel.test_error(model.predict(panel)) for model in models.values()]
        )

    return fit_series(packed_df, keys, features, compute_test_errors).selectExpr(
        "* EXCEPT (other_months, results)",
        "bigint(size(other_months)) AS test_months",
        *(f"results[{idx}] AS {name}" for idx, name in enumerate(models)),
    )


def forecast(
    training_df: DataFrame,
    scoring_df: DataFrame,
    keys: Keys,
    features: Keys,
    model: Regressor,
) -> DataFrame:
    """Fit one model per series in `training_df` and score the rows of `scoring_df` in the same region.

    `training_df` must have a non-null `label` and the features per series and month. The result contains the
    series key, the scored month and its features, `training_months` and `predicted`.
    """
    if isinstance(model, LinearRegressor) and tuple(features) == CALENDAR_FEATURES:
        return forecast_calendar_trend(training_df, scoring_df, keys)
    packed_df = pack_for_forecast(training_df, scoring_df, keys, features)
    return predict_series(packed_df, keys, features, model)
