"""Pollutant levels adjusted for the effect of weather anomalies."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import WEATHER_FEATURES, Keys, series_key, series_month_key
from hazecast.functions.numeric import TOLERANCE, finite_or_null
from hazecast.models.grouped import fit_series, pack_series
from hazecast.models.panels import Panel
from hazecast.storage.scratch import materialize

MIN_MONTHS = 36


def compute_weather_adjusted_levels(
    training_df: DataFrame, keys: Keys, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Compute `months`, `raw_level` (the mean label) and `adjusted_level` per series and year.

    Labels are fitted by least squares on an intercept per calendar month, the year and the weather. This gives
    the same weather coefficients as a fit on columns demeaned by calendar month (Frisch and
    Waugh, 1933). The adjusted level is null if the series is too short or its coefficients are not unique.
    """
    series_cols = series_key(keys)
    feature_cols = [*WEATHER_FEATURES, "trend"]
    month_window = Window.partitionBy(*series_cols, "month")
    monthly_df = training_df.withColumns(
        {"trend": F.col("year").cast("double"), "level": F.col("label")}
    )
    anomalies = (
        (F.col(name) - F.avg(name).over(month_window)).alias(name)
        for name in (*feature_cols, "label")
    )
    monthly_df = materialize(
        monthly_df.select(*series_month_key(keys), "level", *anomalies)
    )

    def fit_coefficients(panel: Panel) -> np.ndarray:
        coefficients = np.full((len(panel.seeds), len(feature_cols)), np.nan)
        for series_index, (train_rows, _) in enumerate(panel.each_series()):
            x_train = panel.features[train_rows]
            ranges = np.ptp(panel.features[train_rows], axis=0)
            if (
                len(x_train) >= min_months
                and (ranges >= TOLERANCE).all()
                and np.isfinite(ranges).all()
            ):
                solution, _, rank, _ = np.linalg.lstsq(
                    x_train / ranges, panel.labels[train_rows], rcond=TOLERANCE
                )
                coefficients[series_index] = (
                    solution / ranges if rank == len(feature_cols) else np.nan
                )
        return coefficients

    fitted_df = fit_series(
        pack_series(monthly_df, keys, feature_cols),
        keys,
        feature_cols,
        fit_coefficients,
    ).select(*series_cols, "results")
    weather_effect_sql = " + ".join(
        f"results[{i}] * {name}" for i, name in enumerate(WEATHER_FEATURES)
    )
    grouped_by_year = monthly_df.join(fitted_df, series_cols).groupBy(
        *series_cols, "year"
    )
    levels_df = grouped_by_year.agg(
        F.expr("count(*) AS months"),
        F.expr("avg(level) AS raw_level"),
        F.expr(f"avg(level) - avg({weather_effect_sql}) AS adjusted_level"),
    )
    return levels_df.withColumn("adjusted_level", finite_or_null("adjusted_level"))
