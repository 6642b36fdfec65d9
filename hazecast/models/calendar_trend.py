"""Least squares of a label on month and year, in closed form from built-in aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key, series_month_key
from hazecast.functions.numeric import TOLERANCE

_MOMENTS = {
    "training_months": "count(label)",
    "mean_label": "avg(label)",
    "mean_month": "avg(month)",
    "mean_year": "avg(year)",
    "var_month": "var_pop(month)",
    "var_year": "var_pop(year)",
    "cov_features": "covar_pop(month, year)",
    "cov_month": "covar_pop(month, label)",
    "cov_year": "covar_pop(year, label)",
}


def _coefficient_sql(feature: str, other: str) -> str:
    """One feature's weight: 0 if it is constant, and half the effect if the two move in step."""
    determinant = "(var_month * var_year - cov_features * cov_features)"
    return f"""
        CASE
            WHEN var_{feature} < {TOLERANCE} THEN 0D
            WHEN var_{other} < {TOLERANCE} THEN cov_{feature} / var_{feature}
            WHEN {determinant} < {TOLERANCE} * var_month * var_year THEN cov_{feature} / var_{feature} / 2
            ELSE (cov_{feature} * var_{other} - cov_{other} * cov_features) / {determinant}
        END
    """


def _fitted_value() -> Column:
    month_effect = f"{_coefficient_sql('month', 'year')} * (month - mean_month)"
    year_effect = f"{_coefficient_sql('year', 'month')} * (year - mean_year)"
    return F.expr(f"mean_label + {month_effect} + {year_effect}")


def forecast_calendar_trend(
    training: DataFrame, grid: DataFrame, keys: Keys
) -> DataFrame:
    """Fit each series' `label`, and give its `predicted` value for every grid row of its region."""
    fits = training.groupBy(*series_key(keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in _MOMENTS.items())
    )
    scored = fits.join(grid, list(keys)).withColumn("predicted", _fitted_value())
    return scored.selectExpr(*series_month_key(keys), "training_months", "predicted")


def backtest_calendar_trend(
    labels: DataFrame, keys: Keys, history_years: int
) -> DataFrame:
    """Per series and year: the errors of the linear fit and of a seasonal mean, both made from the years before.

    Every year's fit is a sliding window over the series, so all replays together take one shuffle.
    """
    series = series_key(keys)
    history = (
        Window.partitionBy(*series).orderBy("year").rangeBetween(-history_years, -1)
    )
    same_month = (
        Window.partitionBy(*series, "month")
        .orderBy("year")
        .rangeBetween(-history_years, -1)
    )
    months = (
        labels.withColumns(
            {name: F.expr(sql).over(history) for name, sql in _MOMENTS.items()}
        )
        .withColumn(
            "seasonal", F.coalesce(F.avg("label").over(same_month), "mean_label")
        )
        .filter("training_months > 0")
        .withColumn("linear", _fitted_value())
    )
    return months.groupBy(*series, "year", "training_months").agg(
        F.expr("count(*) AS test_months"),
        *(
            F.expr(f"avg(pow({model} - label, 2)) AS mse_{model}")
            for model in ("linear", "seasonal")
        ),
    )
