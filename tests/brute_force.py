"""Naive reference implementations of the parsers and models, used to verify the production code."""

import math
import re
from datetime import date

import numpy as np
import pandas as pd

from hazecast.catalog import WEATHER_COLUMNS, WEATHER_FEATURES, Keys
from tests.compare import select


def code(text: str | None) -> int | None:
    return int(text) if re.fullmatch(" *[0-9]{1,9} *", text or "") else None


def day(text: str | None) -> date | None:
    date_match = re.fullmatch(" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *", text or "")
    try:
        return date_match and date(*map(int, date_match.groups()))
    except ValueError:
        return None


def number(text: str | None) -> float | None:
    is_decimal = re.fullmatch(
        r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *", text or ""
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def least_squares(x, y, wanted) -> np.ndarray:
    x, y, wanted = (np.asarray(values, dtype=float) for values in (x, y, wanted))
    scale = np.where(np.ptp(x, axis=0) < 1e-9, np.inf, x.std(axis=0))
    weights = np.linalg.pinv((x - x.mean(axis=0)) / scale, rcond=1e-10) @ (y - y.mean())
    return y.mean() + (wanted - x.mean(axis=0)) / scale @ weights


def tree(x, y, wanted, depth=5, thresholds=None) -> np.ndarray:
    """Predict `wanted` with a regression tree that tries every midpoint; exact for features with at most 32 values."""
    x, y, wanted = (np.asarray(values, dtype=float) for values in (x, y, wanted))
    if thresholds is None:
        values = [np.unique(column) for column in x.T]
        thresholds = [
            (feature, threshold)
            for feature, distinct in enumerate(values)
            for threshold in (distinct[1:] + distinct[:-1]) / 2
        ]
    best_split, best_gain = None, 1e-24 * len(y) * y.mean() ** 2
    for feature, threshold in thresholds if depth else ():
        left = x[:, feature] <= threshold
        if left.any() and not left.all():
            gain = (
                left.sum()
                * (~left).sum()
                / len(y)
                * (y[left].mean() - y[~left].mean()) ** 2
            )
            if gain > best_gain * (1 + 1e-9):
                best_split, best_gain = (feature, threshold), gain
    predictions = np.full(len(wanted), y.mean())
    if best_split:
        left, scoring_left = (
            rows[:, best_split[0]] <= best_split[1] for rows in (x, wanted)
        )
        for train_mask, scoring_mask in ((left, scoring_left), (~left, ~scoring_left)):
            predictions[scoring_mask] = tree(
                x[train_mask],
                y[train_mask],
                wanted[scoring_mask],
                depth - 1,
                thresholds,
            )
    return predictions


def boosting(x, y, wanted, trees=20, depth=5, step=0.1) -> np.ndarray:
    rows = np.vstack([x, wanted])
    predictions = tree(x, y, rows, depth)
    for _ in range(trees - 1):
        predictions += step * tree(
            x, 2 * (np.asarray(y) - predictions[: len(y)]), rows, depth
        )
    return predictions[len(y) :]


def level_name(keys: Keys) -> str:
    return keys[-1].removesuffix("_code")


def compute_monthly_labels(
    folder: str, keys: Keys, table: str, first_year: int, last_year: int
) -> pd.DataFrame:
    """Return the non-null monthly means of the `weather` or `pollutant` readings."""
    return select(
        folder,
        f"""SELECT parameter, {", ".join(keys)}, year, month, avg(level) AS label FROM {level_name(keys)}_{table}
            WHERE year BETWEEN {first_year} AND {last_year} GROUP BY ALL HAVING label IS NOT NULL ORDER BY ALL""",
    )


def build_pollutant_training_rows(
    folder: str, keys: Keys, first_year: int = 1998
) -> pd.DataFrame:
    monthly_df = select(
        folder,
        f"FROM {level_name(keys)}_feature_months WHERE year BETWEEN {first_year} AND 2017 ORDER BY ALL",
    )
    return monthly_df.rename(columns={"max_value": "label"}).dropna(
        subset=["label", *WEATHER_FEATURES]
    )


def grid(folder: str, keys: Keys) -> pd.DataFrame:
    return select(folder, f"FROM {level_name(keys)}_grid_months")


def build_scoring_rows(
    folder: str, keys: Keys, weather_df: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Join the grid with weather forecasts, read from the forecast log if none are provided."""
    if weather_df is None:
        weather_df = select(folder, f"FROM {level_name(keys)}_holding")
    scoring_df = grid(folder, keys)
    for feed, column in WEATHER_COLUMNS.items():
        feed_df = weather_df.loc[
            weather_df.parameter == feed, [*keys, "year", "month", "predicted"]
        ]
        scoring_df = scoring_df.merge(
            feed_df.rename(columns={"predicted": column}), how="outer"
        )
    return scoring_df.fillna(0)


def forecast(
    training_df: pd.DataFrame,
    scoring_df: pd.DataFrame,
    keys: Keys,
    features: Keys,
    model,
) -> pd.DataFrame:
    """Sequentially fit and score one model per parameter and region."""
    forecasts = []
    for (parameter, *region), series_df in training_df.groupby(["parameter", *keys]):
        region_df = scoring_df[(scoring_df[list(keys)] == region).all(axis=1)]
        predicted = model(
            series_df[list(features)], series_df.label, region_df[list(features)]
        )
        forecasts.append(
            region_df.assign(
                parameter=parameter, training_months=len(series_df), predicted=predicted
            )
        )
    return pd.concat(forecasts)[
        ["parameter", *keys, "year", "month", "training_months", "predicted"]
    ]
