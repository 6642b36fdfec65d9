"""Air quality index (AQI) expressions. The overall AQI is the maximum of piecewise-linear pollutant sub-indices."""

from collections import defaultdict
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI lower bound of each band, and the corresponding concentration breakpoints for each pollutant.
INDEX_LEVELS = (0, 51, 101, 151, 201, 301, 401, 500)
BREAKPOINTS = {
    "44201": (0, 0.055, 0.071, 0.086, 0.106, 0.201),
    "42401": (0, 36, 76, 186, 305, 605, 805, 1005),
    "42101": (0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5, 50.5),
    "42602": (0, 54, 101, 361, 650, 1250, 1650, 2050),
    "88502": (0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5),
    "88101": (0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5, 500.5),
}

# Health bands, in the order of INDEX_LEVELS; the last has no upper bound.
BANDS = ("good", "moderate", "sensitive", "unhealthy", "very_unhealthy", "hazardous")
ALERT_LEVEL = 101


def _sub_index_sql(value_col: str, breakpoints: tuple[float, ...]) -> str:
    knots = list(zip(breakpoints, INDEX_LEVELS))
    segments = " ".join(
        f"WHEN {value_col} < {high}D THEN ({value_col} - {low}D) * {(aqi_high - aqi_low) / (high - low)!r}D + {aqi_low}"
        for (low, aqi_low), (high, aqi_high) in pairwise(knots)
    )
    cap = knots[-1][1] - 1
    return f"CASE WHEN {value_col} <= 0 THEN 0D {segments} WHEN {value_col} <= double('inf') THEN {cap}D END"


def sub_index(value_col: str, pollutant: str) -> Column:
    """Compute a pollutant's unrounded AQI sub-index from its concentration.

    Negative concentrations return 0; null and NaN return null. At or above the last breakpoint, the result
    is that breakpoint's level minus one, so the curve drops by one at its end.
    """
    return F.expr(_sub_index_sql(value_col, BREAKPOINTS[pollutant]))


def parameter_sub_index(value_col: str) -> Column:
    """Compute `sub_index` for the pollutant in each row's `parameter` column, or null for any other feed.

    Pollutants with identical breakpoints share a CASE branch, keeping the generated code small enough to compile.
    """
    conditions_by_scale = defaultdict(list)
    for pollutant, breakpoints in BREAKPOINTS.items():
        conditions_by_scale[breakpoints].append(f"parameter = '{pollutant}'")
    branches = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN {_sub_index_sql(value_col, scale)}"
        for scale, conditions in conditions_by_scale.items()
    )
    return F.expr(f"CASE {branches} END")


def reaches_level(value_col: str, level: int) -> Column:
    """Check whether a concentration is at or above the `level` breakpoint for the row's `parameter`."""
    if level not in INDEX_LEVELS:
        raise ValueError(f"level must be one of {INDEX_LEVELS}, not {level}")
    idx = INDEX_LEVELS.index(level)
    branches = " ".join(
        f"WHEN '{pollutant}' THEN {scale[idx]}D"
        for pollutant, scale in BREAKPOINTS.items()
        if idx < len(scale)
    )
    return F.expr(f"{value_col} >= CASE parameter {branches} END")


def index_band(aqi_col: str) -> Column:
    """Map an AQI value to its health band name."""
    branches = " ".join(
        f"WHEN {aqi_col} < {limit} THEN '{band}'"
        for band, limit in zip(BANDS[:-1], INDEX_LEVELS[1:])
    )
    return F.expr(f"CASE {branches} WHEN {aqi_col} IS NOT NULL THEN '{BANDS[-1]}' END")
