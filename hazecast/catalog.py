"""Feed definitions, region keys and default date ranges shared by all jobs."""

from collections.abc import Sequence

Keys = Sequence[str]
Years = tuple[int, int]

# Pollutant codes: ozone, SO2, CO, NO2 and the two PM2.5 feeds, in the column order of wide tables.
POLLUTANTS = ("44201", "42401", "42101", "42602", "88502", "88101")
POLLUTANT_MEASURES = (
    "observation_count",
    "observation_percent",
    "max_value",
    "max_hour",
    "arithmetic_mean",
)
FORECAST_COLUMNS = {code: f"max_value_pred_{code}" for code in POLLUTANTS}
INDEX_COLUMNS = {code: f"aqi_{code}" for code in POLLUTANTS}

# Weather feeds, with the wide-table column name and expected quantity for each.
WEATHER_FEEDS = ("WIND", "TEMP", "RH_DP", "PRESS")
WEATHER_COLUMNS = {
    "WIND": "am_wind",
    "TEMP": "am_temp",
    "RH_DP": "am_rh",
    "PRESS": "am_press",
}
WEATHER_QUANTITIES = {
    "WIND": "wind speed",
    "TEMP": "temperature",
    "RH_DP": "relative humidity",
    "PRESS": "pressure",
}

# Model features. Order matters: ties between tree splits are broken in favour of the earlier feature.
CALENDAR_FEATURES = ("month", "year")
WEATHER_FEATURES = ("am_temp", "am_press", "am_wind", "am_rh")
POLLUTANT_FEATURES = (*CALENDAR_FEATURES, *WEATHER_FEATURES)

# Key columns per region level. County codes are only unique within a state, so counties use a composite key.
STATE = ("state_code",)
COUNTY = ("state_code", "county_code")

# Job defaults. Year ranges are inclusive.
DEFAULT_STATE = 6
FULL_HISTORY = (1998, 2017)
RECENT_HISTORY = (2013, 2017)
BASELINE_YEAR = 2016
FORECAST_YEAR = 2018
DELIVERY_CUTOFF = "2018-01-01"
OUTLOOK_CUTOFF = "2017-12-18"


def month_key(keys: Keys) -> list[str]:
    """Return the key columns for a region and month."""
    return [*keys, "year", "month"]


def series_key(keys: Keys) -> list[str]:
    """Return the key columns for a time series (one feed in one region)."""
    return ["parameter", *keys]


def series_month_key(keys: Keys) -> list[str]:
    """Return the key columns for one month of a time series."""
    return month_key(series_key(keys))
