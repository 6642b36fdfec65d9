"""Explicit schemas for the input and stage tables, to avoid schema inference on read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazecast.catalog import (
    FORECAST_COLUMNS,
    INDEX_COLUMNS,
    POLLUTANT_MEASURES,
    WEATHER_COLUMNS,
    WEATHER_FEATURES,
    Keys,
    month_key,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(data_type: DataType, names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to `data_type`, for unpacking into `struct`."""
    return dict.fromkeys(names, data_type)


# The daily tables store CSV fields as strings; `operators.readings` casts them.
DAILY_POLLUTANT = struct(
    parameter=TEXT,
    state_code=TEXT,
    county_code=TEXT,
    site_id=LONG,
    poc=INT,
    date_local=TEXT,
    **columns_of_type(TEXT, POLLUTANT_MEASURES),
    site_name=TEXT,
    received_at=TIMESTAMP,
)
DAILY_WEATHER = struct(
    parameter=TEXT,
    state_code=TEXT,
    county_code=TEXT,
    site_id=LONG,
    date_local=TEXT,
    quantity=TEXT,
    arithmetic_mean=TEXT,
    received_at=TIMESTAMP,
)
DAILY_AQI = struct(state_code=TEXT, county_code=TEXT, date_local=TEXT, aqi=TEXT)
FEED_LINES = struct(file_path=TEXT, line_no=LONG, line_text=TEXT)

# Matches a daily file name, capturing the feed and year.
DAILY_FILE_PATTERN = r"daily_([^/]+)_([0-9]{4})\.csv"

# Column name to CSV header mappings for the pollutant and weather files, and for the published AQI files.
CSV_HEADERS = {
    "state_code": "State Code",
    "county_code": "County Code",
    "site_id": "Site Num",
    "poc": "POC",
    "date_local": "Date Local",
    "quantity": "Parameter Name",
    "observation_count": "Observation Count",
    "observation_percent": "Observation Percent",
    "max_value": "1st Max Value",
    "max_hour": "1st Max Hour",
    "arithmetic_mean": "Arithmetic Mean",
    "site_name": "Local Site Name",
}
AQI_CSV_HEADERS = {
    "state_code": "State Code",
    "county_code": "County Code",
    "date_local": "Date",
    "aqi": "AQI",
}


def grid(keys: Keys) -> StructType:
    """Return the schema for the region-months to forecast, in grid file column order."""
    return struct(**columns_of_type(INT, keys), month=INT, year=INT)


def outlook_log(keys: Keys) -> StructType:
    """Return the schema for the monthly forecast log, which may contain multiple writes per key."""
    return struct(
        write_id=LONG,
        parameter=TEXT,
        **columns_of_type(INT, keys),
        month=INT,
        year=INT,
        predicted=DOUBLE,
        model_name=TEXT,
        issued_at=TIMESTAMP,
    )


def region_month_schema(keys: Keys, **values: DataType) -> StructType:
    """Build a schema of region and month keys followed by the given value columns."""
    return struct(**columns_of_type(INT, month_key(keys)), **values)


def series_month_schema(keys: Keys, **values: DataType) -> StructType:
    """Build a schema of feed, region and month keys followed by the given value columns."""
    return struct(parameter=TEXT, **columns_of_type(INT, month_key(keys)), **values)


def monthly_weather(keys: Keys) -> StructType:
    """Return the schema for monthly means per weather series."""
    return series_month_schema(keys, arithmetic_mean=DOUBLE)


def features(keys: Keys) -> StructType:
    """Return the schema for monthly pollutant means joined with monthly weather."""
    return series_month_schema(
        keys,
        **columns_of_type(DOUBLE, [*POLLUTANT_MEASURES, *WEATHER_COLUMNS.values()]),
    )


def weather_forecast(keys: Keys) -> StructType:
    """Return the schema for monthly forecasts per weather series."""
    return series_month_schema(keys, training_months=LONG, predicted=DOUBLE)


def pollutant_forecast_schema(keys: Keys) -> StructType:
    """Return the schema for monthly forecasts per pollutant series, with the weather features used for scoring."""
    return series_month_schema(
        keys,
        **columns_of_type(DOUBLE, WEATHER_FEATURES),
        training_months=LONG,
        predicted=DOUBLE,
    )


def combined_forecast_schema(keys: Keys) -> StructType:
    """Return the wide schema with one forecast column for each of the six pollutants."""
    return region_month_schema(
        keys, **columns_of_type(DOUBLE, FORECAST_COLUMNS.values())
    )


def indexed_forecast_schema(keys: Keys) -> StructType:
    """Return the combined forecast schema extended with sub-indices and the overall AQI."""
    values = [*FORECAST_COLUMNS.values(), *INDEX_COLUMNS.values(), "global_aqi"]
    return region_month_schema(keys, **columns_of_type(DOUBLE, values))
