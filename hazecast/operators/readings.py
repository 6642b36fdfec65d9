"""Parse and filter raw text rows into typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import COUNTY, POLLUTANT_MEASURES, Keys, Years
from hazecast.functions.dates import year_month
from hazecast.functions.parsing import calendar_date, finite_number, region_code

MEASURES = (*POLLUTANT_MEASURES, "aqi")


def parse_readings(
    raw_df: DataFrame,
    keys: Keys = (),
    *,
    parameters: Sequence[str] | None = None,
    years: Years | None = None,
    state: int | None = None,
) -> DataFrame:
    """Parse a raw daily table, add `year` and `month`, and filter by feed, year and state.

    Rows with an invalid date or an invalid code in `keys` are dropped. Invalid measures become null, and
    duplicate rows are kept. Region codes outside `keys` are neither validated nor returned.
    """
    columns = raw_df.columns
    df = _prefilter(filter_parameters(raw_df, parameters), years, state)
    key_exprs = [
        *(region_code(key).alias(key) for key in keys),
        calendar_date("date_local").alias("date_local"),
    ]
    other_cols = [name for name in columns if name not in (*COUNTY, "date_local")]
    # The generator blocks predicate pushdown. Filters pushed below a plain projection would each re-parse the text.
    df = df.select(F.inline(F.array(F.struct(*key_exprs))), *other_cols).dropna(
        subset=[*keys, "date_local"]
    )
    df = df.withColumns(year_month("date_local"))
    df = filter_region(filter_years(df, years), state_code=state)
    return df.withColumns(
        {name: finite_number(name) for name in columns if name in MEASURES}
    )


def _prefilter(raw_df: DataFrame, years: Years | None, state: int | None) -> DataFrame:
    """Apply coarse string filters that push down to the scan to skip row groups. Space-padded values are kept."""
    if years is not None:
        start_year, end_year = years
        raw_df = raw_df.filter(
            f"date_local BETWEEN '{start_year:04d}' AND '{end_year:04d}-13' OR startswith(date_local, ' ')"
        )
    if state is not None:
        raw_df = raw_df.filter(
            f"endswith(state_code, '{state:d}') OR endswith(state_code, ' ')"
        )
    return raw_df


def filter_parameters(df: DataFrame, parameters: Sequence[str] | None) -> DataFrame:
    """Filter to the given feeds; None disables the filter."""
    return df if parameters is None else df.filter(F.col("parameter").isin(*parameters))


def filter_years(df: DataFrame, years: Years | None) -> DataFrame:
    """Filter to an inclusive year range; None disables the filter."""
    return df if years is None else df.filter(F.col("year").between(*years))


def filter_region(df: DataFrame, **codes: int | None) -> DataFrame:
    """Keep the rows with the given region codes, as in `state_code=6`; a code of None keeps all."""
    for key, code in codes.items():
        if code is not None:
            df = df.filter(F.col(key) == code)
    return df


def filter_received_between(
    df: DataFrame,
    start: str | None,
    end: str | None,
    timestamp_col: str = "received_at",
) -> DataFrame:
    """Filter to the batch received at or after `start` and before `end`. None leaves that side unbounded.

    Rows with a null timestamp are treated as received last.
    """
    if start is not None:
        df = df.filter(
            (F.col(timestamp_col) >= F.lit(start).cast("timestamp_ntz"))
            | F.isnull(timestamp_col)
        )
    if end is not None:
        df = df.filter(F.col(timestamp_col) < F.lit(end).cast("timestamp_ntz"))
    return df


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; values that cannot be cast become null."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )


def union_feeds(pollutants: DataFrame, weather: DataFrame, keys: Keys) -> DataFrame:
    """Union typed pollutant and weather readings, aliasing the forecast target of each as `value`."""
    common_cols = ["parameter", *keys, "site_id", "date_local", "year", "month"]
    return pollutants.selectExpr(*common_cols, "max_value AS value").unionByName(
        weather.selectExpr(*common_cols, "arithmetic_mean AS value")
    )
