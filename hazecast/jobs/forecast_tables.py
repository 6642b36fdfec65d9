"""Jobs that build, maintain and export the input and output tables for county forecasts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import (
    COUNTY,
    FORECAST_YEAR,
    FULL_HISTORY,
    Years,
    month_key,
    series_month_key,
)
from hazecast.functions.numeric import finite_or_null
from hazecast.operators.forecasts import (
    align_weather,
    distinct_regions,
    flag_matches,
    build_forecast_grid,
)
from hazecast.operators.merges import keep_greatest
from hazecast.operators.readings import union_feeds
from hazecast.sources import schemas
from hazecast.sources.inputs import Folders, Inputs
from hazecast.sources.stage_csv import SHARD_SIZE, read_shards, write_csv, write_sharded
from hazecast.storage.keyed import KeyedStore
from hazecast.storage.quarantine import quarantine
from hazecast.storage.scratch import create_scratch_folder

CURRENT_FORECASTS = schemas.series_month_schema(
    COUNTY, write_id=schemas.LONG, model_name=schemas.TEXT, predicted=schemas.DOUBLE
)


def forecast_grid_build(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    years: Years = FULL_HISTORY,
    forecast_year: int = FORECAST_YEAR,
    header: bool = True,
) -> DataFrame:
    """Build a year's forecast grid for counties with historical data, flagging rows missing from the input grid.

    Writes the new grid to `output` as CSV, in the format that other jobs accept as `grid`.
    """
    inputs = Inputs(spark, folder, COUNTY)
    readings = union_feeds(
        inputs.pollutants(years=years), inputs.weather(years=years), COUNTY
    )
    grid = build_forecast_grid(distinct_regions(readings, COUNTY), forecast_year)
    if output:
        write_csv(grid.selectExpr(*schemas.grid(COUNTY).names), output, header=header)
        grid = inputs.grid(output, header)
    input_grid = inputs.grid() if inputs.has_grid() else grid.limit(0)
    return flag_matches(grid, input_grid, month_key(COUNTY), "in_grid")


def weather_grid_alignment(
    spark: SparkSession, folder: Folders, *, weather_forecasts: str | None = None
) -> DataFrame:
    """Join the four stored weather forecasts to the county grid to build the pollutant models' scoring input."""
    inputs = Inputs(spark, folder, COUNTY)
    return align_weather(
        inputs.grid(), inputs.weather_forecasts(weather_forecasts), COUNTY
    )


def forecast_upsert(
    spark: SparkSession, folder: Folders, output: str | None = None
) -> DataFrame:
    """Upsert the county forecast log into `forecasts` in weekly batches, keeping the latest write for each key.

    Upserts are idempotent and order-independent. Rows with a null key are quarantined in `rejected_forecasts`.
    """
    forecast_log = Inputs(spark, folder, COUNTY).outlook_log()
    key_cols = series_month_key(COUNTY)
    store = KeyedStore(spark, output)
    null_key_rows = forecast_log.filter(
        " OR ".join(f"{name} IS NULL" for name in key_cols)
    )
    quarantine(
        store, "rejected_forecasts", null_key_rows, "null_key", arrival="issued_at"
    )
    table = store.table(
        "forecasts", CURRENT_FORECASTS, key_cols, partition_by=["year", "month"]
    )
    updates = forecast_log.dropna(subset=key_cols).withColumn(
        "predicted", finite_or_null("predicted")
    )
    for week_start in _issue_weeks(updates):
        start_expr = f"TIMESTAMP_NTZ '{week_start}'"
        batch = updates.filter(
            f"issued_at >= {start_expr} AND issued_at < {start_expr} + INTERVAL 7 DAYS"
        )
        table.upsert(batch, partial(keep_greatest, keys=key_cols, order=["write_id"]))
    return table.read()


def forecast_shard_export(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Export the current county pollutant forecasts as numbered CSV shards, and read them back as one table."""
    forecasts = Inputs(spark, folder, COUNTY).pollutant_forecasts()
    output = output or f"{create_scratch_folder(spark, 'export')}/shards"
    write_sharded(forecasts, output, COUNTY, shard_size)
    return read_shards(spark, output, forecasts.schema)


def _issue_weeks(forecast_log: DataFrame) -> list[date]:
    """Return the distinct week start dates (Mondays) of `issued_at`, in ascending order."""
    return sorted(
        row[0]
        for row in forecast_log.selectExpr("trunc(date(issued_at), 'week')")
        .distinct()
        .collect()
    )
