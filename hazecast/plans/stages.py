"""Persisted stages of the forecast pipeline: table definitions, builders and resumable execution."""

import logging
from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import (
    POLLUTANTS,
    WEATHER_FEEDS,
    Keys,
    month_key,
    series_month_key,
)
from hazecast.operators.air_index import with_overall_index
from hazecast.operators.forecasts import combine_pollutants
from hazecast.operators.monthly import monthly_weather
from hazecast.operators.readings import filter_parameters, filter_years
from hazecast.plans.forecasting import (
    ChainSettings,
    build_pollutant_features,
    forecast_pollutants,
    weather_forecast,
)
from hazecast.sources import schemas
from hazecast.sources.inputs import Inputs
from hazecast.storage.stages import StageStore, StageTable

STAGES = (
    "monthly_weather",
    "features",
    "weather_forecast",
    "pollutant_forecast",
    "combined",
    "index",
)

_log = logging.getLogger(__name__)


def define_stage_tables(
    keys: Keys, divide_index_by: Keys = ()
) -> dict[str, StageTable]:
    """Return the pipeline's table definitions by name, in build order."""
    series_month_keys = series_month_key(keys)
    region_month_keys = month_key(keys)
    tables = (
        StageTable("monthly_weather", schemas.monthly_weather(keys), series_month_keys),
        StageTable(
            "features",
            schemas.features(keys),
            series_month_keys,
            partition_by=["parameter"],
        ),
        StageTable(
            "weather_forecast", schemas.weather_forecast(keys), series_month_keys
        ),
        StageTable(
            "pollutant_forecast",
            schemas.pollutant_forecast_schema(keys),
            series_month_keys,
        ),
        StageTable(
            "combined", schemas.combined_forecast_schema(keys), region_month_keys
        ),
        StageTable(
            "index",
            schemas.indexed_forecast_schema(keys),
            region_month_keys,
            divide_index_by,
            export=True,
        ),
    )
    return {table.name: table for table in tables}


def define_keyed_stage_tables(keys: Keys) -> dict[str, StageTable]:
    """Return table definitions for the keyed pipeline, where external forecasts with a `write_id` can be upserted.

    There is no combined table: the index stage combines the current pollutant forecasts when it runs.
    """
    tables = {
        name: table
        for name, table in define_stage_tables(keys).items()
        if name != "combined"
    }
    forecast_table = tables["pollutant_forecast"]
    tables[forecast_table.name] = replace(
        forecast_table,
        schema=StructType(
            [*forecast_table.schema, *schemas.struct(write_id=schemas.LONG)]
        ),
    )
    return tables


def build_run_settings(
    inputs: Inputs, settings: ChainSettings, grid: str | None
) -> dict[str, object]:
    """Return the settings that must match across stages for a run to be resumed."""
    input_config = {
        "folders": inputs.folders,
        "keys": inputs.keys,
        "state": inputs.state,
        "grid": grid,
    }
    return {**input_config, **asdict(settings), "model": repr(settings.model)}


class ForecastPipeline:
    """Builds the stage `tables` from the inputs and persisted upstream tables."""

    def __init__(
        self,
        inputs: Inputs,
        grid: DataFrame,
        settings: ChainSettings,
        store: StageStore,
        tables: dict[str, StageTable],
    ):
        self._inputs = inputs
        self._grid = grid
        self._settings = settings
        self._store, self._tables = store, tables

    def read(self, stage: str) -> DataFrame:
        """Read the persisted table of a finished stage."""
        return self._store.read(self._tables[stage])

    def run(self, only_stage: str | None = None, again: bool = False) -> DataFrame:
        """Build unfinished stages in order, or `only_stage`, and return the last table. `again` forces a rebuild."""
        if only_stage not in (None, *self._tables):
            raise ValueError(
                f"stage must be one of {tuple(self._tables)}, not {only_stage}"
            )
        selected_stages = [only_stage] if only_stage else list(self._tables)
        for stage in selected_stages:
            if self._store.is_finished(self._tables[stage]) and not again:
                _log.info("stage %s is already finished", stage)
            else:
                _log.info("building stage %s", stage)
                self._store.write(self._tables[stage], self._builders()[stage]())
        return self.read(selected_stages[-1])

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        inputs = self._inputs
        grid = self._grid
        settings = self._settings
        read = self.read
        keys, model = inputs.keys, settings.model

        def build_features() -> DataFrame:
            readings = inputs.pollutants(POLLUTANTS, settings.pollutant_years)
            return build_pollutant_features(readings, read("monthly_weather"), keys)

        def build_weather_forecast() -> DataFrame:
            return weather_forecast(
                filter_years(read("monthly_weather"), settings.weather_years),
                grid,
                keys,
                model,
            )

        def build_pollutant_forecast() -> DataFrame:
            training_features = filter_years(
                filter_parameters(read("features"), POLLUTANTS),
                settings.pollutant_years,
            )
            forecast = forecast_pollutants(
                training_features, read("weather_forecast"), grid, keys, model
            )
            return forecast.withColumn("write_id", F.lit(None).cast("long"))

        def build_combined() -> DataFrame:
            return combine_pollutants(grid, read("pollutant_forecast"), keys)

        return {
            "monthly_weather": lambda: monthly_weather(
                inputs.weather(WEATHER_FEEDS, settings.all_years), keys
            ),
            "features": build_features,
            "weather_forecast": build_weather_forecast,
            "pollutant_forecast": build_pollutant_forecast,
            "combined": build_combined,
            "index": lambda: with_overall_index(
                read("combined") if "combined" in self._tables else build_combined()
            ),
        }
