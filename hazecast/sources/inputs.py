"""Read job inputs from folders of Parquet tables, daily CSV files and ingested readings at one region level."""

import os
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import POLLUTANTS, WEATHER_FEEDS, Keys, Years, series_month_key
from hazecast.functions.numeric import finite_or_null
from hazecast.operators.forecasts import clean_grid, get_latest_forecasts
from hazecast.operators.readings import (
    cast_columns,
    filter_parameters,
    filter_region,
    filter_years,
    parse_readings,
)
from hazecast.sources import schemas
from hazecast.sources.daily_csv import DAILY_PATH_PATTERN, find_daily_files, read_daily
from hazecast.sources.lines import read_lines
from hazecast.sources.listing import list_files
from hazecast.sources.stage_csv import read_grid, read_stage
from hazecast.storage.files import Files
from hazecast.storage.keyed import read_table

Folders = str | os.PathLike[str] | Sequence[str]
Feeds = Sequence[str] | None

LOADED_READINGS = "readings"

# Matches table and grid paths. Any other file is treated as a raw feed file.
_TABLE_PATH_PATTERN = r"\.parquet(/|$)|/(state|county)_grid\.csv(/|$)"


class _DailyTableSpec(NamedTuple):
    """A daily table's definition, including its CSV feeds and the SQL predicate that selects its ingested readings."""

    name: str
    schema: StructType
    feeds: Sequence[str]
    loaded: str | None
    headings: Mapping[str, str] = schemas.CSV_HEADERS


_POLLUTANTS = _DailyTableSpec(
    "daily_pollutant",
    schemas.DAILY_POLLUTANT,
    POLLUTANTS,
    f"parameter NOT IN {WEATHER_FEEDS}",
)
_WEATHER = _DailyTableSpec(
    "daily_weather",
    schemas.DAILY_WEATHER,
    WEATHER_FEEDS,
    f"parameter IN {WEATHER_FEEDS}",
)
_PUBLISHED_INDEX = _DailyTableSpec(
    "daily_aqi", schemas.DAILY_AQI, ["aqi_by_county"], None, schemas.AQI_CSV_HEADERS
)


class Inputs:
    """Reads each input as the union of its Parquet tables, CSV files and ingested readings across all folders.

    `keys` sets the region level: readings with invalid codes at that level are dropped. If `state` is set, every
    input is filtered to that state. Set `csv_files=False` to skip daily files when they have already been ingested.
    Ingested readings have no site, instrument, quantity or arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Folders,
        keys: Keys = (),
        state: int | None = None,
        csv_files: bool = True,
    ):
        self.spark = spark
        self.keys = keys
        self.state = state
        self._csv_files = csv_files
        self._files = Files(spark)
        folder_paths = [folders] if isinstance(folders, str | os.PathLike) else folders
        # Normalize to fully qualified URIs so that equivalent paths are deduplicated.
        self.folders = sorted(
            {self._files.qualify(os.fspath(folder)) for folder in folder_paths}
        )

    @property
    def level(self) -> str:
        """The name of the region level, as it appears in table names."""
        return self.keys[-1].removesuffix("_code")

    def raw_pollutants(self) -> DataFrame:
        """Return the raw daily pollutant rows."""
        return self._raw(_POLLUTANTS)

    def raw_weather(self) -> DataFrame:
        """Return the raw daily weather rows."""
        return self._raw(_WEATHER)

    def pollutants(
        self, pollutants: Feeds = None, years: Years | None = None
    ) -> DataFrame:
        """Return typed pollutant readings, optionally filtered by pollutant and year."""
        return self._typed(_POLLUTANTS, pollutants, years)

    def weather(self, feeds: Feeds = None, years: Years | None = None) -> DataFrame:
        """Return typed weather readings, optionally filtered by feed and year."""
        return self._typed(_WEATHER, feeds, years)

    def published_index(self, years: Years | None = None) -> DataFrame:
        """Return the published daily AQI per county, with typed columns."""
        return self._typed(_PUBLISHED_INDEX, None, years)

    def pollutant_files(self) -> DataFrame:
        """List the Parquet and CSV files that contain pollutant readings."""
        is_csv = F.regexp_extract("file_path", DAILY_PATH_PATTERN, 1).isin(*POLLUTANTS)
        is_parquet = F.col("name").rlike(r"^daily_pollutant\.parquet(/|$)")
        return list_files(self.spark, self.folders).filter(is_csv | is_parquet)

    def raw_pollutants_in(self, files: Sequence[str]) -> DataFrame:
        """Read only the given subset of `pollutant_files`, adding each row's `file_path`."""
        schema = StructType(
            [*_POLLUTANTS.schema, *schemas.struct(file_path=schemas.TEXT)]
        )
        csv_files = {path for path in files if re.search(DAILY_PATH_PATTERN, path)}
        parquet_dfs = (
            df.select("*", "_metadata.file_path")
            for df in self._tables(*_POLLUTANTS[:2])
        )
        dfs = [
            df.filter(F.col("file_path").isin(set(files) - csv_files))
            for df in parquet_dfs
        ]
        if csv_files:
            dfs.append(read_daily(self.spark, sorted(map(unquote, csv_files)), schema))
        return _union(dfs)

    def feed_files(self) -> DataFrame:
        """List the raw feed files, excluding grids and Parquet tables such as `feed_lines`."""
        return list_files(self.spark, self.folders).filter(
            ~F.col("file_path").rlike(_TABLE_PATH_PATTERN)
        )

    def feed_lines(self, files: Sequence[str] | None = None) -> DataFrame:
        """Return numbered lines from the `feed_lines` tables and from `files` (all `feed_files` by default)."""
        if files is None:
            all_files = self.spark.read.text(
                self.folders, recursiveFileLookup=True
            ).inputFiles()
            files = {
                path for path in all_files if not re.search(_TABLE_PATH_PATTERN, path)
            }
        parquet_dfs = self._tables("feed_lines", schemas.FEED_LINES)
        dfs = [_union(parquet_dfs).distinct()] if len(parquet_dfs) > 1 else parquet_dfs
        if files:
            dfs.append(read_lines(self.spark, sorted(map(unquote, files))))
        return _union(dfs or [self._no_rows(schemas.FEED_LINES)])

    def has_grid(self) -> bool:
        """Return whether any input folder contains a grid for this region level."""
        return any(
            self._find(f"{self.level}_grid.{extension}")
            for extension in ("parquet", "csv")
        )

    def grid(self, path: str | None = None, header: bool = True) -> DataFrame:
        """Return the distinct region-months to forecast, from the CSV at `path` or, by default, all input grids."""
        name = f"{self.level}_grid"
        dfs = [] if path else self._tables(name, schemas.grid(self.keys))
        files = [path] if path else (self._find if dfs else self.locate)(f"{name}.csv")
        dfs += [
            read_grid(self.spark, file, self.keys, header=header, state=self.state)
            for file in files
        ]
        return clean_grid(filter_region(_union(dfs), state_code=self.state), self.keys)

    def outlook_log(self) -> DataFrame:
        """Return the full write history of the external forecast log."""
        reader = self.spark.read.schema(schemas.outlook_log(self.keys))
        log_df = _union(
            map(reader.parquet, self.locate(f"{self.level}_outlooks.parquet"))
        )
        return filter_region(log_df, state_code=self.state)

    def weather_forecasts(
        self, path: str | None = None, feeds: Feeds = WEATHER_FEEDS
    ) -> DataFrame:
        """Return one forecast per weather series and month, from a job's CSV at `path` or, by default, the log."""
        return self._forecasts(path, schemas.weather_forecast(self.keys), feeds)

    def pollutant_forecasts(self, path: str | None = None) -> DataFrame:
        """Return one forecast per pollutant series and month, from a job's shards at `path` or, by default, the log."""
        return self._forecasts(
            path, schemas.pollutant_forecast_schema(self.keys), POLLUTANTS
        )

    def stage(
        self, path: str, schema: StructType, parameters: Feeds = None
    ) -> DataFrame:
        """Read a CSV stage table written by an upstream job."""
        df = filter_region(read_stage(self.spark, path, schema), state_code=self.state)
        return filter_parameters(df, parameters)

    def locate(self, name: str) -> list[str]:
        """Return the paths of `name` in the input folders, raising FileNotFoundError if there are none."""
        paths = self._find(name)
        if not paths:
            raise FileNotFoundError(f"no {name} in {self.folders}")
        return paths

    def _forecasts(
        self, path: str | None, schema: StructType, parameters: Feeds
    ) -> DataFrame:
        if path is None:
            return get_latest_forecasts(
                filter_parameters(self.outlook_log(), parameters),
                series_month_key(self.keys),
            )
        forecast_df = self.stage(path, schema, parameters).withColumn(
            "predicted", finite_or_null("predicted")
        )
        return forecast_df.selectExpr(*series_month_key(self.keys), "predicted")

    def _raw(self, spec: _DailyTableSpec) -> DataFrame:
        return _append_loaded_readings(*self._sources(spec, None, None))

    def _typed(
        self, spec: _DailyTableSpec, feeds: Feeds, years: Years | None
    ) -> DataFrame:
        raw_df, loaded_dfs = self._sources(spec, feeds, years)
        filtered_dfs = (
            filter_years(filter_parameters(df, feeds), years) for df in loaded_dfs
        )
        typed_df = parse_readings(
            raw_df, self.keys, parameters=feeds, years=years, state=self.state
        )
        return _append_loaded_readings(
            typed_df, [filter_region(df, state_code=self.state) for df in filtered_dfs]
        )

    def _sources(
        self, spec: _DailyTableSpec, feeds: Feeds, years: Years | None
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the unparsed rows and the tables of ingested readings. `feeds` and `years` only prune CSV files."""
        raw_dfs = self._tables(spec.name, spec.schema)
        feeds = feeds or spec.feeds
        if self._csv_files and (
            files := find_daily_files(self.spark, self.folders, feeds, years)
        ):
            raw_dfs.append(read_daily(self.spark, files, spec.schema, spec.headings))
        commit_dirs = self._find(f"{LOADED_READINGS}/_commits") if spec.loaded else []
        if not (raw_dfs or commit_dirs):
            raise FileNotFoundError(
                f"no {spec.name} table and no daily files of {', '.join(feeds)} in {self.folders}"
            )
        loaded_dfs = [
            read_table(self.spark, path.removesuffix("/_commits")).filter(spec.loaded)
            for path in commit_dirs
        ]
        return _union(raw_dfs or [self._no_rows(spec.schema)]), loaded_dfs

    def _tables(self, name: str, schema: StructType) -> list[DataFrame]:
        return [
            self.spark.read.schema(schema).parquet(path)
            for path in self._find(f"{name}.parquet")
        ]

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet().limit(0)

    def _find(self, name: str) -> list[str]:
        return list(
            filter(self._files.exists, (f"{folder}/{name}" for folder in self.folders))
        )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _append_loaded_readings(
    df: DataFrame, loaded_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union ingested readings with `df`, casting them to its schema and filling missing columns with null."""
    for loaded_df in loaded_dfs:
        missing_columns = dict.fromkeys(
            set(df.columns) - set(loaded_df.columns), F.lit(None)
        )
        df = df.union(cast_columns(loaded_df.withColumns(missing_columns), df.schema))
    return df
