"""Stage output storage for resumable pipeline runs.

A stage is finished only once its completion marker is published, which happens after its table is
written. Partial output has no marker and is never read.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import Keys
from hazecast.sources.schemas import INT, struct
from hazecast.sources.stage_csv import read_stage, write_csv
from hazecast.storage.files import Files, escape_glob
from hazecast.storage.keyed import KeyedStore, KeyedTable
from hazecast.storage.scratch import create_scratch_folder

MARKER_FOLDER = "_finished"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageTable:
    """Definition of a stage's output table.

    `export` marks output for external consumers. `partition_by` applies to exports and keyed tables.
    """

    name: str
    schema: StructType
    keys: Keys
    partition_by: Keys = ()
    export: bool = False


class StageStore(ABC):
    """Stores one run's stage tables. Resuming with different `settings` fails; None skips this check."""

    def __init__(
        self,
        spark: SparkSession,
        marker_folder: str,
        settings: Mapping[str, object] | None,
    ):
        self._files = Files(spark)
        self._marker_folder = marker_folder
        self._settings = json.loads(json.dumps(settings))

    def is_finished(self, table: StageTable) -> bool:
        """Return whether the stage has a completion marker."""
        return self._location(table) is not None

    def read(self, table: StageTable) -> DataFrame:
        """Read the output of a finished stage."""
        location = self._location(table)
        if location is None:
            raise FileNotFoundError(
                f"stage {table.name} has not finished; run it first"
            )
        return self._load(table, location)

    def write(self, table: StageTable, df: DataFrame) -> None:
        """Write a stage's output, then mark the stage as finished."""
        marker = {
            "location": self._save(table, df.selectExpr(*table.schema.names)),
            "settings": self._settings,
        }
        if not self.is_finished(table):
            self._files.publish(self._marker(table), json.dumps(marker))
        _log.info("stage %s is stored", table.name)

    def _marker(self, table: StageTable) -> str:
        return f"{self._marker_folder}/{table.name}.json"

    def _location(self, table: StageTable) -> str | None:
        if not self._files.exists(self._marker(table)):
            return None
        marker = json.loads(self._files.first_line(self._marker(table)))
        if (
            None not in (marker["settings"], self._settings)
            and marker["settings"] != self._settings
        ):
            raise ValueError(
                f"stage {table.name} was built with other settings: {marker['settings']}"
            )
        return marker["location"]

    @abstractmethod
    def _save(self, table: StageTable, df: DataFrame) -> str:
        """Write the stage output and return its location."""

    @abstractmethod
    def _load(self, table: StageTable, location: str) -> DataFrame:
        """Read the stage output from a location returned by `_save`."""


class FolderStageStore(StageStore):
    """Stores stages as Parquet in `<root>/<stage>/attempt-<id>`, and exports as sorted CSV with a header.

    An export is written to a staging folder and moved to `<root>/<stage>` once complete, for other tools to read.
    `root` defaults to a scratch folder that is deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        settings: Mapping[str, object] | None = None,
    ):
        self._spark = spark
        self._root = root or create_scratch_folder(spark, "stages")
        super().__init__(spark, f"{self._root}/{MARKER_FOLDER}", settings)

    def _save(self, table: StageTable, df: DataFrame) -> str:
        location = (
            f"{'_drafts' if table.export else table.name}/attempt-{uuid4().hex[:12]}"
        )
        if table.export:
            write_csv(
                df,
                f"{self._root}/{location}",
                partition_by=table.partition_by,
                sort_by=table.keys,
            )
        else:
            df.write.parquet(f"{self._root}/{location}")
        return location

    def _load(self, table: StageTable, location: str) -> DataFrame:
        attempt_path = f"{self._root}/{location}"
        export_path = f"{self._root}/{table.name}"
        if not table.export:
            return (
                self._spark.read.schema(table.schema)
                .parquet(escape_glob(attempt_path))
                .selectExpr(*table.schema.names)
            )
        if self._files.exists(attempt_path):
            self._files.move(attempt_path, export_path)
        return read_stage(self._spark, escape_glob(export_path), table.schema)


class KeyedStageStore(StageStore):
    """Stores stages in keyed tables shared by all runs. Later runs overwrite rows with the same key.

    Each row is tagged with the `run` that wrote it, and reads filter on the current run. This excludes stale
    keys that the run no longer produces, even in a database where the job cannot delete rows.

    The latest run is resumed unless it has finished `final_stage` or `restart` is set.
    """

    def __init__(
        self,
        store: KeyedStore,
        settings: Mapping[str, object] | None = None,
        final_stage: str | None = None,
        restart: bool = False,
    ):
        files = Files(store.spark)
        runs_path = f"{store.root}/{MARKER_FOLDER}"
        self._store = store
        self._run = get_latest_run(store)
        if (
            not self._run
            or restart
            or (
                final_stage
                and files.exists(f"{runs_path}/{self._run:06d}/{final_stage}.json")
            )
        ):
            self._run += 1
            files.publish(f"{runs_path}/{self._run:06d}/started", "")
        super().__init__(store.spark, f"{runs_path}/{self._run:06d}", settings)

    def rows_so_far(self, table: StageTable) -> DataFrame:
        """Read the current run's rows from a table, even if its stage has not finished."""
        return (
            open_stage_table(self._store, table)
            .read()
            .filter(f"run = {self._run:d}")
            .drop("run")
        )

    def _save(self, table: StageTable, df: DataFrame) -> str:
        open_stage_table(self._store, table).upsert(
            df.withColumn("run", F.lit(self._run))
        )
        return table.name

    def _load(self, table: StageTable, location: str) -> DataFrame:
        return self.rows_so_far(table)


def get_latest_run(store: KeyedStore) -> int:
    """Return the number of the most recently started run in a store, or 0 if there is none."""
    return int(
        Files(store.spark).last_match(f"{store.root}/{MARKER_FOLDER}", "[0-9]*") or 0
    )


def open_stage_table(store: KeyedStore, table: StageTable) -> KeyedTable:
    """Open a stage's keyed table, which contains rows from all runs."""
    return store.table(
        table.name,
        StructType([*table.schema, *struct(run=INT)]),
        table.keys,
        table.partition_by,
    )
