"""Keyed tables with upsert semantics: an incoming row replaces or merges with the existing row for its key."""

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hazecast.catalog import Keys
from hazecast.operators.joins import broadcast_limit, lookup_join
from hazecast.session import get_task_count, get_task_count_for_rows
from hazecast.storage.files import Files, escape_glob
from hazecast.storage.scratch import create_scratch_folder

FILE_FORMATS = ("parquet", "orc", "avro", "json")

# Maximum number of rows (existing plus incoming) in a partition that is merged in a single task.
MAX_PARTITION_ROWS = 4_000_000

# These formats trim strings and cannot distinguish an all-null row from a missing one, so any merge could lose data.
_LOSSY_FORMATS = ("csv", "text", "xml")

_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTES_PER_KEY_COLUMN = 32

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Merges existing rows with a batch, returning one row for each key present in either."""


class KeyedStore:
    """Storage location, format and options for a set of keyed tables.

    With a file format, tables are stored under `root`. Any other format names a Spark connector to a database
    that upserts by primary key, such as `org.apache.spark.sql.cassandra`; `root` then holds only progress
    markers and streaming checkpoints. `root` defaults to a scratch folder that is deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        data_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        if data_format.lower() in _LOSSY_FORMATS:
            raise ValueError(
                f"{data_format} cannot hold a keyed table; use one of {FILE_FORMATS} or a connector"
            )
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "store")
        self.data_format = data_format
        self.options = dict(options or {})

    def table(
        self, name: str, schema: StructType, keys: Keys, partition_by: Keys = ()
    ) -> "KeyedTable":
        """Return a handle to a table, which is empty until its first upsert."""
        if not set(partition_by) <= set(keys):
            raise ValueError("a table can only be partitioned by columns of its key")
        table_class = (
            FileTable if self.data_format.lower() in FILE_FORMATS else ConnectorTable
        )
        return table_class(
            self, name, schema.toNullable(), list(keys), list(partition_by)
        )


@dataclass
class KeyedTable(ABC):
    """A table with one row per key. Assumes non-null key columns and a single writer at a time."""

    store: KeyedStore
    name: str
    schema: StructType
    keys: list[str]
    partition_by: list[str]

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the full table."""

    @abstractmethod
    def upsert(
        self, batch_df: DataFrame, merge_fn: MergeFunction | None = None
    ) -> None:
        """Upsert a batch. Without `merge_fn`, its keys must be unique and its rows replace the existing ones."""


class ConnectorTable(KeyedTable):
    """An existing table in a database that natively upserts by primary key."""

    def _options(self) -> dict[str, str]:
        return {**self.store.options, "table": self.name}

    def read(self) -> DataFrame:
        reader = self.store.spark.read.format(self.store.data_format).options(
            **self._options()
        )
        return reader.load().selectExpr(*self.schema.names)

    def upsert(
        self, batch_df: DataFrame, merge_fn: MergeFunction | None = None
    ) -> None:
        if merge_fn:
            raise ValueError(
                f"{self.store.data_format} can only replace rows; merging needs a file format"
            )
        output_df = batch_df.selectExpr(*self.schema.names)
        output_df.write.format(self.store.data_format).options(**self._options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class _Commit:
    """Metadata for one version of a file table: its layout and the snapshot folder of each partition."""

    number: int = 0
    snapshots: dict[str, str] = field(default_factory=dict)
    layout: dict[str, Any] | None = None

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> "_Commit":
        files = Files(spark)
        file_name = files.last_match(f"{table_path}/_commits", "*.json")
        if file_name is None:
            return cls()
        metadata = json.loads(files.first_line(f"{table_path}/_commits/{file_name}"))
        return cls(metadata["number"], metadata["snapshots"], metadata["layout"])


class FileTable(KeyedTable):
    """A file-backed keyed table with copy-on-write upserts.

    An upsert writes the affected partitions to a new `snapshot=` folder, then publishes a small commit
    file that maps each partition to its current snapshot. Nothing is overwritten, so an interrupted run
    leaves the previous version intact and DataFrames that were read earlier remain valid.
    """

    @property
    def path(self) -> str:
        """The table's base path."""
        return f"{self.store.root}/{self.name}"

    def read(self) -> DataFrame:
        return self._scan(self._last_commit().snapshots)

    def upsert(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFunction | None = None,
        replacing: DataFrame | None = None,
        cache: bool = True,
    ) -> None:
        """Upsert a batch, first deleting any existing rows that match a row of `replacing`.

        The batch is read more than once, so it is cached by default. A plain file scan is faster with `cache=False`.
        """
        should_cache = cache and not batch_df.is_cached
        try:
            batch_df = batch_df.persist() if should_cache else batch_df
            if not (
                merge_fn
                and replacing is None
                and self.partition_by
                and self._merge_by_partition(batch_df, merge_fn)
            ):
                self._apply(batch_df, merge_fn, replacing)
        finally:
            if should_cache:
                batch_df.unpersist()

    def version(self) -> int:
        """Return the number of upserts that have modified the table."""
        return self._last_commit().number

    def superseded_folders(self) -> list[str]:
        """List snapshot folders that the latest commit does not reference. They can be deleted between runs."""
        active_snapshots = set(self._last_commit().snapshots.values())
        all_snapshots = Files(self.store.spark).matches(self.path, "snapshot=*")
        return [
            f"{self.path}/{snapshot}"
            for snapshot in all_snapshots
            if snapshot not in active_snapshots
        ]

    def _merge_by_partition(self, batch_df: DataFrame, merge_fn: MergeFunction) -> bool:
        """Merge and write each affected partition in a single task, using one shuffle and no join.

        Return False without modifying the table if the batch is empty or a partition exceeds `MAX_PARTITION_ROWS`.
        """
        commit = self._last_commit()
        row_counts = self._row_counts(batch_df)
        to_rewrite = {
            part: snapshot
            for part, snapshot in commit.snapshots.items()
            if _parse_partition_values(part) in row_counts
        }
        existing_df = self._scan(to_rewrite)
        row_counts.update(self._row_counts(existing_df))
        if not row_counts or max(row_counts.values()) > MAX_PARTITION_ROWS:
            return False
        num_tasks = get_task_count_for_rows(self.store.spark, row_counts.total())
        merged_df = merge_fn(
            existing_df.repartition(num_tasks, *self.partition_by),
            batch_df.repartition(num_tasks, *self.partition_by),
        )
        self._commit(merged_df.selectExpr(*self.schema.names), commit, to_rewrite)
        return True

    def _row_counts(self, df: DataFrame) -> Counter[tuple[str, ...]]:
        """Count the rows of `df` per table partition."""
        counts_df = df.groupBy(*self.partition_by).agg(F.expr("count(*) AS _rows"))
        counts_df = counts_df.select(
            *(F.col(name).cast("string") for name in self.partition_by), "_rows"
        )
        return Counter(
            {
                tuple(value or "" for value in values): count
                for *values, count in counts_df.collect()
            }
        )

    def _apply(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFunction | None,
        replacing: DataFrame | None,
    ) -> None:
        """Upsert using joins, rewriting only affected partitions and merging only rows whose key is in the batch."""
        commit = self._last_commit()
        key_bytes = self._key_bytes(batch_df)
        affected_parts = set(key_bytes)
        if replacing is not None and commit.snapshots:
            replaced_df = lookup_join(
                self._scan(commit.snapshots), replacing, replacing.columns, how="semi"
            )
            affected_parts.update(self._key_bytes(replaced_df))
        if not affected_parts:
            if commit.layout is None:
                self._publish(_Commit(layout=self._layout()))
            return
        to_rewrite = {
            part: snapshot
            for part, snapshot in commit.snapshots.items()
            if _parse_partition_values(part) in affected_parts
        }
        existing_df = self._scan(to_rewrite)
        if replacing is not None and to_rewrite:
            existing_df = lookup_join(
                existing_df, replacing, replacing.columns, how="anti"
            )
        keys_df = batch_df.select(*self.keys)
        keys_df = (
            F.broadcast(keys_df)
            if sum(key_bytes.values()) <= broadcast_limit(self.store.spark)
            else keys_df.distinct()
        )
        merged_df = (
            merge_fn(existing_df.join(keys_df, self.keys, "semi"), batch_df)
            if merge_fn
            else batch_df
        )
        output_df = merged_df.selectExpr(*self.schema.names).unionByName(
            existing_df.join(keys_df, self.keys, "anti")
        )
        if self.partition_by:
            # Range partitioning yields few files per partition while still splitting oversized ones across tasks.
            output_df = output_df.repartitionByRange(
                get_task_count(self.store.spark),
                *dict.fromkeys(self.partition_by + self.keys),
            )
        self._commit(output_df, commit, to_rewrite)

    def _key_bytes(self, df: DataFrame) -> dict[tuple[str, ...], int]:
        """Estimate the size in bytes of a hash table of the keys in `df`, per non-empty table partition."""
        size_expr = f"sum(octet_length(concat_ws('', {', '.join(self.keys)})) + {_BYTES_PER_KEY_COLUMN * len(self.keys)})"
        sizes_df = df.groupBy(
            *(F.col(name).cast("string") for name in self.partition_by)
        ).agg(F.expr(size_expr))
        return {
            tuple(value or "" for value in values): size
            for *values, size in sizes_df.collect()
            if size
        }

    def _last_commit(self) -> _Commit:
        commit = _Commit.latest(self.store.spark, self.path)
        if commit.layout not in (None, self._layout()):
            raise ValueError(
                f"{self.path} holds a table of another layout: {commit.layout}"
            )
        return commit

    def _layout(self) -> dict[str, Any]:
        return {
            "format": self.store.data_format,
            "columns": ", ".join(
                f"{column.name} {column.dataType.simpleString()}"
                for column in self.schema
            ),
            "keys": self.keys,
            "partitions": self.partition_by,
        }

    def _scan(self, snapshots: Mapping[str, str]) -> DataFrame:
        partition_paths = [
            escape_glob(f"{self.path}/{snapshot}/{part}")
            for part, snapshot in snapshots.items()
        ]
        reader = self.store.spark.read.format(self.store.data_format).options(
            **self.store.options
        )
        if not partition_paths:
            return reader.schema(self.schema).load([]).limit(0)
        df = (
            reader.schema(self.schema)
            .option("basePath", self.path)
            .load(partition_paths)
        )
        # Spark reads empty-string partition values as null. Keys are never null, so restore the empty string.
        string_partition_cols = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]
        return df.fillna("", string_partition_cols).selectExpr(*self.schema.names)

    def _commit(
        self, df: DataFrame, previous_commit: _Commit, to_rewrite: Collection[str]
    ) -> None:
        version = previous_commit.number + 1
        new_snapshot = f"snapshot={version}_{uuid4().hex[:12]}"
        snapshot_path = f"{self.path}/{new_snapshot}"
        writer = df.write.format(self.store.data_format).options(**self.store.options)
        writer.partitionBy(*self.partition_by).save(snapshot_path)

        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        written_parts = (
            Files(self.store.spark).matches(snapshot_path, partition_glob)
            if partition_glob
            else [""]
        )
        unchanged = {
            part: snapshot
            for part, snapshot in previous_commit.snapshots.items()
            if part not in to_rewrite
        }
        self._publish(
            _Commit(
                version,
                unchanged | dict.fromkeys(written_parts, new_snapshot),
                self._layout(),
            )
        )

    def _publish(self, commit: _Commit) -> None:
        Files(self.store.spark).publish(
            f"{self.path}/_commits/{commit.number:010d}.json",
            json.dumps(asdict(commit)),
        )


def _parse_partition_values(partition_path: str) -> tuple[str, ...]:
    """Parse the values from a Hive-style partition path such as `parameter=TEMP/year=2016`."""
    values = (
        unquote(segment.partition("=")[2])
        for segment in partition_path.split("/")
        if segment
    )
    return tuple("" if value == _DEFAULT_PARTITION else value for value in values)


def open_table(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> FileTable:
    """Open the keyed file table at `path`, using the format and schema recorded in its latest commit."""
    layout = _Commit.latest(spark, path).layout
    if layout is None:
        raise FileNotFoundError(f"{path} holds no keyed table")
    root, _, name = path.rstrip("/").rpartition("/")
    store = KeyedStore(spark, root or ".", layout["format"], options)
    return FileTable(
        store,
        name,
        StructType.fromDDL(layout["columns"]),
        layout["keys"],
        layout["partitions"],
    )


def read_table(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the latest version of the keyed file table at `path`."""
    return open_table(spark, path, options).read()
