"""Read and write the CSV stage tables, with headers, consumed by downstream jobs and users."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hazecast.catalog import COUNTY, Keys, month_key
from hazecast.operators.shards import assign_shards
from hazecast.session import get_task_count
from hazecast.sources import schemas
from hazecast.storage.files import Files

SHARD_SIZE = 15

# Matches a Spark part file, capturing the table's root directory.
_PART_PATH_PATTERN = re.compile(r"(.*?)(?:/[^/]+=[^/]*)*/part-\d+-[0-9a-f-]{36}[^/]*")


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv` or `write_sharded`, from its directory or a glob pattern.

    Fails if the header does not match the schema or a value has the wrong type.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
    )
    _list_committed_parts(df, path)
    return df.selectExpr(*schema.names)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all shards written by `write_sharded` under `path`, including the `shard` partition column."""
    return read_stage(
        spark, path, StructType([*schema.fields, StructField("shard", IntegerType())])
    )


def read_grid(
    spark: SparkSession,
    path: str,
    keys: Keys,
    *,
    header: bool,
    state: int | None = None,
) -> DataFrame:
    """Read a grid file in permissive mode, since it may be hand-edited: malformed lines produce nulls.

    An incorrect `header` setting cannot silently drop a row. A data row read as a header raises an error, and a
    header read as data is all null. A county grid for a single `state` may omit the state column.
    """
    schema = schemas.grid(keys)
    column_count = len(_read_first_line(spark, path).split(","))
    if tuple(keys) == COUNTY and state is not None and column_count == len(schema) - 1:
        return read_grid(spark, path, ["county_code"], header=header).withColumn(
            "state_code", F.lit(state)
        )
    if column_count != len(schema):
        raise ValueError(f"{path} must have the columns {', '.join(schema.names)}")
    return spark.read.csv(path, schema=schema, header=header, enforceSchema=False)


def read_delimited_text(spark: SparkSession, path: str) -> DataFrame:
    """Read unquoted comma-separated lines as string columns, using the first line as the header.

    Blank lines and repeated headers are dropped, so concatenated files can be read as one table.
    """
    header = _read_first_line(spark, path)
    lines_df = spark.read.text(path)
    records_df = lines_df.filter(
        (lines_df.value != header) & (F.trim(lines_df.value) != "")
    )
    fields_df = records_df.select(F.split("value", ",").alias("fields"))
    return fields_df.select(
        *(
            F.get("fields", index).alias(name.strip())
            for index, name in enumerate(header.split(","))
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Keys = (),
    sort_by: Keys = (),
    single_file: bool = False,
    header: bool = True,
) -> None:
    """Write `df` as CSV, optionally partitioned by `partition_by`. Fails if `path` exists.

    Sorted output is ordered across part files by file name. `single_file` writes each output partition in
    one task, so use it only for tables of bounded size, such as one row per state and month.
    """
    sort_columns = list(dict.fromkeys([*partition_by, *sort_by]))
    if single_file:
        # Set the partition count explicitly, or AQE would coalesce to one task writing thousands of small files.
        num_partitions = get_task_count(df.sparkSession) if partition_by else 1
        df = df.repartition(num_partitions, *partition_by)
        df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
    elif sort_by:
        # A global sort samples its input first; shuffling beforehand avoids executing the upstream plan twice.
        df = df.hint("rebalance").orderBy(*sort_columns)
    writer = df.write.options(
        escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).csv(path, mode="errorifexists", header=header)


def write_sharded(
    forecast_df: DataFrame, path: str, keys: Keys, shard_size: int = SHARD_SIZE
) -> None:
    """Write `parameter=<feed>/shard=<n>` partitions, each with one file and at most `shard_size` regions."""
    Files(forecast_df.sparkSession).require_absent(path)
    sharded_df = assign_shards(forecast_df, keys, shard_size)
    write_csv(
        sharded_df,
        path,
        partition_by=["parameter", "shard"],
        sort_by=month_key(keys),
        single_file=True,
    )


def _list_committed_parts(df: DataFrame, path: str) -> list[str]:
    """Return the input files of `df`. Raise on an uncommitted write, because its missing rows would become zeros."""
    fs = Files(df.sparkSession)
    part_paths = sorted(map(unquote, df.inputFiles()))
    table_dirs = {
        match[1] for match in map(_PART_PATH_PATTERN.fullmatch, part_paths) if match
    }
    has_success_marker = fs.exists(f"{path}/_SUCCESS") or all(
        fs.exists(f"{table_dir}/_SUCCESS") for table_dir in table_dirs
    )
    if not has_success_marker or fs.exists(f"{path}/_temporary"):
        raise ValueError(f"{path} is still being written, or its job was stopped")
    return part_paths


def _read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a table stored in one or more files."""
    part_paths = _list_committed_parts(spark.read.text(path), path)
    line = next(filter(None, map(Files(spark).first_line, part_paths)), None)
    if line is None:
        raise ValueError(f"{path} is empty")
    return line
