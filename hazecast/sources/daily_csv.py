"""Read daily CSV files (`daily_<feed>_<year>.csv`), resolving columns by header name."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import Years
from hazecast.operators.readings import cast_columns
from hazecast.sources import schemas
from hazecast.storage.files import escape_glob

YEAR_MARGIN_SETTING = "spark.hazecast.fileYearMargin"

# Matches a daily file, or a part file in a Spark output directory with the same name.
# Part files may be compressed.
DAILY_PATH_PATTERN = rf"[/=]{schemas.DAILY_FILE_PATTERN}(?:/part-[^/]+\.csv(?:\.(?:gz|bz2|deflate|lz4|snappy))?)?$"

_log = logging.getLogger(__name__)

_HEADER_MARKER_COLUMNS = ("state_code", "date_local")

# Source path and arrival time come from file metadata rather than CSV columns.
_FILE_METADATA_COLUMNS = {
    "file_path": "_metadata.file_path",
    "received_at": "_metadata.file_modification_time",
}


def read_daily(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    header_mapping: Mapping[str, str] = schemas.CSV_HEADERS,
) -> DataFrame:
    """Read daily files into a single DataFrame with the given `schema`.

    Spark binds CSV columns by position, but column order varies between files. Files are therefore grouped
    by header and feed, and each group is read with one native, splittable scan. Columns missing from a
    file's header are null in that file's rows.
    """
    files_by_header = _group_files_by_header(spark, paths, header_mapping) or {
        _parse_header(""): paths
    }
    file_groups = defaultdict(list)
    for header, files in files_by_header.items():
        for path in files:
            file_groups[header, _parse_feed_name(path)].append(path)
    dfs = [
        _scan_layout(spark, files, header, feed, schema, header_mapping)
        for (header, feed), files in file_groups.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def find_daily_files(
    spark: SparkSession,
    folders: Sequence[str],
    feeds: Collection[str],
    years: Years | None = None,
) -> list[str]:
    """Recursively list the daily files for `feeds` under `folders`.

    A file may contain dates outside the year in its name, so `years` prunes no files by default. If dates are
    known to be at most n years off, set `spark.hazecast.fileYearMargin` to n to enable file pruning.
    """
    margin = spark.conf.get(YEAR_MARGIN_SETTING, None)
    first_year, last_year = (
        (years[0] - int(margin), years[1] + int(margin))
        if years and margin
        else (0, 9999)
    )

    def matches_feed_and_year(path: str) -> bool:
        match = re.search(DAILY_PATH_PATTERN, path)
        return (
            bool(match)
            and match[1] in feeds
            and first_year <= int(match[2]) <= last_year
        )

    listing_df = spark.read.text(
        list(folders), recursiveFileLookup=True, pathGlobFilter="*.csv*"
    )
    return sorted(
        filter(matches_feed_and_year, set(map(unquote, listing_df.inputFiles())))
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str], header_mapping: Mapping[str, str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header, detected on the executors as the first line containing the state or date column name."""
    header_predicate = " OR ".join(
        f"contains(value, '{header_mapping[column]}')"
        for column in _HEADER_MARKER_COLUMNS
    )
    lines_df = spark.read.text([escape_glob(path) for path in paths])
    candidates_df = lines_df.filter(header_predicate).selectExpr(
        "input_file_name() AS file_path",
        "input_file_block_start() AS split_start",
        "struct(monotonically_increasing_id(), value) AS candidate",
    )
    headers_df = (
        candidates_df.filter("split_start = 0")
        .groupBy("file_path")
        .agg(F.expr("min(candidate).value AS header"))
    )
    files_by_raw_header = dict(
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    if headerless_files := set(lines_df.inputFiles()).difference(
        *files_by_raw_header.values()
    ):
        files_by_raw_header[""] = headerless_files
    files_by_header = defaultdict(list)
    for header in sorted(files_by_raw_header):
        files_by_header[_parse_header(header)] += sorted(
            map(unquote, files_by_raw_header[header])
        )
    return files_by_header


def _parse_feed_name(path: str) -> str:
    return path.rpartition("daily_")[2].partition(".csv")[0][: -len("_YYYY")]


def _parse_header(line: str) -> tuple[str, ...]:
    return tuple(
        name.strip() for name in next(csv.reader([line], skipinitialspace=True)) or [""]
    )


def _scan_layout(
    spark: SparkSession,
    paths: list[str],
    header: tuple[str, ...],
    feed: str,
    schema: StructType,
    header_mapping: Mapping[str, str],
) -> DataFrame:
    matched_headers = {
        column: header_mapping[column]
        for column in schema.names
        if header_mapping.get(column) in header
    }
    if missing_headers := [
        header_mapping[column]
        for column in ("state_code", "date_local")
        if column not in matched_headers
    ]:
        _log.warning(
            "%d files, such as %s, lack the headings %s and give no readings",
            len(paths),
            paths[0],
            missing_headers,
        )
    column_exprs = (
        _FILE_METADATA_COLUMNS
        | {"parameter": "_feed"}
        | {column: f"`{name}`" for column, name in matched_headers.items()}
    )
    # Unused columns may have empty or duplicate header names, so name them by position.
    names_by_position = {header.index(name): name for name in matched_headers.values()}
    schema_ddl = ", ".join(
        f"`{names_by_position.get(position, position)}` STRING"
        for position in range(len(header))
    )
    raw_df = spark.read.csv(
        [escape_glob(path) for path in paths],
        schema=schema_ddl,
        header=True,
        escape='"',
    )
    # This filter drops no rows. If a plan references no `_metadata` field, Spark copies all of them into each row.
    raw_df = raw_df.filter("_metadata.file_size > 0").withColumn("_feed", F.lit(feed))
    projected_df = raw_df.selectExpr(
        *(f"{column_exprs.get(column, 'NULL')} AS {column}" for column in schema.names)
    )
    return cast_columns(projected_df, schema)
