"""Recursive file listings as DataFrames."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_ID_PATTERN = "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def list_files(spark: SparkSession, qualified_folders: Sequence[str]) -> DataFrame:
    """List non-empty files with their `file_path`, relative `name` and a `stamp` of size and modification time.

    Only file metadata is read. `name` omits the random UUID that Spark adds to part file names.
    """

    def list_folder(folder: str) -> DataFrame:
        depth = len(re.findall("[^/]+", folder))
        return spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path",
            f"regexp_replace(path, '^([^/]+/+){{{depth}}}|{_WRITE_ID_PATTERN}', '') AS name",
            "concat_ws('@', length, unix_micros(modificationTime)) AS stamp",
        )

    files_df = reduce(DataFrame.union, map(list_folder, qualified_folders))
    return files_df.groupBy("file_path", "stamp").agg(F.min("name").alias("name"))
