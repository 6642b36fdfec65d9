"""Read raw feed files with line numbers, so that every line can be audited."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.operators.joins import lookup_join
from hazecast.storage.files import escape_glob
from hazecast.storage.scratch import materialize_as_parquet


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read `paths` into one row per line, with `file_path`, a 1-based `line_no` and `line_text`.

    Large files are read in multiple splits. Lines are numbered within each split and then offset by the
    line count of the file's preceding splits, which avoids reading a whole file in one task or sorting its
    lines. The per-split positions are materialized first because split boundaries may differ between scans.
    """
    raw_df = spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    lines_df = materialize_as_parquet(raw_df, "lines")
    split_keys = ["file_path", "split_start"]
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = split_sizes_df.select(
        *split_keys, (last_line_no - F.col("last_position")).alias("shift")
    )
    return lookup_join(lines_df, offsets_df, split_keys).selectExpr(
        "file_path", "position + shift AS line_no", "line_text"
    )
