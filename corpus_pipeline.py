"""Corpus pipeline: filter out toxic, low-quality and near-duplicate documents, then pack training sequences.

Every stage takes the Spark session, the previous stage's output and the input table directory. The three filter
stages preserve the input columns, regardless of their names, and return an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.quality import drop_low_quality
from hazecast.llm.queries import packing_plan, read_table, toxicity_model
from hazecast.llm.simhash import drop_near_duplicates
from hazecast.llm.toxicity import drop_toxic
from hazecast.storage.scratch import materialize_as_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using the labelled examples in `sf_dir`.

    Null, empty and duplicate texts are scored like any other.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null, empty and repetitive texts, and sources whose documents mostly fail these checks.

    Null sources are exempt from the source-level check.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash connected component, choosing the smallest id.

    Rows with a null id are deduplicated by text.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text counts as one end token."""
    return packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
