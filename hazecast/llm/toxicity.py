"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Toxic and clean texts differ in only a few words, so neighbours over the full vocabulary would mostly reflect
language or topic. The vectors therefore have one dimension per term associated with toxic labels, plus one
shared by all out-of-vocabulary words, so that cosine similarity still reflects the density of toxic terms.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hazecast.llm.arrays import BLOCK_BYTES, bounded_slices, flatten_binary_array
from hazecast.llm.columns import (
    nest_columns,
    column,
    unnest_columns,
    sanitize_text,
    with_struct_fields,
)
from hazecast.llm.neighbour_votes import PREDICTION_TYPE, KnnClassifier
from hazecast.llm.ranges import bounded_sample
from hazecast.llm.tasks import make_model_udf
from hazecast.llm.terms import STEM_MARKER, Vocabulary, compute_term_stats
from hazecast.storage.scratch import materialize, materialize_as_parquet

MAX_EXAMPLES = 30_000
MAX_TERMS = 4096
NEIGHBOURS = 15
STRICTNESS = 2.0
THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    neighbours: int = NEIGHBOURS,
    strictness: float = STRICTNESS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> KnnClassifier:
    """Index labelled documents for `with_toxicity`. Document frequencies are computed over all of `docs`.

    Samples up to `max_examples` labelled ids by id hash. Selects up to `max_terms` terms that occur mostly in
    toxic examples and have a G statistic of at least `strictness` times the log of the number of examples.
    These two limits bound the amount of data collected and broadcast.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Labels for duplicate
    ids and identical texts are averaged into one example, so duplicates cannot dominate the vote.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    doc_labels = labels.select(
        column(id_column).cast("long").alias("id"),
        column(label_column).cast("int").alias("label"),
    )
    examples = materialize_as_parquet(
        _sample_labelled_examples(texts, doc_labels, max_examples), "examples"
    )
    vocabulary = Vocabulary(
        _select_discriminative_terms(examples, max_terms, strictness)
    )
    count_udf = make_model_udf(
        spark, vocabulary, Vocabulary.count, "terms array<int>, counts array<int>"
    )
    # A single-term vector normalizes to the same unit vector regardless of its count. Sorting clusters rows
    # that share terms, which keeps the index's block maxima low.
    vectors = (
        with_struct_fields(examples, count_udf(F.col("text")))
        .groupBy(
            "terms", F.expr("if(size(terms) = 1, array(1), counts)").alias("counts")
        )
        .agg(
            F.expr("min(id) AS example_id"),
            F.expr("count(*) AS texts"),
            F.expr("sum(label) AS positives"),
        )
        .orderBy(F.reverse("terms"), "counts")
        .limit(max_examples)
    )
    idf = _compute_idf(texts, count_udf, len(vocabulary.names))
    return KnnClassifier(vocabulary, idf, vectors.toArrow(), neighbours)


def with_toxicity(
    docs: DataFrame, model: KnnClassifier, text_column: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `matched_terms` and `evidence` (the nearest labelled examples) for each text.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty text scores
    like any text with no vocabulary terms, and a model with no examples always scores 0. Ties between
    neighbours are broken by index order. All rows and columns are preserved; existing columns with these
    three names are replaced. Empty input returns no rows. No shuffle is required.
    """
    predict_udf = make_model_udf(
        docs.sparkSession, model, KnnClassifier.judge, from_arrow_type(PREDICTION_TYPE)
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text_column)))


def drop_toxic(
    docs: DataFrame,
    model: KnnClassifier,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with the same columns as `docs`."""
    scored = with_toxicity(nest_columns(docs, text=column(text_column)), model)
    return unnest_columns(scored.where(F.col("score") < threshold))


def _sample_labelled_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    mean_labels = (
        labels.where("label IN (0, 1)").groupBy("id").agg(F.avg("label").alias("label"))
    )
    sampled_labels = bounded_sample(
        materialize(mean_labels.join(texts.select("id"), "id", "semi")),
        "id",
        max_examples,
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    return labelled.groupBy("text").agg(
        F.min("id").alias("id"), F.avg("label").alias("label")
    )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int, strictness: float
) -> list[str]:
    """Select the top terms that pass a G-test and have a toxic rate at least halfway from the base rate to 1."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                flatten_binary_array(batch["text"])[1], BLOCK_BYTES
            ):
                yield from compute_term_stats(
                    batch["text"][row_slice], batch["label"].to_numpy()[row_slice]
                )

    num_examples, base_rate = examples.selectExpr("count(*)", "avg(label)").first()
    if not base_rate or base_rate == 1:
        return []
    stats_by_term = examples.mapInArrow(
        compute_partition_stats, "term string, texts long, positives double"
    ).groupBy("term")
    terms = stats_by_term.agg(
        F.expr("sum(texts) AS texts"), F.expr("sum(positives) / sum(texts) AS share")
    )
    toxic_rate = F.col("share")
    clean_component = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    g_statistic = F.round(
        2
        * F.col("texts")
        * (toxic_rate * F.log(toxic_rate / base_rate) + clean_component),
        6,
    )
    significant = terms.where(
        (toxic_rate >= (1 + base_rate) / 2)
        & (g_statistic >= strictness * np.log(num_examples))
    )
    ranked = significant.orderBy(
        g_statistic.desc(), F.col("term").endswith(STEM_MARKER), F.desc("term")
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _compute_idf(
    texts: DataFrame, count_udf: Callable[[Column], Column], num_terms: int
) -> np.ndarray:
    """Compute smoothed IDF weights. Every text contains term 0, so its document frequency is the corpus size."""
    doc_freqs = np.zeros(num_terms)
    doc_terms = texts.select(F.explode(count_udf(F.col("text"))["terms"]).alias("term"))
    for term, doc_freq in doc_terms.groupBy("term").count().collect():
        doc_freqs[term] = doc_freq
    return 1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))
