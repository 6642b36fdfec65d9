"""Queries that run each corpus operator with production settings on a full table from a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.byte_bpe import round_trip
from hazecast.llm.neighbour_votes import KnnClassifier
from hazecast.llm.packing import CAPACITY, pack_chunks, tokenize_and_chunk
from hazecast.llm.quality import with_quality_verdicts
from hazecast.llm.sharding import assign_shards
from hazecast.llm.simhash import near_duplicate_components
from hazecast.llm.token_counts import with_token_counts
from hazecast.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity
from hazecast.llm.url_filter import judge_urls, create_rule_table
from hazecast.llm.vector_search import quantize, top_k_by_inner_product

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_MODEL = "piece_bpe_32k.model"
LABEL_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
SEARCH_RESULTS = 5
SHARDS = 8
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each document chunk, with its token ids replaced by a checksum."""
    chunks = tokenize_and_chunk(docs, PACKING_VOCABULARY, END_OF_DOCUMENT)
    return pack_chunks(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def is_held_out() -> Column:
    """Return whether a document's label is held out from toxicity model training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0


def toxicity_model(spark: SparkSession, folder: str) -> KnnClassifier:
    """Fit the toxicity model on the documents and labels in `folder`, excluding held-out labels."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, returning one row per chunk."""
    return packing_plan(read_table(spark, folder, "documents"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests of the token ids and decoded text."""
    return round_trip(read_table(spark, folder, "documents"), RANK_FILE).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those too long for one sequence."""
    counts = with_token_counts(read_table(spark, folder, "documents"), COUNTING_MODEL)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CAPACITY} AS over_limit"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, including the matched terms and supporting examples."""
    scored = with_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "matched_terms",
        "evidence",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document and its source host against the quality rules."""
    return with_quality_verdicts(
        read_table(spark, folder, "documents"), carry=["doc_id"]
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = near_duplicate_components(read_table(spark, folder, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top five inner-product matches, using every fiftieth embedding as a query."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    return top_k_by_inner_product(
        vectors,
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        SEARCH_RESULTS,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page using the longest rule that matches its URL."""
    return judge_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to one of eight shards of roughly equal byte size."""
    checksum = "crc32(binary(coalesce(text, ''))) AS text_crc32"
    assigned = assign_shards(
        read_table(spark, folder, "documents").selectExpr("doc_id", "text", checksum),
        SHARDS,
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
