"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new one."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm import (
    byte_bpe,
    chat,
    packing,
    quality,
    queries,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from hazecast.llm.token_counts import with_token_counts
from hazecast.llm.vector_search import quantize, top_k_by_inner_product
from hazecast.session import build_session
from hazecast.storage.files import Files


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Drop documents flagged as toxic by a k-nearest-neighbour classifier fitted on labelled examples."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels), threshold)


def drop_low_quality(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """Drop documents that fail the quality rules or come from a host where most documents fail."""
    return quality.drop_low_quality(docs, host_column=host_column)


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, max_distance=max_distance)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = url_filter.ALLOW
) -> DataFrame:
    """Allow or block each page using a rules table with action, host and path columns."""
    return url_filter.judge_urls(pages, rules, default)


def count_tokens(
    docs: DataFrame, model_file: str = queries.COUNTING_MODEL
) -> DataFrame:
    """Add byte and SentencePiece token counts to each document."""
    return with_token_counts(docs, model_file)


def encode(docs: DataFrame, rank_file: str = queries.RANK_FILE) -> DataFrame:
    """Replace each text with its byte-level BPE token ids."""
    return byte_bpe.encode_texts(docs, rank_file).drop("text")


def decode(encoded: DataFrame, rank_file: str = queries.RANK_FILE) -> DataFrame:
    """Replace byte-level BPE token ids with the decoded text."""
    decoded = byte_bpe.decode_ids(encoded, rank_file)
    return decoded.withColumn("text", F.col("decoded").cast("string")).drop(
        "ids", "decoded"
    )


def pack(
    docs: DataFrame,
    vocabulary: str = queries.PACKING_VOCABULARY,
    end_id: int = queries.END_OF_DOCUMENT,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences of token ids."""
    chunks = packing.tokenize_and_chunk(docs, vocabulary, end_id, capacity)
    return packing.assemble_sequences(packing.pack_chunks(chunks, capacity))


def shard(docs: DataFrame, shards: int = queries.SHARDS) -> DataFrame:
    """Partition documents into shard directories of roughly equal byte size."""
    return sharding.assign_shards(docs, shards)


def search(
    vectors: DataFrame, probes: DataFrame, k: int = queries.SEARCH_RESULTS
) -> DataFrame:
    """Find the top-k vectors by inner product for each query embedding in the probes table."""
    tables = (
        df.withColumn("embedding", quantize(F.col("embedding")))
        for df in (vectors, probes)
    )
    return top_k_by_inner_product(*tables, k)


def format_chats(log: DataFrame, tools: DataFrame) -> DataFrame:
    """Convert a log of messages, tool calls and results into canonical JSON transcripts."""
    return chat.assemble_transcripts(chat.format_messages(log, tools))


COMMANDS = (
    *(drop_toxic, drop_low_quality, drop_near_duplicates, judge_urls),
    *(count_tokens, encode, decode, pack, shard, search, format_chats),
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function, deriving options from its signature. DataFrame options take a path."""
    parser = argparse.ArgumentParser(
        prog="hazecast.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for function in COMMANDS:
        command = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(function=function)
        command.add_argument("input", help="the Parquet table to read")
        command.add_argument(
            "output", help="the Parquet table to write, which must not exist"
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is DataFrame:
                command.add_argument(flag, required=True, metavar="PATH")
            else:
                command.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="%(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    function, input_path, output_path = (
        options.pop(name) for name in ("function", "input", "output")
    )
    spark = build_session()
    Files(spark).require_absent(output_path)
    annotations = inspect.get_annotations(function)
    tables = {
        name: spark.read.parquet(path)
        for name, path in options.items()
        if annotations[name] is DataFrame
    }
    result = function(spark.read.parquet(input_path), **options | tables)
    if function is shard:
        sharding.write_shards(result, output_path)
    else:
        result.write.parquet(output_path)
