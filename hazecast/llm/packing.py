"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.llm.arrays import TOKEN_ID
from hazecast.llm.bin_completion import complete_bins
from hazecast.llm.columns import nest_columns, column, let, sanitize_text
from hazecast.llm.tasks import make_model_udf, read_tokenizer_file
from hazecast.llm.word_tokens import WordTokenizer
from hazecast.operators.joins import find_skewed_keys
from hazecast.session import get_task_count
from hazecast.storage.scratch import materialize_as_parquet

CAPACITY = 4096
SEQUENCES_PER_GROUP = 256
SEARCH_STEPS = 1000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks of at most `capacity` tokens.

    `tokenizer_file` is in the `tokenizers` library's format. The output columns are `doc_id`, `piece` (zero-based
    chunk index), `start` (token offset in the document), `length` and `ids` (little-endian uint32). Null or empty
    text produces one chunk containing only `eos_token_id`. Null ids are preserved, duplicate rows produce
    duplicate chunks, and all other columns are dropped.
    """
    tokenizer = WordTokenizer(read_tokenizer_file(tokenizer_file))
    encode_udf = make_model_udf(
        docs.sparkSession, tokenizer, WordTokenizer.encode, "binary"
    )
    chunk_bytes = capacity * TOKEN_ID.itemsize
    chunks = let(
        F.concat(
            encode_udf(sanitize_text(text_column)),
            F.lit(np.array(eos_token_id, TOKEN_ID).tobytes()),
        ),
        lambda ids: F.transform(
            F.sequence(F.lit(1), F.length(ids), F.lit(chunk_bytes)),
            lambda pos: F.substring(ids, pos, chunk_bytes),
        ),
    )
    return docs.select(
        column(id_column).alias("doc_id"), F.posexplode(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity:d}L AS start",
        f"length(ids) DIV {TOKEN_ID.itemsize} AS length",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    sequences_per_group: int = SEQUENCES_PER_GROUP,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, using the fewest sequences the search finds.

    Chunks are hashed on `key_columns` into groups of about `sequences_per_group` sequences, so each group is a
    small, representative sample of chunk lengths regardless of sources or duplicates. Each group is packed by bin
    completion. The least-filled sequences, one per group, are then pooled and repacked until one group remains.

    Chunks of equal length are placed in hash order, so the result does not depend on partitioning. Duplicate rows
    are placed separately, and heavily duplicated keys are salted across groups. A chunk whose `length` is null,
    below 1 or above `capacity` gets nulls. Existing `sequence_id` and `offset` columns are replaced, and all other
    columns are preserved. Empty input produces empty output.
    """
    if sequences_per_group < 2:
        raise ValueError("a group must have room for at least two sequences")
    rows = nest_columns(
        chunks.drop("sequence_id", "offset"),
        length=F.col("length").cast("long"),
        draw=F.xxhash64(*map(column, key_columns)),
    )
    rows = _salt_duplicate_keys(
        materialize_as_parquet(rows, "pieces"), sequences_per_group
    )
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    results = [
        rows.filter(~is_valid).selectExpr(
            "row", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
        )
    ]
    pending, group_offset = rows.filter(is_valid), 0
    while num_tokens := pending.select(F.sum("length")).first()[0]:
        num_groups = -(-num_tokens // (capacity * sequences_per_group))
        group_id = group_offset + F.pmod(
            F.xxhash64("draw", F.lit(group_offset)), F.lit(num_groups)
        )
        packed = _pack_groups(
            pending.select(*rows.columns, group_id.alias("group")),
            capacity,
            search_steps,
        )
        if num_groups == 1:
            results.append(packed)
            break
        packed = materialize_as_parquet(packed, "packed")
        results.append(packed.filter("NOT is_emptiest"))
        pending = packed.filter("is_emptiest")
        group_offset = group_offset + num_groups
    return reduce(
        DataFrame.union, (df.select("row.*", "sequence_id", "offset") for df in results)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its `ids` and the `doc_ids` and `offsets` for the attention mask.

    A sequence has at most as many chunks as tokens. Chunks with no assigned sequence are dropped.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(chunks)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _salt_duplicate_keys(materialized: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Salt skewed keys by replacing their `draw` hash with a hash of the Parquet file name and row index."""
    skewed_keys = find_skewed_keys(materialized, ["draw"], max_rows_per_key)
    with_salt = materialized.withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    joined = with_salt.join(F.broadcast(skewed_keys), "draw", "left")
    return joined.selectExpr(
        "row", "length", "if(row_count IS NULL, draw, place) AS draw"
    )


def _pack_groups(rows: DataFrame, capacity: int, search_steps: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        lengths = group["length"].to_pylist()
        bins = sorted(complete_bins(lengths, capacity, search_steps), key=sum)
        slots_by_length = defaultdict(list)
        for bin_id, items in enumerate(bins):
            offset = 0
            for length in items:
                slots_by_length[length].append((bin_id, offset))
                offset += length
        bin_ids, offsets = np.array(
            [slots_by_length[length].pop() for length in lengths]
        ).T
        return (
            group.append_column(
                "sequence_id", pa.array(group["group"].to_numpy() << 32 | bin_ids)
            )
            .append_column("offset", pa.array(offsets))
            .append_column(
                "is_emptiest", pa.array((bin_ids == 0) & (sum(bins[0]) < capacity))
            )
        )

    added_fields = StructType.fromDDL(
        "sequence_id long, offset long, is_emptiest boolean"
    )
    # The search is expensive relative to the data size, so Spark must not coalesce these partitions.
    repartitioned = rows.repartition(get_task_count(rows.sparkSession), "group")
    return repartitioned.groupBy("group").applyInArrow(
        pack_group, StructType([*rows.schema, *added_fields])
    )
