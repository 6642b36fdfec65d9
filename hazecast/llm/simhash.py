"""Near-duplicate detection using SimHash fingerprints, exact Hamming distance search and connected components."""

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import flatten_list_array
from hazecast.llm.bit_slices import BITS, find_pairs_within_radius, find_component_roots
from hazecast.llm.columns import (
    ascii_lower,
    nest_columns,
    column,
    let,
    unnest_columns,
    sanitize_text,
    extract_words,
)
from hazecast.llm.components import connected_components
from hazecast.operators.joins import find_skewed_keys, sliced_join
from hazecast.storage.scratch import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SLICE_ROWS = 8192

# Approximate cost of shuffling one row, measured in bit-sliced comparisons.
_COMPARISONS_PER_ROW = 1024


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `fingerprint` and `component_id` (its component's smallest id).

    Documents match if their fingerprints differ in at most `max_distance` bits, and no match is missed. Fingerprints
    are deduplicated before comparison, so a group of exact duplicates costs the same as one document.

    Text that is null or has no words gets fingerprint 0 and is matched normally. Rows with the same id and text are
    deduplicated. A row with a null id is fingerprinted but not matched, and its component is null. All other
    columns are dropped. Empty input produces empty output.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(docs, shingle_words, id_column, text_column),
        "fingerprints",
    )
    nodes = (
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize_as_parquet(nodes, "leaders")
    masks = band_masks(max_distance, nodes.count())
    roots = connected_components(
        find_spanning_edges(nodes, max_distance, masks, slice_rows)
    )
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component"
    )
    return sliced_join(
        fingerprints, components, ["fingerprint"], how="left"
    ).selectExpr(
        *fingerprints.columns, "if(doc_id IS NULL, NULL, component) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with exactly the columns of `docs`.

    Rows with the same id and text are deduplicated. Rows with a null id are kept, one per distinct text.
    """
    components = near_duplicate_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    join_keys = ["has_id", "doc_id", "text_hash"]
    rows, representatives = (
        df.withColumn("has_id", F.col("doc_id").isNotNull()).fillna(0, "doc_id")
        for df in (
            nest_columns(
                docs, doc_id=_doc_id(id_column), text_hash=_text_hash(text_column)
            ),
            components.filter("doc_id <=> component_id"),
        )
    )
    # The window also drops duplicates before its shuffle, and the join reuses that shuffle.
    deduplicated = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
    ).filter("copy = 1")
    return unnest_columns(deduplicated.join(representatives, join_keys, "semi"))


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's `fingerprint` as the bitwise majority of its XXH64 shingle hashes; tied bits are 0.

    ASCII letters are lowercased, every occurrence of a shingle counts, and text shorter than a shingle forms
    a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(F.concat_ws(" ", F.slice(tokens, start, shingle_words)))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - (shingle_words - 1), F.lit(1))
        )
        return F.when(F.size(tokens) > 0, F.transform(starts, hash_shingle_at))

    hashes = let(
        extract_words(ascii_lower(sanitize_text(text_column))), hash_shingles
    ).alias("hashes")
    shingles = docs.select(_doc_id(id_column), _text_hash(text_column), hashes)
    shingles = shingles.selectExpr(
        "doc_id", "text_hash", "explode_outer(hashes) AS hash"
    )
    # Sums are aggregated map-side. Duplicate rows scale all counts equally, so the majority bits are unchanged.
    bit_sums = (
        F.expr(f"sum(shiftright(hash, {bit}) & 1) AS set_{bit}") for bit in range(BITS)
    )
    bit_counts = shingles.groupBy("doc_id", "text_hash").agg(
        F.expr("count(hash) AS shingles"), *bit_sums
    )
    majority_bits = (
        f"if(2 * set_{bit} > shingles, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    )
    fingerprint = (
        f"aggregate(array({', '.join(majority_bits)}), 0L, (bits, bit) -> bits | bit)"
    )
    return bit_counts.selectExpr("doc_id", "text_hash", f"{fingerprint} AS fingerprint")


def band_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    The bits are split into blocks. A difference of d bits affects at most d blocks, so each way of omitting d blocks
    defines a band. More blocks mean more bands to shuffle, but wider bands with fewer random collisions to compare.
    Choosing the cheapest split for `num_fingerprints` keeps comparisons from growing quadratically with corpus size.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")

    def estimate_cost(num_blocks: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (
            BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (_COMPARISONS_PER_ROW + bucket_rows / 2)

    num_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    masks: Sequence[int],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges between `node`s that give the same components as all matching pairs of distinct `fingerprint`s.

    Only fingerprints that are equal under one of the `masks` from `band_masks` are compared. Buckets larger than
    `slice_rows` are split into slices, and each pair of slices forms a tile of bounded size. Each tile uses
    bit-sliced comparison and emits at most one edge per member, regardless of how many pairs match.
    """
    bands = (
        f"fingerprint & {mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    banded = nodes.selectExpr(
        "node", "fingerprint", f"posexplode(array({', '.join(bands)})) AS (band, bits)"
    )
    bucket_keys = ["band", "bits"]
    sliced = banded.join(
        F.broadcast(find_skewed_keys(banded, bucket_keys, slice_rows)),
        bucket_keys,
        "left",
    ).selectExpr(
        *banded.columns,
        f"ceil(coalesce(row_count, 1) / {slice_rows:d}) AS slices",
        "pmod(xxhash64(fingerprint), slices) AS own",
    )
    paired_slices = F.expr(
        "explode(filter(sequence(0L, slices - 1), partner -> partner != own OR slices = 1))"
    )
    tiles = (
        sliced.withColumn("partner", paired_slices)
        .groupBy(*bucket_keys, F.least("own", "partner"), F.greatest("own", "partner"))
        .agg(F.expr("collect_list(struct(node, fingerprint)) AS members"))
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flatten_list_array(batch["members"])
            node_ids, fingerprints = (field.to_numpy() for field in members.flatten())
            roots = node_ids[
                find_component_roots(
                    len(node_ids),
                    find_pairs_within_radius(
                        fingerprints.view(np.uint64), offsets, max_distance
                    ),
                )
            ]
            yield pa.record_batch(
                {"node": node_ids[node_ids != roots], "first": roots[node_ids != roots]}
            )

    return (
        tiles.filter("size(members) > 1")
        .select("members")
        .mapInArrow(find_tile_edges, "node long, first long")
    )


def _doc_id(id_column: str) -> Column:
    return column(id_column).cast("long").alias("doc_id")


def _text_hash(text_column: str) -> Column:
    return F.xxhash64(sanitize_text(text_column)).alias("text_hash")
